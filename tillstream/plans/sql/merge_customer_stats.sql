SELECT customer_id, strftime(received_at, '%Y-%m') AS load_month,
    (sum(sum(amount)) OVER so_far)::DOUBLE AS total_sales,
    (sum(count(*)) OVER so_far)::BIGINT AS line_count,
    total_sales / line_count AS average_sales
FROM $finite_lines
GROUP BY 1, 2
WINDOW so_far AS (PARTITION BY customer_id ORDER BY min(received_at))
