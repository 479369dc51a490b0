SELECT time_bucket(INTERVAL 20 SECONDS, invoice_date) AS start_date_time,
    start_date_time + INTERVAL 20 SECONDS AS end_date_time,
    customer_id AS key,
    sum(amount)::DOUBLE AS total_sales,
    count(*) AS line_count,
    strftime(min(received_at), '%Y-%m') AS first_load,
    strftime(max(received_at), '%Y-%m') AS last_load
FROM $finite_lines
GROUP BY ALL
