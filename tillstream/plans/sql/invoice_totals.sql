SELECT invoice_no, min(invoice_date) AS invoice_date,
    first(customer_id ORDER BY invoice_date, line_id) AS customer_id,
    first(country ORDER BY invoice_date, line_id) AS country,
    count(*) AS line_count,
    count(DISTINCT stock_code) FILTER (stock_code NOT IN ('', 'None')) AS product_count,
    sum(amount)::DOUBLE AS total_sales
FROM $finite_lines
WHERE invoice_no NOT IN ('', 'None')
GROUP BY invoice_no
