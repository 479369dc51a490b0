WITH gaps AS (
    SELECT *, invoice_date - lag(invoice_date) OVER (
        PARTITION BY customer_id ORDER BY invoice_date) > INTERVAL 30 MINUTES AS starts_visit
    FROM $finite_lines
),
numbered AS (
    SELECT *, count(*) FILTER (starts_visit) OVER (
        PARTITION BY customer_id ORDER BY invoice_date) AS visit
    FROM gaps
)
SELECT customer_id, min(invoice_date) AS first_time, max(invoice_date) AS last_time,
    count(*) AS line_count, sum(amount)::DOUBLE AS total_sales
FROM numbered
GROUP BY customer_id, visit
