-- Both sales tables for the rows of `lines`.
SELECT summary,
    time_bucket(INTERVAL 20 SECONDS, invoice_date) AS start_date_time,
    start_date_time + INTERVAL 20 SECONDS AS end_date_time,
    key,
    round(sum(sales), 2) AS total_sales
FROM (
    SELECT unnest(['country', 'customer']) AS summary, unnest([country, customer_id]) AS key, *
    FROM lines
)
GROUP BY ALL
