SELECT strftime(received_at, '%Y-%m') AS load_month,
    time_bucket(INTERVAL 20 SECONDS, invoice_date) AS start_date_time,
    start_date_time + INTERVAL 20 SECONDS AS end_date_time,
    country AS key,
    round(sum(sales), 2) AS total_sales
FROM $valid_lines
GROUP BY ALL
