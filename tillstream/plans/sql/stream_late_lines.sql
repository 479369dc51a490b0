SELECT start_date_time, start_date_time + INTERVAL 20 SECONDS AS end_date_time, country AS key,
    coalesce(sum(amount) FILTER (NOT late), 0)::DOUBLE AS on_time_sales,
    coalesce(sum(amount) FILTER (late), 0)::DOUBLE AS late_sales,
    count(*) FILTER (late) AS late_lines
FROM (
    SELECT *, time_bucket(INTERVAL 20 SECONDS, invoice_date) AS start_date_time,
        received_at >= start_date_time + INTERVAL 7220 SECONDS AS late
    FROM $finite_lines
)
GROUP BY ALL
