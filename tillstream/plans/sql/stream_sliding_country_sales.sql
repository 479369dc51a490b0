SELECT time_bucket(INTERVAL 15 MINUTES, invoice_date) - to_minutes(earlier) AS window_start,
    window_start + INTERVAL 1 HOUR AS window_end,
    country, count(*) AS line_count, sum(amount)::DOUBLE AS total_sales
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM $finite_lines)
GROUP BY ALL
