WITH lines AS MATERIALIZED $finite_lines
SELECT allowed_seconds, count(line_id) AS late_lines,
    coalesce(sum(amount), 0)::DOUBLE AS late_sales,
    count(line_id) / greatest((SELECT count(*) FROM lines), 1) AS late_share
FROM (SELECT unnest([0, 60, 3600, 7200, 86400, 604800]) AS allowed_seconds)
    LEFT JOIN lines ON received_at
        >= time_bucket(INTERVAL 20 SECONDS, invoice_date) + to_seconds(20 + allowed_seconds)
GROUP BY allowed_seconds
