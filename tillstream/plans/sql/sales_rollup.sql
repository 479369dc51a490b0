WITH lines AS MATERIALIZED $finite_lines
SELECT grain, country, period_start, count(*) AS line_count,
    count(DISTINCT customer_id) AS customer_count, sum(amount)::DOUBLE AS total_sales
FROM (
    SELECT *, unnest(['hour', 'day', 'month', 'country']) AS grain,
        unnest([date_trunc('hour', invoice_date), date_trunc('day', invoice_date),
                date_trunc('month', invoice_date), NULL]) AS period_start
    FROM lines
)
GROUP BY ALL
UNION ALL
SELECT 'all', NULL, NULL, count(*), count(DISTINCT customer_id), coalesce(sum(amount), 0)::DOUBLE
FROM lines
