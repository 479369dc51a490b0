SELECT country, sales_day, amount::DOUBLE AS total_sales,
    (sum(amount) OVER (days RANGE INTERVAL 6 DAYS PRECEDING))::DOUBLE / 7 AS average_7d,
    (sum(amount) OVER (PARTITION BY country, date_trunc('month', sales_day) ORDER BY sales_day)
        )::DOUBLE AS month_to_date,
    amount::DOUBLE / nullif(sum(amount) OVER (
        days RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 7 DAYS PRECEDING), 0)::DOUBLE
        AS week_ratio
FROM $daily_sales
WINDOW days AS (PARTITION BY country ORDER BY sales_day)
