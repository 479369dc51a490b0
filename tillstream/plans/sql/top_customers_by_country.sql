SELECT country, sales_month,
    (row_number() OVER (market ORDER BY amount DESC, customer_id))::INTEGER AS sales_rank,
    customer_id, amount::DOUBLE AS total_sales,
    coalesce(total_sales / nullif(sum(amount) OVER market, 0)::DOUBLE, 0) AS share
FROM (
    SELECT country, date_trunc('month', invoice_date)::DATE AS sales_month, customer_id,
        sum(amount) AS amount
    FROM $finite_lines
    GROUP BY ALL
)
WINDOW market AS (PARTITION BY country, sales_month)
QUALIFY sales_rank <= 10
