SELECT sales_day,
    (row_number() OVER (PARTITION BY sales_day ORDER BY amount DESC, stock_code))::INTEGER
        AS sales_rank,
    stock_code, amount::DOUBLE AS total_sales
FROM (
    SELECT invoice_date::DATE AS sales_day, stock_code, sum(amount) AS amount
    FROM $finite_lines
    WHERE stock_code NOT IN ('', 'None')
    GROUP BY ALL
)
QUALIFY sales_rank <= 5
