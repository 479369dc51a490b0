SELECT stock_code, amount::DOUBLE AS total_sales, sales_rank,
    coalesce(so_far::DOUBLE / nullif(overall, 0)::DOUBLE, 0) AS cumulative_share,
    CASE
        WHEN 100 * (so_far - amount) < 80 * overall THEN 'A'
        WHEN 100 * (so_far - amount) < 95 * overall THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM (
    SELECT stock_code, sum(amount) AS amount, row_number() OVER best_first AS sales_rank,
        sum(sum(amount)) OVER best_first AS so_far, sum(sum(amount)) OVER () AS overall
    FROM $finite_lines
    WHERE stock_code NOT IN ('', 'None')
    GROUP BY stock_code
    WINDOW best_first AS (ORDER BY sum(amount) DESC, stock_code)
)
