SELECT line_id, stock_code, unit_price, median_price,
    CASE WHEN unit_price > median_price THEN 'high' ELSE 'low' END AS direction
FROM (
    SELECT *, quantile_disc(unit_price, 0.5) OVER (PARTITION BY stock_code) AS median_price
    FROM $finite_lines
    WHERE stock_code NOT IN ('', 'None')
)
WHERE unit_price > 2 * median_price OR unit_price < median_price / 2
