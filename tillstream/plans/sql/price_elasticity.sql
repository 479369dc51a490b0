SELECT stock_code, count(*) AS line_count,
    regr_slope(ln(quantity), ln(unit_price)) AS elasticity,
    regr_intercept(ln(quantity), ln(unit_price)) AS intercept
FROM $finite_lines
WHERE stock_code NOT IN ('', 'None') AND quantity > 0
GROUP BY stock_code
HAVING count(*) >= 30 AND count(DISTINCT unit_price) > 1 AND count(DISTINCT quantity) > 1
