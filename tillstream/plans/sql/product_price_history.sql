WITH going AS (
    SELECT stock_code, invoice_date::DATE AS valid_from, unit_price
    FROM $finite_lines
    WHERE stock_code NOT IN ('', 'None')
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (
        PARTITION BY stock_code, valid_from ORDER BY count(*) DESC, unit_price) = 1
),
changes AS (
    SELECT *, lag(unit_price) OVER (PARTITION BY stock_code ORDER BY valid_from) AS former_price
    FROM going
    QUALIFY former_price IS DISTINCT FROM unit_price
)
SELECT stock_code, valid_from,
    lead(valid_from) OVER (PARTITION BY stock_code ORDER BY valid_from) AS valid_until,
    unit_price, former_price
FROM changes
