WITH movements AS MATERIALIZED $movements
SELECT back.line_id AS return_line_id, sale.line_id AS sale_line_id,
    date_diff('second', sale.invoice_date, back.invoice_date) AS seconds_held,
    back.quantity + sale.quantity < 0 AS exceeds_purchase
FROM (SELECT * FROM movements WHERE quantity < 0) back
    LEFT JOIN (SELECT * FROM movements WHERE quantity > 0 AND stock_code NOT IN ('', 'None')) sale
    ON sale.customer_id = back.customer_id AND sale.stock_code = back.stock_code
        AND sale.invoice_date <= back.invoice_date
QUALIFY row_number() OVER (
    PARTITION BY back.line_id ORDER BY sale.invoice_date DESC, sale.line_id DESC) = 1
