SELECT stock_code,
    last(description ORDER BY invoice_date, line_id) AS description,
    last(unit_price ORDER BY invoice_date, line_id) AS unit_price,
    min(invoice_date) AS first_sold,
    max(invoice_date) AS last_sold
FROM $finite_lines
WHERE stock_code NOT IN ('', 'None')
GROUP BY stock_code
