SELECT DISTINCT invoice_no, stock_code
FROM $valid_lines
WHERE invoice_no NOT IN ('', 'None') AND stock_code NOT IN ('', 'None')
