SELECT line_id, invoice_no, stock_code, description, quantity, invoice_date, unit_price,
    customer_id, country, sales, received_at
FROM $valid_lines
