SELECT first(line_id ORDER BY received_at, line_id) AS line_id, min(received_at) AS received_at,
    count(*) AS copies, max(received_at) AS last_received_at
FROM $export
GROUP BY invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id,
    country
