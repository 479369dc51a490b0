SELECT line_id,
    coalesce(invoice_no, '') AS invoice_no,
    coalesce(stock_code, '') AS stock_code,
    coalesce(description, '') AS description,
    coalesce(quantity, '') AS quantity,
    invoice_time::VARCHAR AS invoice_date,
    coalesce(unit_price, '') AS unit_price,
    coalesce(customer_id, '') AS customer_id,
    coalesce(country, '') AS country,
    invoice_time::DATE::VARCHAR AS day_text
FROM $dated
WHERE invoice_time IS NOT NULL
