SELECT coalesce(country, '') AS country, count(*) AS line_count,
    sum(length(concat(invoice_no, stock_code, description, quantity, invoice_date, unit_price,
                      customer_id, country)))::BIGINT AS text_chars
FROM invoice_lines
GROUP BY 1
