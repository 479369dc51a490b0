SELECT day_text, count(*) AS line_count,
    sum(length(concat(invoice_no, stock_code, description, quantity, invoice_date, unit_price,
                      customer_id, country, day_text)))::BIGINT AS text_chars,
    min(invoice_date) AS first_time, max(invoice_date) AS last_time
FROM $day_split
GROUP BY day_text
