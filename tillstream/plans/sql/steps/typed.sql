-- The rows of `raw` that are valid but for the sign of their quantity, typed and priced.
SELECT * EXCLUDE (units, price, buyer, sold_at, reason) REPLACE (
        coalesce(invoice_no, 'None') AS invoice_no,
        coalesce(stock_code, 'None') AS stock_code,
        replace(description, ',', ' ') AS description,
        units AS quantity,
        sold_at AS invoice_date,
        price AS unit_price,
        buyer::VARCHAR AS customer_id,
        coalesce(country, 'None') AS country
    ),
    printf('%.2f', units * price)::DOUBLE AS sales
FROM $judged
WHERE description IS NOT NULL AND units IS NOT NULL AND price > 0
    AND sold_at IS NOT NULL AND buyer IS NOT NULL
