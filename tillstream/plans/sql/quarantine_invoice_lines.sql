WITH raw AS $export
SELECT line_id, reason,
    CASE
        WHEN reason LIKE '%quantity' THEN quantity
        WHEN reason LIKE '%price' THEN unit_price
        WHEN reason LIKE '%customer' THEN customer_id
        WHEN reason LIKE '%date' THEN invoice_date
    END AS raw_value
FROM $judged
WHERE reason IS NOT NULL
