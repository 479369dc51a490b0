SELECT 'region' AS subset, * EXCLUDE (received_at) FROM invoice_lines WHERE country = 'Velmoria'
UNION ALL
SELECT 'day', * EXCLUDE (received_at, invoice_time)
FROM $dated
WHERE invoice_time::DATE = DATE '2024-02-29'
