WITH raw AS $file_records
SELECT *, CASE WHEN isfinite(sales) THEN try_cast(sales AS DECIMAL(38, 2)) END AS amount
FROM $typed
WHERE quantity >= 0
