-- `amount` is `sales` as a decimal, which adds up exactly.
SELECT *, try_cast(sales AS DECIMAL(38, 2)) AS amount FROM $valid_lines WHERE isfinite(sales)
