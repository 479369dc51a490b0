SELECT country, invoice_date::DATE AS sales_day, sum(amount) AS amount
FROM $finite_lines
GROUP BY ALL
