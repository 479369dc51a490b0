SELECT country, date_trunc('month', invoice_date)::DATE AS sales_month,
    coalesce(sum(amount) FILTER (quantity >= 0), 0)::DOUBLE AS gross_sales,
    coalesce(sum(-amount) FILTER (quantity < 0), 0)::DOUBLE AS returned_sales,
    sum(amount)::DOUBLE AS net_sales,
    count(*) FILTER (quantity < 0) AS return_lines,
    returned_sales / nullif(gross_sales, 0) AS return_rate
FROM (SELECT *, try_cast(sales AS DECIMAL(38, 2)) AS amount FROM $movements WHERE isfinite(sales))
GROUP BY 1, 2
