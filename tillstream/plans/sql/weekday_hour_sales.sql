SELECT country, isodow(invoice_date)::INTEGER AS weekday_no, hour(invoice_date)::INTEGER AS hour_no,
    count(*) AS line_count, count(DISTINCT invoice_date::DATE) AS active_days,
    sum(amount)::DOUBLE AS total_sales,
    coalesce(total_sales / nullif(sum(sum(amount)) OVER (PARTITION BY country), 0)::DOUBLE, 0)
        AS share
FROM $finite_lines
GROUP BY 1, 2, 3
