SELECT time_bucket(INTERVAL 1 HOUR, invoice_date) AS window_start,
    window_start + INTERVAL 1 HOUR AS window_end, country, sum(sales) AS total_sales
FROM $file_lines
WHERE is_newest AND starts_with(object_name, 'region_wise/')
GROUP BY ALL
