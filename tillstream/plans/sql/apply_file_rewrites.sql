SELECT sales_day, country, original::DOUBLE AS first_sales, newest::DOUBLE AS current_sales,
    (newest - original)::DOUBLE AS correction
FROM (
    SELECT invoice_date::DATE AS sales_day, country,
        coalesce(sum(amount) FILTER (is_first), 0) AS original,
        coalesce(sum(amount) FILTER (is_newest), 0) AS newest
    FROM $file_lines
    WHERE starts_with(object_name, 'day_wise/') AND isfinite(sales) AND (is_first OR is_newest)
    GROUP BY ALL
)
