WITH compared AS (
    SELECT bucket_name FROM $uploads WHERE is_csv AND starts_with(object_name, 'day_wise/')
    INTERSECT
    SELECT bucket_name FROM $uploads WHERE is_csv AND starts_with(object_name, 'region_wise/')
),
lines AS (
    SELECT *, starts_with(object_name, 'day_wise/') AS by_day,
        starts_with(object_name, 'region_wise/') AS by_region
    FROM $file_lines SEMI JOIN compared USING (bucket_name)
    WHERE is_newest AND isfinite(sales)
)
SELECT bucket_name, invoice_date::DATE AS sales_day, country,
    count(*) FILTER (by_day) AS day_lines,
    count(*) FILTER (by_region) AS region_lines,
    coalesce(sum(amount) FILTER (by_day), 0)::DOUBLE AS day_sales,
    coalesce(sum(amount) FILTER (by_region), 0)::DOUBLE AS region_sales,
    day_lines = region_lines AND day_sales = region_sales AS agrees
FROM lines
WHERE by_day OR by_region
GROUP BY 1, 2, 3
