WITH per_file AS (
    SELECT bucket_name, object_name, invoice_no, stock_code, description, quantity, invoice_date,
        unit_price, customer_id, country, amount, count(*) AS copies
    FROM $file_lines
    WHERE is_newest AND regexp_matches(object_name, '^(day|region)_wise/')
    GROUP BY ALL
),
per_bucket AS (
    SELECT * EXCLUDE (object_name, copies), max(copies) AS written, sum(copies) AS delivered
    FROM per_file
    GROUP BY ALL
)
SELECT bucket_name, invoice_date::DATE AS sales_day, country, sum(written)::BIGINT AS line_count,
    coalesce(sum(amount * written), 0)::DOUBLE AS total_sales,
    sum(delivered - written)::BIGINT AS overlap_lines
FROM per_bucket
GROUP BY ALL
