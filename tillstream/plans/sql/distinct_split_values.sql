SELECT split_by, coalesce(value, '') AS split_value, min(line_id) AS first_line_id,
    row_number() OVER (PARTITION BY split_by ORDER BY min(line_id)) AS seen_order,
    count(*) AS line_count
FROM (
    SELECT line_id, unnest(['region', 'day']) AS split_by,
        unnest([country, invoice_time::DATE::VARCHAR]) AS value
    FROM $dated
)
GROUP BY 1, 2
