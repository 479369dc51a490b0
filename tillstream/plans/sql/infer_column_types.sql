SELECT upload_id, column_name, inferred_type,
    count(*) FILTER (NOT missing) AS value_count,
    count(*) FILTER (missing) AS missing_count
FROM $typed_cells
GROUP BY ALL
