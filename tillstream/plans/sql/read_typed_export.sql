SELECT upload_id, column_name, inferred_type,
    CASE WHEN inferred_type = 'bigint' THEN try_cast(value AS BIGINT) END AS bigint_value,
    CASE WHEN inferred_type = 'double' AND NOT missing THEN try_cast(value AS DOUBLE) + 0 END
        AS double_value,
    CASE WHEN inferred_type = 'string' AND NOT missing THEN value END AS string_value,
    count(*) AS record_count
FROM $typed_cells
GROUP BY ALL
