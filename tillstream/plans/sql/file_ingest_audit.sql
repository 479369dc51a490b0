WITH found AS (SELECT upload_id, count(*) AS found FROM $file_records GROUP BY ALL),
kept AS (SELECT upload_id, count(*) AS kept, sum(amount) AS amount FROM $file_lines GROUP BY ALL)
SELECT upload_id,
    CASE
        WHEN NOT is_csv THEN 'not_csv'
        WHEN records IS NULL THEN 'unreadable'
        WHEN len(records) = 0 THEN 'empty'
        WHEN NOT has_all_names THEN 'bad_header'
        ELSE 'ok'
    END AS status,
    coalesce(found, 0) AS record_count,
    coalesce(kept, 0) AS kept_count,
    record_count - kept_count AS rejected_count,
    coalesce(amount, 0)::DOUBLE AS total_sales
FROM $parsed_files LEFT JOIN found USING (upload_id) LEFT JOIN kept USING (upload_id)
