SELECT path, first(path) OVER oldest_first AS original_path, octet_length(file_bytes) AS size_bytes,
    count(*) OVER (PARTITION BY file_bytes) AS group_size
FROM $uploads
WHERE is_csv AND is_newest AND octet_length(file_bytes) > 0
WINDOW oldest_first AS (PARTITION BY file_bytes ORDER BY created_at, upload_id)
QUALIFY row_number() OVER oldest_first > 1
