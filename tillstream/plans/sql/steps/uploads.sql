SELECT * REPLACE (make_timestamp(epoch_us(created_at)) AS created_at),
    'gs://' || bucket_name || '/' || object_name AS path,
    ends_with(object_name, '.csv') AS is_csv,
    regexp_replace(try(decode(file_bytes)), '^\x{FEFF}', '') AS content,
    row_number() OVER (
        PARTITION BY bucket_name, object_name ORDER BY created_at, upload_id) = 1 AS is_first,
    row_number() OVER (
        PARTITION BY bucket_name, object_name ORDER BY created_at DESC, upload_id DESC
    ) = 1 AS is_newest
FROM bucket_objects
