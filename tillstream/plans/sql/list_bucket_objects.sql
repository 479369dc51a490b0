SELECT bucket_name, object_name, octet_length(file_bytes) AS size_bytes, created_at AS updated_at,
    content_type, count(*) OVER (PARTITION BY bucket_name, object_name) AS upload_count,
    ends_with(object_name, '/') AS is_folder
FROM $uploads
QUALIFY is_newest
