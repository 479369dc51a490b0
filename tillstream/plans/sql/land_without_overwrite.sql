SELECT bucket_name, object_name, upload_id, octet_length(file_bytes) AS size_bytes,
    sha256(file_bytes) AS sha256,
    count(*) OVER (PARTITION BY bucket_name, object_name) - 1 AS refused_count
FROM $uploads
WHERE NOT ends_with(object_name, '/')
QUALIFY is_first
