WITH stored AS (SELECT path, count(*) AS uploads FROM $uploads WHERE is_csv GROUP BY path),
announced AS (
    SELECT path, count(DISTINCT message_id) AS messages, count(*) AS deliveries
    FROM $notices
    WHERE ends_with(path, '.csv')
    GROUP BY path
)
SELECT path,
    CASE
        WHEN uploads IS NULL THEN 'missing_file'
        WHEN messages IS NULL THEN 'unannounced'
        ELSE 'matched'
    END AS status,
    coalesce(uploads, 0) AS upload_count,
    coalesce(messages, 0) AS message_count,
    coalesce(deliveries, 0) AS delivery_count
FROM stored FULL JOIN announced USING (path)
