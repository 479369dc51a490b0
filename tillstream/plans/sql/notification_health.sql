SELECT published_at::DATE AS published_day,
    count(DISTINCT message_id) AS messages,
    count(*) - messages AS redeliveries,
    count(DISTINCT message_id) FILTER (path IS NULL) AS malformed,
    count(DISTINCT message_id) FILTER (NOT is_csv) AS not_csv,
    count(DISTINCT message_id) FILTER (is_csv) - count(DISTINCT path) FILTER (is_csv)
        AS repeated_paths
FROM (SELECT *, ends_with(path, '.csv') AS is_csv FROM $notices)
GROUP BY 1
