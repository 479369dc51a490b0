SELECT DISTINCT message_id,
    CASE
        WHEN path IS NULL THEN 'malformed'
        WHEN ends_with(path, '.csv') THEN 'accepted'
        ELSE 'not_csv'
    END AS outcome,
    path
FROM $notices
