SELECT message_id, published_at, message_text, count(*) AS deliveries,
    message_text IS NOT NULL AS acknowledged
FROM $notices
GROUP BY ALL
