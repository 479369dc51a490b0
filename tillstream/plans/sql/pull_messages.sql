SELECT message_id, (row_number() OVER (ORDER BY published_at, message_id))::INTEGER AS pull_order,
    published_at, message_text
FROM (SELECT DISTINCT * FROM $notices)
QUALIFY pull_order <= 10
