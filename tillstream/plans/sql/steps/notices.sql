-- Every delivery with the path that it names, or null if it is malformed.
SELECT message_id, make_timestamp(epoch_us(published_at)) AS published_at, message_text,
    CASE WHEN json_type(body, '/bucket') = 'VARCHAR' AND json_type(body, '/name') = 'VARCHAR'
        THEN 'gs://' || (body ->> '/bucket') || '/' || (body ->> '/name') END AS path
FROM (
    SELECT *, try(decode(payload)) AS message_text,
        CASE WHEN json_valid(message_text) THEN message_text END AS body
    FROM notifications
)
