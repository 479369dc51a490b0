SELECT upload_id, u.path, message_id, epoch_us(published_at) - epoch_us(created_at) AS lag_micros,
    message_id IS NULL AS overdue
FROM $uploads u LEFT JOIN $notices n
    ON u.path = n.path AND published_at BETWEEN created_at AND created_at + INTERVAL 10 MINUTES
WHERE is_csv
QUALIFY row_number() OVER (PARTITION BY upload_id ORDER BY published_at, message_id) = 1
