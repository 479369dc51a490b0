SELECT line_id, invoice_time,
    invoice_time::DATE::VARCHAR AS day_text,
    strftime(invoice_time, '%H:%M:%S') AS time_text,
    epoch(invoice_time)::BIGINT AS epoch_seconds,
    time_bucket(INTERVAL 20 SECONDS, invoice_time)::VARCHAR AS window_start_text,
    (window_start_text::TIMESTAMP + INTERVAL 20 SECONDS)::VARCHAR AS window_end_text
FROM $dated
