WITH names AS (
    SELECT unnest(['invoice_no', 'stock_code', 'description', 'quantity', 'invoice_date',
                   'unit_price', 'customer_id', 'country']) AS column_name
),
frequencies AS (
    SELECT column_name, value, count(*) AS lines
    FROM (SELECT * EXCLUDE (line_id, received_at) FROM invoice_lines)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name,
    coalesce(sum(lines) FILTER (value IS NULL), 0)::BIGINT AS null_count,
    coalesce(sum(lines) FILTER (value = ''), 0)::BIGINT AS empty_count,
    count(value) AS distinct_count,
    max(length(value))::INTEGER AS max_chars,
    first(value ORDER BY lines DESC, value) FILTER (value IS NOT NULL) AS top_value,
    coalesce(max(lines) FILTER (value IS NOT NULL), 0) AS top_count
FROM names LEFT JOIN frequencies USING (column_name)
GROUP BY column_name
