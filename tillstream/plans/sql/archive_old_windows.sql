WITH lines AS $valid_lines, windows AS $both_summaries
SELECT summary, 'window' AS grain, start_date_time, end_date_time, key, total_sales,
    1::BIGINT AS window_count
FROM windows
WHERE start_date_time >= TIMESTAMP '2024-08-01'
UNION ALL
SELECT summary, 'day', midnight, midnight + INTERVAL 1 DAY, key, round(sum(total_sales), 2), count(*)
FROM (SELECT *, start_date_time::DATE::TIMESTAMP AS midnight FROM windows)
WHERE start_date_time < TIMESTAMP '2024-08-01'
GROUP BY summary, midnight, key
