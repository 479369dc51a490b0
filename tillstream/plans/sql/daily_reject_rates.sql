WITH raw AS $export
SELECT *, line_count / sum(line_count) OVER (PARTITION BY arrival_day) AS share
FROM (
    SELECT received_at::DATE AS arrival_day, coalesce(reason, 'kept') AS outcome,
        count(*) AS line_count
    FROM $judged
    GROUP BY ALL
)
