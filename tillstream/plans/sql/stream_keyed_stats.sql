SELECT k, coalesce(sum(v), 0)::BIGINT AS total, count(v) AS value_count,
    total / greatest(value_count, 1) AS average
FROM keyed_pairs
GROUP BY k
