SELECT k, coalesce(sum(v), 0)::BIGINT AS total, count(v) AS value_count,
    total / greatest(value_count, 1) AS average,
    (value_count * coalesce(sum(v::HUGEINT * v), 0) - total::HUGEINT * total)
        / greatest(value_count, 1) ** 2 AS variance
FROM keyed_pairs
GROUP BY k
