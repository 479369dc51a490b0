SELECT k, coalesce(sum(v), 0)::BIGINT AS total, count(v) AS value_count,
    total / greatest(value_count, 1) AS average,
    printf('Key: %s, Sum: %d, Count: %d, Average: %.2f',
           coalesce(k, 'None'), total, value_count, average) AS report_line
FROM keyed_pairs
GROUP BY k
