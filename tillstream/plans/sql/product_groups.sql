WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([product_a, product_b]) AS source, unnest([product_b, product_a]) AS target
    FROM $product_pairs
    WHERE pair_baskets >= 3 AND 5 * pair_baskets >= baskets_a + baskets_b - pair_baskets
),
reachable AS (
    SELECT stock_code, stock_code AS reached FROM $baskets
    UNION
    SELECT stock_code, target FROM reachable JOIN links ON reached = source
)
SELECT stock_code, min(reached) AS group_code, count(*) AS group_size
FROM reachable
GROUP BY stock_code
