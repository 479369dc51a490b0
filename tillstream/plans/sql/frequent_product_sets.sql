WITH RECURSIVE members AS MATERIALIZED $baskets,
total AS (SELECT count(DISTINCT invoice_no) AS baskets FROM members),
holders AS (
    SELECT DISTINCT []::VARCHAR[] AS codes, '' AS last_code, invoice_no FROM members
    UNION ALL
    SELECT list_append(codes, stock_code), stock_code, invoice_no
    FROM holders JOIN members USING (invoice_no)
    WHERE stock_code > last_code
    QUALIFY count(*) OVER (PARTITION BY codes, stock_code)
        >= (SELECT greatest(10, (baskets + 199) // 200) FROM total)
)
SELECT array_to_string(codes, '|') AS products, len(codes)::INTEGER AS set_size,
    count(*) AS basket_count, count(*) / (SELECT baskets FROM total) AS support
FROM holders
WHERE len(codes) >= 2
GROUP BY codes
