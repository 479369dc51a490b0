WITH members AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY stock_code) AS baskets FROM $baskets
)
SELECT a.stock_code AS product_a, b.stock_code AS product_b, count(*) AS pair_baskets,
    a.baskets AS baskets_a, b.baskets AS baskets_b
FROM members a JOIN members b ON a.invoice_no = b.invoice_no AND a.stock_code < b.stock_code
GROUP BY ALL
