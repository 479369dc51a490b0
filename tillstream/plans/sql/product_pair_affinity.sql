SELECT product_a, product_b, pair_baskets,
    pair_baskets / baskets_a AS confidence_ab,
    pair_baskets / baskets_b AS confidence_ba,
    pair_baskets * (SELECT count(DISTINCT invoice_no) FROM $baskets) / (baskets_a * baskets_b)
        AS lift
FROM $product_pairs
WHERE pair_baskets >= 5
