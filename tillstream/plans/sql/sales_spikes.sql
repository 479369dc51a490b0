WITH days AS MATERIALIZED (SELECT country, sales_day, amount::DOUBLE AS sales FROM $daily_sales)
SELECT today.country, today.sales_day, today.sales AS total_sales,
    count(past.sales)::INTEGER AS baseline_days,
    CASE WHEN baseline_days >= 7 AND count(DISTINCT past.sales) > 1
        THEN avg(past.sales) END AS baseline_mean,
    CASE WHEN baseline_mean IS NOT NULL THEN stddev_samp(past.sales) END AS baseline_sd,
    coalesce(abs(today.sales - baseline_mean) > 3 * baseline_sd, false) AS is_spike
FROM days today LEFT JOIN days past
    ON today.country = past.country AND today.sales_day - past.sales_day BETWEEN 1 AND 28
GROUP BY 1, 2, 3
