WITH raw AS $export,
lines AS (
    SELECT coalesce(country, 'None') AS country, date_trunc('month', sold_at)::DATE AS sales_month,
        reason, try_cast(printf('%.2f', units * price) AS DECIMAL(38, 2)) AS amount
    FROM $judged
    WHERE (reason IS NULL OR reason = 'no_customer' AND sold_at IS NOT NULL)
        AND isfinite(units * price)
)
SELECT country, sales_month,
    coalesce(sum(amount) FILTER (reason IS NULL), 0)::DOUBLE AS counted_sales,
    coalesce(sum(amount) FILTER (reason IS NOT NULL), 0)::DOUBLE AS guest_sales,
    count(reason) AS guest_lines,
    coalesce(guest_sales / nullif(sum(amount), 0), 0) AS guest_share
FROM lines
GROUP BY 1, 2
