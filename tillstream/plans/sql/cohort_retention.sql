WITH lines AS MATERIALIZED (
    SELECT *, date_trunc('month', min(invoice_date) OVER (PARTITION BY customer_id))::DATE
        AS cohort_month
    FROM $finite_lines
),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM lines GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, invoice_date::DATE)::INTEGER AS months_since,
    cohort_size, count(DISTINCT customer_id) AS active_customers,
    active_customers / cohort_size AS retention, sum(amount)::DOUBLE AS total_sales
FROM lines JOIN sizes USING (cohort_month)
GROUP BY 1, 2, 3
