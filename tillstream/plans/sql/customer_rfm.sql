SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM (
    SELECT customer_id,
        (max(max(invoice_date::DATE)) OVER () - max(invoice_date::DATE))::INTEGER AS recency_days,
        count(DISTINCT invoice_no) AS frequency,
        sum(amount)::DOUBLE AS monetary
    FROM $finite_lines
    GROUP BY customer_id
)
