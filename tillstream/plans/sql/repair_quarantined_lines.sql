WITH rejected AS (
    WITH raw AS $export
    SELECT line_id, reason AS first_reason FROM $judged WHERE reason IS NOT NULL
),
raw AS (
    SELECT line_id, first_reason, invoice_no, stock_code,
        coalesce(description, '') AS description,
        regexp_replace(quantity, '^(\d+)(\.0+| pcs)\z', '\1') AS quantity,
        invoice_time::VARCHAR AS invoice_date,
        regexp_replace(regexp_replace(unit_price, '^\p{Sc}', ''), '^(\d+),(\d\d?)\z', '\1.\2')
            AS unit_price,
        customer_id, country
    FROM $dated JOIN rejected USING (line_id)
)
SELECT * RENAME (first_reason AS reason) FROM $typed WHERE quantity >= 0
