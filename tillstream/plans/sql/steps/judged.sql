-- The rows of `raw` with their parsed values and the reason for dropping them, if any.
SELECT *,
    CASE
        WHEN description IS NULL THEN 'no_description'
        WHEN units IS NULL THEN 'bad_quantity'
        WHEN units < 0 THEN 'negative_quantity'
        WHEN price IS NULL THEN 'bad_price'
        WHEN price <= 0 THEN 'nonpositive_price'
        WHEN coalesce(customer_id, '') = '' THEN 'no_customer'
        WHEN sold_at IS NULL THEN 'bad_date'
        WHEN buyer IS NULL THEN 'bad_customer'
    END AS reason
FROM (
    SELECT *,
        CASE WHEN regexp_full_match(quantity, '\s*[+-]?\d+\s*')
            THEN try_cast(quantity AS BIGINT) END AS units,
        CASE WHEN regexp_full_match(
                unit_price, '(?i)\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)\s*')
            THEN try_cast(unit_price AS DOUBLE) END AS price,
        CASE WHEN regexp_full_match(customer_id, '(?i)\s*[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?\s*')
            THEN try_cast(trunc(try_cast(customer_id AS DOUBLE)) AS BIGINT) END AS buyer,
        CASE WHEN regexp_full_match(invoice_date, '\d{4}-\d\d?-\d\d? +\d\d?:\d\d?:\d\d?')
                AND invoice_date NOT LIKE '0000%'
            THEN try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') END AS sold_at
    FROM raw
)
