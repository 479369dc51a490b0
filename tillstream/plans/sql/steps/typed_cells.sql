-- Every value of every stored file, with the type inferred for its column in that file.
WITH cells AS (
    SELECT upload_id,
        unnest(['InvoiceNo', 'StockCode', 'Description', 'Quantity', 'InvoiceDate', 'UnitPrice',
                'CustomerID', 'Country']) AS column_name,
        unnest([invoice_no, stock_code, description, quantity, invoice_date, unit_price,
                customer_id, country]) AS value
    FROM $file_records
),
kinds AS (
    SELECT *,
        coalesce(value, '') IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None')
            AS missing,
        regexp_full_match(value, '\s*[+-]?\d+\s*') AND try_cast(value AS BIGINT) IS NOT NULL
            AS whole,
        regexp_full_match(value, '(?i)\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)\s*')
            AS is_number
    FROM cells
)
SELECT upload_id, column_name, value, missing,
    CASE
        WHEN bool_and(NOT missing AND whole) OVER same_column THEN 'bigint'
        WHEN bool_and(missing OR is_number) OVER same_column THEN 'double'
        ELSE 'string'
    END AS inferred_type
FROM kinds
WINDOW same_column AS (PARTITION BY upload_id, column_name)
