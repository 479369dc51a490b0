WITH headers AS (
    SELECT regexp_extract(content, '[^\r\n]+') AS header_line, count(*) AS upload_count,
        min(created_at) AS first_seen, any_value(header) AS names,
        ['InvoiceNo', 'StockCode', 'Description', 'Quantity', 'InvoiceDate', 'UnitPrice',
         'CustomerID', 'Country'] AS expected
    FROM $uploads JOIN (SELECT upload_id, header FROM $parsed_files) USING (upload_id)
    WHERE is_csv AND header_line <> ''
    GROUP BY header_line
)
SELECT header_line, upload_count, first_seen,
    coalesce(array_to_string([n FOR n IN expected IF NOT list_contains(names, n)], '|'), '')
        AS missing_names,
    coalesce(array_to_string([n FOR n IN names IF NOT list_contains(expected, n)], '|'), '')
        AS extra_names
FROM headers
