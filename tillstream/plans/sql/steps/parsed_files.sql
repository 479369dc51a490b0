-- Every upload with its text cut into records and fields, for files whose quoting is sound.
SELECT *, records[1] AS header,
    list_has_all(records[1], ['InvoiceNo', 'StockCode', 'Description', 'Quantity', 'InvoiceDate',
                              'UnitPrice', 'CustomerID', 'Country']) AS has_all_names
FROM (
    SELECT * EXCLUDE (file_bytes, content),
        [
            [
                CASE WHEN starts_with(field, '"')
                    THEN replace(regexp_replace(field, '^"|"\z|[\r\n]', '', 'g'), '""', '"')
                    ELSE field END
                FOR field IN regexp_extract_all(line || ',', '((?:"[^"]*")+|[^,]*),', 1)
            ]
            FOR line IN regexp_extract_all(content, '(?:"[^"]*"|[^"\r\n])+')
        ] AS records
    FROM $uploads
)
