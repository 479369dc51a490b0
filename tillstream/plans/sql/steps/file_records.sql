SELECT upload_id, bucket_name, object_name, path, is_first, is_newest,
    fields[len(names) + 1 - list_position(names, 'InvoiceNo')] AS invoice_no,
    fields[len(names) + 1 - list_position(names, 'StockCode')] AS stock_code,
    fields[len(names) + 1 - list_position(names, 'Description')] AS description,
    fields[len(names) + 1 - list_position(names, 'Quantity')] AS quantity,
    fields[len(names) + 1 - list_position(names, 'InvoiceDate')] AS invoice_date,
    fields[len(names) + 1 - list_position(names, 'UnitPrice')] AS unit_price,
    fields[len(names) + 1 - list_position(names, 'CustomerID')] AS customer_id,
    fields[len(names) + 1 - list_position(names, 'Country')] AS country
FROM (
    SELECT * EXCLUDE (records), list_reverse(header) AS names, unnest(records[2:]) AS fields
    FROM $parsed_files
    WHERE is_csv AND has_all_names
)
