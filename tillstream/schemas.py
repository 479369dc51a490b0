"""Input schemas and validation of required DataFrame columns."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

# Maps each invoice table column to its CSV header name.
CSV_NAMES = {
    "invoice_no": "InvoiceNo",
    "stock_code": "StockCode",
    "description": "Description",
    "quantity": "Quantity",
    "invoice_date": "InvoiceDate",
    "unit_price": "UnitPrice",
    "customer_id": "CustomerID",
    "country": "Country",
}
INVOICE_COLUMNS = tuple(CSV_NAMES)

RAW_FIELDS = ", ".join(f"{name} string" for name in INVOICE_COLUMNS)
CLEAN_FIELDS = (
    "invoice_no string, stock_code string, description string, quantity bigint, "
    "invoice_date timestamp, unit_price double, customer_id string, country string, sales double"
)

DATASET_SCHEMAS = {
    "invoice_lines": f"line_id bigint, {RAW_FIELDS}, received_at timestamp",
    "bucket_objects": (
        "upload_id bigint, bucket_name string, object_name string, content_type string, "
        "created_at timestamp, file_bytes binary"
    ),
    "notifications": "message_id bigint, published_at timestamp, payload binary",
    "outgoing_messages": (
        "request_id bigint, topic string, message_text string, requested_at timestamp"
    ),
    "topics": "topic string, created_at timestamp",
    "keyed_pairs": "k string, v int",
    "documents": "doc_id bigint, text string",
}


class SchemaError(ValueError):
    """Raised when data doesn't have the columns that a job or table requires."""


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise `SchemaError` if `df` is missing any of `columns`."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise SchemaError(f"missing columns {missing}; found {df.columns}")
