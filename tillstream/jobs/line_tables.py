"""Jobs that quarantine or deduplicate raw export lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from tillstream.operators.cleaning import rejected_lines
from tillstream.schemas import DATASET_SCHEMAS, INVOICE_COLUMNS
from tillstream.session import scale_partitions_for_rows
from tillstream.storage.tables import AppendTable, Load

_EXPORT_SCHEMA = DATASET_SCHEMAS["invoice_lines"]


def quarantine(
    export: DataFrame, table_name: str, load: Load | None = None
) -> AppendTable:
    """Append lines that fail validation to a table, unchanged and with the rejection reason."""
    schema = f"{_EXPORT_SCHEMA}, reason string, raw_value string"
    table = AppendTable(export.sparkSession, table_name, schema)
    table.append(rejected_lines(export), load)
    return table


def get_first_arrivals(export: DataFrame) -> DataFrame:
    """Deduplicate lines on all eight string columns, keeping the earliest arrival.

    Adds the number of `copies` and their `last_received_at`. Duplicates are partially aggregated
    before the shuffle, so a heavily resent line does not cause skew.
    """
    groups = export.groupBy(*INVOICE_COLUMNS).agg(
        F.min(struct("received_at", "line_id")).alias("first"),
        count("*").alias("copies"),
        F.max("received_at").alias("last_received_at"),
    )
    return groups.select(
        "first.line_id",
        *INVOICE_COLUMNS,
        "first.received_at",
        "copies",
        "last_received_at",
    )


def deduplicate(
    export: DataFrame, table_name: str, load: Load | None = None
) -> AppendTable:
    """Deduplicate an export with `get_first_arrivals` and append the result to a table.

    Tasks sort their lines on both sides of the shuffle. The lines are counted first so that a
    larger export increases the number of partitions rather than their size.
    """
    schema = f"{_EXPORT_SCHEMA}, copies bigint, last_received_at timestamp"
    table = AppendTable(export.sparkSession, table_name, schema)
    with scale_partitions_for_rows(export.sparkSession, export.count()):
        table.append(get_first_arrivals(export), load)
    return table
