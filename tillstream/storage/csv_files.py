"""CSV I/O that round-trips spaces, quotes, backslashes and line breaks exactly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col

from tillstream.storage.folders import read_files_recursive

# Downstream consumers read whole files, so file size must stay bounded as the input grows.
MAX_RECORDS_PER_FILE = 200_000

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def csv_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a CSV writer that adds a header and writes nulls and empty strings as empty fields."""
    return rows.write.format("csv").options(
        **CSV_OPTIONS,
        lineSep="\n",
        emptyValue="",
        maxRecordsPerFile=MAX_RECORDS_PER_FILE,
    )


def read_written_csv(
    spark: SparkSession, location: str, header: Sequence[str]
) -> DataFrame:
    """Read all `csv_writer` output under a folder, returning empty fields as empty strings."""
    schema = ", ".join(f"{name} string" for name in header)
    options = CSV_OPTIONS | {"lineSep": "\n", "multiLine": True}
    return read_files_recursive(spark, location, "csv", schema, **options).fillna("")


def list_files(spark: SparkSession, location: str) -> DataFrame:
    """List the `path`, `size_bytes` and `updated_at` of files under a folder without opening them."""
    return read_files_recursive(spark, location, "binaryFile").select(
        "path",
        col("length").alias("size_bytes"),
        col("modificationTime").alias("updated_at"),
    )
