"""Readers for the invoice export, delivered as CSV with a header, Parquet or a catalog table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from tillstream.operators.column_types import with_inferred_types
from tillstream.schemas import CSV_NAMES, INVOICE_COLUMNS, require_columns
from tillstream.sources.csv_ranges import read_csv

FORMATS = ("csv", "parquet", "table")


def normalize_export(df: DataFrame) -> DataFrame:
    """Standardize invoice column names, cast them to strings and ensure a `line_id` exists.

    Columns may use their CSV names and appear in any order; a missing one raises `SchemaError`.
    If `line_id` is absent, increasing IDs are assigned in read order.
    """
    df = df.withColumnsRenamed({header: name for name, header in CSV_NAMES.items()})
    require_columns(df, INVOICE_COLUMNS)
    if "line_id" not in df.columns:
        df = df.withColumn("line_id", monotonically_increasing_id())
    dtypes = dict(df.dtypes)
    return df.withColumns(
        {
            name: col(name).cast("string")
            for name in INVOICE_COLUMNS
            if dtypes[name] != "string"
        }
    )


def read_export(
    spark: SparkSession, source: str, source_format: str | None = None
) -> DataFrame:
    """Read an export. The format defaults to Parquet for `.parquet` paths and CSV otherwise."""
    source_format = source_format or (
        "parquet" if source.endswith(".parquet") else "csv"
    )
    if source_format == "csv":
        return normalize_export(read_csv(spark, source))
    if source_format == "parquet":
        return normalize_export(spark.read.parquet(source))
    if source_format == "table":
        return normalize_export(spark.table(source))
    raise ValueError(f"the format must be one of {FORMATS}, not {source_format!r}")


def infer_export_types(export: DataFrame) -> DataFrame:
    """Infer numeric column types from the export's data and convert missing values to null."""
    return with_inferred_types(normalize_export(export), INVOICE_COLUMNS)
