"""Consolidate each bucket's overlapping per-day and per-country files into one table of lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr, when

from tillstream.functions.money import sum_money
from tillstream.functions.numbers import is_finite
from tillstream.functions.times import utc_day
from tillstream.operators.cleaning import clean_lines
from tillstream.schemas import CLEAN_FIELDS, INVOICE_COLUMNS
from tillstream.sources.invoice_files import filter_and_log_skipped, scan_files
from tillstream.sources.uploads import (
    DAY_FOLDER,
    OBJECT_KEY_COLUMNS,
    REGION_FOLDER,
    is_csv_in,
    get_latest_uploads,
)
from tillstream.storage.scratch import save
from tillstream.storage.tables import SUM, ByHash, KeyedTable

_LINE_COLUMNS = (*INVOICE_COLUMNS, "sales")


class ConsolidatedLines:
    """Cleaned lines per bucket, deduplicated across files but not within a file.

    Each line is stored as many times as its maximum count in any one file, numbered by `copy_no`.
    On the first copy, `overlap_lines` counts the duplicates dropped from other files.
    """

    def __init__(self, spark: SparkSession, name: str, buckets: int = 256):
        schema = (
            f"bucket_name string, {CLEAN_FIELDS}, copy_no bigint, overlap_lines bigint"
        )
        partitioning = ByHash(["bucket_name"], buckets)
        self.table = KeyedTable(
            spark, name, schema, {"overlap_lines": SUM}, partitioning
        )

    def apply(self, uploads: DataFrame) -> None:
        """Overwrite the lines of buckets with files in `uploads`, leaving the rest unchanged."""
        csv_uploads = uploads.filter(is_csv_in(DAY_FOLDER) | is_csv_in(REGION_FOLDER))
        lines = (
            clean_lines(
                filter_and_log_skipped(
                    scan_files(get_latest_uploads(csv_uploads), OBJECT_KEY_COLUMNS)
                )
            )
            .groupBy(*OBJECT_KEY_COLUMNS, *_LINE_COLUMNS)
            .count()
            .groupBy("bucket_name", *_LINE_COLUMNS)
            .agg(F.max("count").alias("copies"), F.sum("count").alias("delivered"))
            .withColumn("copy_no", expr("explode(sequence(1, copies))"))
            .withColumn("overlap_lines", expr("if(copy_no = 1, delivered - copies, 0)"))
            .drop("copies", "delivered")
        )
        affected_partitions = collect_set(self.table.partitioning.value())
        affected_buckets = save(
            csv_uploads.select("bucket_name").distinct(), touched=affected_partitions
        )

        def replace_buckets(existing: DataFrame, updates: DataFrame) -> DataFrame:
            return existing.join(
                affected_buckets.for_join(), "bucket_name", "left_anti"
            ).unionByName(updates)

        self.table.update(
            lines, replace_buckets, partitions=affected_buckets.figures["touched"]
        )

    def summary(self) -> DataFrame:
        """Return the line count, finite sales total and overlap per bucket, day and country."""
        finite_sales = when(is_finite(col("sales")), col("sales"))
        return (
            self.table.read()
            .groupBy(
                "bucket_name", utc_day("invoice_date").alias("sales_day"), "country"
            )
            .agg(
                count("*").alias("line_count"),
                sum_money(finite_sales).alias("total_sales"),
                F.sum("overlap_lines").alias("overlap_lines"),
            )
        )
