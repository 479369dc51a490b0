"""Batch jobs that load the CSV files in an upload log into sales tables."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, when

from tillstream.functions.money import to_cents, sum_money
from tillstream.functions.numbers import is_finite
from tillstream.functions.text import object_path
from tillstream.functions.times import HOUR, utc_day
from tillstream.jobs.sales_tables import SalesTables, preaggregate_sales
from tillstream.operators.cleaning import clean_lines, cast_lines
from tillstream.operators.windows import window_sales
from tillstream.sources.invoice_files import OK, read_records, scan_files
from tillstream.sources.uploads import (
    DAY_FOLDER,
    OBJECT_KEY_COLUMNS,
    REGION_FOLDER,
    get_first_and_latest_uploads,
    is_csv_in,
    get_latest_uploads,
    upload_order,
)
from tillstream.storage.scratch import save
from tillstream.storage.tables import GREATEST, AppendTable, ByHash, KeyedTable, Load

log = logging.getLogger(__name__)

HOURLY_SCHEMA = (
    "window_start timestamp NOT NULL, window_end timestamp NOT NULL, "
    "country string NOT NULL, total_sales double NOT NULL"
)


def append_country_sales(
    uploads: DataFrame,
    table_name: str,
    folder: str = REGION_FOLDER,
    width_seconds: int = HOUR,
    load: Load | None = None,
) -> AppendTable:
    """Append sales per window and country to a table, reading `folder` in every bucket.

    Only the latest upload of each file is used. Unreadable files and invalid lines are skipped.
    Pass `load` to make reruns idempotent.
    """
    table = AppendTable(uploads.sparkSession, table_name, HOURLY_SCHEMA)
    lines = clean_lines(
        read_records(get_latest_uploads(uploads.filter(is_csv_in(folder))))
    )
    table.append(
        window_sales(lines, "country", width_seconds).toDF(*table.schema.names), load
    )
    return table


def backfill(
    uploads: DataFrame, tables: SalesTables, folder: str = DAY_FOLDER
) -> DataFrame:
    """Rebuild both sales tables for the days the stored files cover, leaving other days unchanged.

    Returns the `path` and `status` of the skipped files.
    """
    files = get_latest_uploads(uploads.filter(is_csv_in(folder)))
    is_skipped = col("status") != OK
    lines = cast_lines(scan_files(files, OBJECT_KEY_COLUMNS)).filter(
        is_skipped | isnotnull("sales")
    )
    # Only skipped files keep their path, so one pass yields both the totals and the report.
    lines = lines.withColumn("path", when(is_skipped, object_path(*OBJECT_KEY_COLUMNS)))
    preaggregated = preaggregate_sales(lines, tables.width_seconds, "path", "status")
    staged = save(preaggregated, skipped=count_if(is_skipped))
    tables.replace_days(staged.rows.filter(~is_skipped))
    if staged.figures["skipped"]:
        log.warning("The backfill skipped %d files", staged.figures["skipped"])
    return staged.rows.filter(is_skipped).select("path", "status")


class FileContributions:
    """Each daily file's contribution to daily country sales, for its first and latest upload.

    Tracking sales per file allows a re-upload to retract the lines it supersedes.
    """

    _UPLOAD = (*OBJECT_KEY_COLUMNS, "created_at", "upload_id")
    _FIELDS = (
        "bucket_name string, object_name string, created_at timestamp, upload_id bigint, "
        "sales_day date, country string, sales double"
    )

    def __init__(self, spark: SparkSession, name: str, buckets: int = 256):
        # A replayed upload has identical sales, so either row can be kept.
        merge_rules = {"sales": GREATEST}
        self.table = KeyedTable(
            spark, name, self._FIELDS, merge_rules, ByHash(OBJECT_KEY_COLUMNS, buckets)
        )

    def apply(self, uploads: DataFrame, folder: str = DAY_FOLDER) -> None:
        """Merge uploads into the table. The merge is idempotent and order-independent."""
        files = get_first_and_latest_uploads(uploads.filter(is_csv_in(folder)))
        has_finite_sales = is_finite(col("sales"))
        # Null-day rows are placeholders, so uploads with no valid lines still supersede older ones.
        contributions = (
            cast_lines(scan_files(files, self._UPLOAD))
            .groupBy(
                *self._UPLOAD,
                when(has_finite_sales, utc_day("invoice_date")).alias("sales_day"),
                when(has_finite_sales, col("country")).alias("country"),
            )
            .agg(sum_money(when(has_finite_sales, col("sales"))).alias("sales"))
        )
        self.table.update(contributions, self._without_replaced)

    @staticmethod
    def _with_roles(rows: DataFrame) -> DataFrame:
        object_window = Window.partitionBy(*OBJECT_KEY_COLUMNS)
        return rows.withColumns(
            {
                "is_first": upload_order() == F.min(upload_order()).over(object_window),
                "is_newest": upload_order()
                == F.max(upload_order()).over(object_window),
            }
        )

    def _without_replaced(self, existing: DataFrame, updates: DataFrame) -> DataFrame:
        rows = self._with_roles(existing.unionByName(updates)).filter(
            "is_first OR is_newest"
        )
        return self.table.combined(rows.select(*existing.columns))

    def corrections(self) -> DataFrame:
        """Return first-upload sales, current sales and their difference per day and country."""
        rows = self._with_roles(self.table.read()).filter(isnotnull("sales_day"))
        totals = rows.groupBy("sales_day", "country").agg(
            sum_money(when(col("is_first"), col("sales"))).alias("first_sales"),
            sum_money(when(col("is_newest"), col("sales"))).alias("current_sales"),
        )
        correction = (to_cents("current_sales") - to_cents("first_sales")) / 100
        return totals.withColumn("correction", correction)
