"""Stateful streaming aggregations: watermarked windows and running totals per key."""

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, stack, window
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.money import sum_money
from tillstream.functions.times import DAY, HOUR, add_seconds
from tillstream.jobs.keyed_stats import keyed_stats
from tillstream.jobs.sales_tables import SUMMARY_SCHEMA, SUMMARY_KEYS
from tillstream.jobs.warehouse import WarehouseTables
from tillstream.operators.cleaning import clean_lines, filter_finite_sales
from tillstream.operators.windows import WINDOW_SECONDS
from tillstream.storage.scratch import save
from tillstream.storage.tables import GREATEST, KeyedTable, Load
from tillstream.streaming.runner import (
    AVAILABLE_NOW,
    RunConfig,
    start_parquet_sink,
    start_foreach_batch,
)

log = logging.getLogger(__name__)

_WINDOW_FIELDS = f"{SUMMARY_SCHEMA}, line_count bigint"
_EPOCH_OFFSET_SECONDS = date(1970, 1, 1).toordinal() * DAY


def aggregate_sales_with_watermark(
    raw_df: DataFrame,
    width_seconds: int,
    delay_seconds: int,
    summaries: Collection[str],
) -> DataFrame:
    """Aggregate a stream of raw lines into sales and line counts per `summary`, window and key.

    A window closes once an invoice date is `delay_seconds` past its end. Its state is then
    evicted, and any lines that arrive for it later are dropped.
    """
    # Spark's watermark starts at the Unix epoch, so lines from a till with a reset clock would be
    # late immediately. Shift event time forward by whole windows, then back after aggregating.
    offset_seconds = (
        (_EPOCH_OFFSET_SECONDS + delay_seconds + width_seconds)
        // width_seconds
        * width_seconds
    )
    stack_args = (
        column for name in summaries for column in (lit(name), SUMMARY_KEYS[name])
    )
    stacked_keys = stack(lit(len(summaries)), *stack_args).alias("summary", "key")
    return (
        filter_finite_sales(clean_lines(raw_df))
        .select(
            add_seconds("invoice_date", offset_seconds).alias("event_time"),
            stacked_keys,
            "sales",
        )
        .withWatermark("event_time", f"{delay_seconds} seconds")
        .groupBy(window("event_time", f"{width_seconds} seconds"), "summary", "key")
        .agg(sum_money("sales").alias("total_sales"), count("*").alias("line_count"))
        .select(
            "summary",
            add_seconds("window.start", -offset_seconds).alias("start_date_time"),
            add_seconds("window.end", -offset_seconds).alias("end_date_time"),
            "key",
            "total_sales",
            "line_count",
        )
    )


def _advance_state(replayed_df: DataFrame) -> None:
    """Force evaluation of an already written batch, which Spark needs to update its state store."""
    replayed_df.write.format("noop").mode("append").save()


class LateDataMonitor:
    """Reports rows dropped by the watermark. Call `check` periodically while the query runs."""

    def __init__(self, query: StreamingQuery):
        self._query = query
        self._last_batch = -1
        self.dropped = 0

    def check(self) -> int:
        """Log the rows dropped since the last call and return the cumulative count.

        Lines are pre-aggregated before the watermark applies, so this counts partial window totals.
        """
        for progress in self._query.recentProgress:
            if progress.batchId > self._last_batch and progress.numInputRows:
                self._last_batch = progress.batchId
                dropped_count = sum(
                    op.numRowsDroppedByWatermark for op in progress.stateOperators
                )
                if dropped_count:
                    log.warning(
                        "Batch %d dropped %d late partial totals",
                        progress.batchId,
                        dropped_count,
                    )
                self.dropped += dropped_count
        return self.dropped


class ClosedWindowWriter:
    """Appends one final row per country and window to `<folder>/windows`, and never updates it."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        delay_seconds: int = 2 * HOUR,
        width_seconds: int = WINDOW_SECONDS,
    ):
        self.spark = spark
        self.folder = folder
        self.delay_seconds = delay_seconds
        self.width_seconds = width_seconds

    def start(
        self, raw_df: DataFrame, run: RunConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start the query on a stream of raw lines."""
        totals_df = aggregate_sales_with_watermark(
            raw_df, self.width_seconds, self.delay_seconds, ["country"]
        )
        checkpoint_path = f"{self.folder}/checkpoint"
        output_path = f"{self.folder}/windows"
        return start_parquet_sink(
            totals_df.drop("summary"), checkpoint_path, output_path, run
        )

    def read(self) -> DataFrame:
        """Return the windows closed so far."""
        return self.spark.read.schema(_WINDOW_FIELDS).parquet(f"{self.folder}/windows")


def start_warehouse_feed(
    raw_df: DataFrame,
    tables: WarehouseTables,
    checkpoint_path: str,
    run: RunConfig = AVAILABLE_NOW,
    delay_seconds: int = 2 * HOUR,
    width_seconds: int = WINDOW_SECONDS,
) -> StreamingQuery:
    """Append each window's country and customer totals to the warehouse once the window closes."""

    def append_batch(closed_windows_df: DataFrame, load: Load) -> None:
        tables.append_totals(save(closed_windows_df.drop("line_count")).rows, load)

    totals_df = aggregate_sales_with_watermark(
        raw_df, width_seconds, delay_seconds, SUMMARY_KEYS
    )
    return start_foreach_batch(totals_df, checkpoint_path, append_batch, run)


class RunningKeyedStats:
    """Maintains a table of the sum, count and average per key from a stream of key-value pairs."""

    # A batch holds cumulative totals for updated keys, so the row with the highest count is latest.
    _NEWEST = "max_by({}, value_count)"

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        schema = "k string, total bigint, value_count bigint, average double"
        merge_rules = {
            "total": self._NEWEST,
            "value_count": GREATEST,
            "average": self._NEWEST,
        }
        self.table = KeyedTable(spark, f"{folder}/stats", schema, merge_rules)

    def start(
        self, pairs_df: DataFrame, run: RunConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start the query on a stream of key-value pairs."""
        checkpoint_path = f"{self.folder}/checkpoint"
        return start_foreach_batch(
            keyed_stats(pairs_df), checkpoint_path, self._store, run, "update"
        )

    def _store(self, updates_df: DataFrame, load: Load) -> None:
        if not self.table.add(updates_df, load):
            _advance_state(updates_df)
