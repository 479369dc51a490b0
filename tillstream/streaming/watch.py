"""Poll a landing folder for new files without relying on event notifications."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.money import sum_money
from tillstream.functions.text import object_path, split_object_path
from tillstream.functions.times import DAY, utc_day
from tillstream.operators.cleaning import filter_finite_sales
from tillstream.sources.stores import FolderStore
from tillstream.sources.uploads import DAY_FOLDER, OBJECT_KEY_COLUMNS, is_csv_in
from tillstream.storage.tables import MONEY_SUM, SUM, ByPeriod, KeyedTable, Load
from tillstream.streaming.file_batches import (
    DEFAULT_RATE_LIMIT,
    PATH_BUCKETS,
    BatchSink,
    FileBatchProcessor,
    RateLimit,
)
from tillstream.streaming.runner import AVAILABLE_NOW, RunConfig, start_foreach_batch


class FolderWatcher:
    """Maintains line counts and sales per bucket and day from new CSV files in a store.

    Spark's file source skips names that start with `_` or `.`, so the stream is used only as a
    timer. On each trigger, tasks list the store and read any new files.
    """

    def __init__(
        self,
        store: FolderStore,
        state: str,
        period: str = "day",
        path_buckets: int = PATH_BUCKETS,
    ):
        self._store = store
        self.batches = FileBatchProcessor(store.spark, store, state, path_buckets)
        self.table = KeyedTable(
            store.spark,
            f"{state}/totals",
            "bucket_name string, day timestamp, line_count bigint, total_sales double",
            {"line_count": SUM, "total_sales": MONEY_SUM},
            ByPeriod("day", period),
        )

    def start(
        self,
        folder: str = DAY_FOLDER,
        run: RunConfig = AVAILABLE_NOW,
        pace: RateLimit = DEFAULT_RATE_LIMIT,
    ) -> StreamingQuery:
        """Poll `folder` recursively in every bucket. Each file is read once, when first seen."""

        def poll_files(_: DataFrame, load: Load) -> None:
            objects_df = self._store.objects(folder).filter(is_csv_in(folder))
            paths_df = objects_df.select(object_path(*OBJECT_KEY_COLUMNS).alias("path"))
            self.batches.take(
                paths_df, load, BatchSink(self._add, ["invoice_date"], DAY), pace
            )

        timer_df = self._store.spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1
        )
        return start_foreach_batch(
            timer_df, self.batches.folder / "checkpoint", poll_files, run
        )

    def _add(self, daily_sales_df: DataFrame, load: Load) -> None:
        bucket = split_object_path(col("path"))[0].alias("bucket_name")
        aggregates = F.sum("line_count").alias("line_count"), sum_money("sales").alias(
            "total_sales"
        )
        group_keys = bucket, col("invoice_date").alias("day")
        self.table.add(
            filter_finite_sales(daily_sales_df).groupBy(*group_keys).agg(*aggregates),
            load,
        )

    def read(self) -> DataFrame:
        """Return the current totals per bucket and day."""
        day = utc_day("day").alias("sales_day")
        return self.table.read().select("bucket_name", day, "line_count", "total_sales")
