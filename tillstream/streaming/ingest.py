"""Notification-driven ingestion of cleaned invoice lines, processing each file exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.money import sum_money
from tillstream.functions.numbers import is_finite
from tillstream.jobs.sales_tables import SUMMARY_KEYS, SalesTables
from tillstream.operators.windows import WINDOW_SECONDS
from tillstream.schemas import CLEAN_FIELDS
from tillstream.session import run_concurrently
from tillstream.sources.notifications import (
    ACCEPTED,
    extract_csv_notifications,
    classify_notifications,
)
from tillstream.sources.stores import ObjectStore
from tillstream.storage.scratch import cached, configured_folder
from tillstream.storage.tables import AppendTable, Load
from tillstream.streaming.file_batches import (
    DEFAULT_RATE_LIMIT,
    PATH_BUCKETS,
    BatchSink,
    FileBatchProcessor,
    RateLimit,
)
from tillstream.streaming.runner import (
    AVAILABLE_NOW,
    RunConfig,
    start_parquet_sink,
    start_foreach_batch,
)


class FileIngestor(FileBatchProcessor):
    """Ingests the files referenced by a notification stream, skipping invalid messages.

    Attributes:
        skipped_messages: deliveries that are malformed or do not reference a CSV file.
        mentions: the number of deliveries per path in each micro-batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: ObjectStore,
        folder: str,
        path_buckets: int = PATH_BUCKETS,
    ):
        super().__init__(spark, store, folder, path_buckets)
        self.skipped_messages = AppendTable(
            spark,
            self.folder / "skipped_messages",
            "message_id string, outcome string, path string, payload binary",
        )
        self.mentions = AppendTable(
            spark, self.folder / "mentions", "path string, count bigint"
        )

    def start(
        self,
        messages: DataFrame,
        sink: BatchSink,
        run: RunConfig = AVAILABLE_NOW,
        pace: RateLimit = DEFAULT_RATE_LIMIT,
    ) -> StreamingQuery:
        """Start the ingest query. `pace` rate-limits file reads regardless of micro-batch size."""

        def process_batch(notifications: DataFrame, load: Load) -> None:
            paths = notifications.filter(col("outcome") == ACCEPTED).select("path")
            skipped = notifications.filter(col("outcome") != ACCEPTED).select(
                col("message_id").cast("string"), "outcome", "path", "payload"
            )
            with cached(notifications):
                # Populate the cache first, so the concurrent actions don't each parse the messages.
                self.mentions.append(paths.groupBy("path").count(), load)
                distinct_paths = self.mentions.read(load).select("path")
                run_concurrently(
                    notifications.sparkSession,
                    lambda: self.skipped_messages.append(skipped, load),
                    lambda: self.take(
                        distinct_paths, load, sink, pace, may_repeat=False
                    ),
                )

        checkpoint = self.folder / "checkpoint"
        return start_foreach_batch(
            classify_notifications(messages), checkpoint, process_batch, run
        )

    def outcomes(self) -> DataFrame:
        """Return each notified path's batch, status, line count, sales and `ignored_repeats`."""
        duplicate_count = (F.sum("count") - 1).alias("ignored_repeats")
        files = self.files.read().select(
            "path", "batch_no", "status", "kept_count", "total_sales"
        )
        return files.join(
            self.mentions.read().groupBy("path").agg(duplicate_count), "path"
        )


def make_line_logger(folder: str) -> Callable[[DataFrame], None]:
    """Return a callback that appends lines to `folder` as JSON. A retried batch may log twice."""
    return lambda lines: lines.write.mode("append").json(folder)


class SalesJob:
    """The main job: aggregates notified files into windowed sales per country and per customer.

    State is stored by job name under `state_root`, which defaults to the cluster's checkpoint
    folder. Restarting with the same name resumes where the job stopped.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: ObjectStore,
        country_table: str,
        customer_table: str,
        job_name: str,
        *,
        state_root: str | None = None,
        width_seconds: int = WINDOW_SECONDS,
        period: str = "day",
        path_buckets: int = PATH_BUCKETS,
    ):
        state_root = state_root or configured_folder(spark)
        if not state_root:
            raise ValueError(
                "give a state root or set spark.checkpoint.dir, to keep progress"
            )
        self.job_name = job_name
        self.tables = SalesTables(
            spark, country_table, customer_table, width_seconds, period
        )
        self.ingest = FileIngestor(
            spark, store, f"{state_root}/{job_name}", path_buckets
        )

    def start(
        self,
        messages: DataFrame,
        every_seconds: float | None = None,
        tap: Callable[[DataFrame], None] | None = None,
        pace: RateLimit = DEFAULT_RATE_LIMIT,
    ) -> StreamingQuery:
        """Start the job on a message stream.

        An optional `tap` callback (see `make_line_logger`) gets priced lines before aggregation.
        """

        def tap_and_add(lines: DataFrame, load: Load) -> None:
            tap(lines.drop("line_count"))
            self.tables.add(lines, load)

        keys = "invoice_date", *SUMMARY_KEYS.values()
        aggregate_sink = BatchSink(
            self.tables.add_condensed, keys, self.tables.width_seconds
        )
        sink = BatchSink(tap_and_add) if tap else aggregate_sink
        return self.ingest.start(
            messages, sink, RunConfig(every_seconds, self.job_name), pace
        )


class LineLoader:
    """Appends cleaned lines from notified files to a table, with their `path` and `run_no`."""

    def __init__(
        self,
        spark: SparkSession,
        store: ObjectStore,
        table_name: str,
        folder: str,
        path_buckets: int = PATH_BUCKETS,
    ):
        self.table = AppendTable(
            spark, table_name, f"path string, {CLEAN_FIELDS}, run_no int"
        )
        self.ingest = FileIngestor(spark, store, folder, path_buckets)

    def start(
        self,
        messages: DataFrame,
        run: RunConfig = AVAILABLE_NOW,
        pace: RateLimit = DEFAULT_RATE_LIMIT,
    ) -> StreamingQuery:
        """Start a new run, numbered sequentially from the runs recorded in the state folder."""
        run_no = len(self.ingest.folder.names("runs")) + 1
        self.ingest.folder.create_text(f"runs/{run_no}", "")

        def append_lines(lines: DataFrame, load: Load) -> None:
            self.table.append(
                lines.drop("line_count").withColumn("run_no", lit(run_no)), load
            )

        return self.ingest.start(messages, BatchSink(append_lines), run, pace)

    def loaded_files(self) -> DataFrame:
        """Return each loaded path with its run number, line count and total finite sales."""
        sales = when(is_finite(col("sales")), col("sales"))
        by_file = self.table.read().groupBy("path", "run_no")
        return by_file.agg(
            count("*").alias("line_count"), sum_money(sales).alias("total_sales")
        )


def deduplicate_notifications(messages: DataFrame, salt_buckets: int = 64) -> DataFrame:
    """Return one row per CSV `path`, with its first-seen `message_id` and `published_at`.

    Spark's state store retains paths indefinitely. There is no partial aggregation before the
    shuffle, so a salted first pass deduplicates across up to `salt_buckets` tasks. This limits
    skew from a producer that keeps resending the same path.
    """
    paths = extract_csv_notifications(messages).select(
        "path", "message_id", "published_at"
    )
    salted = paths.withColumn("_salt", spark_partition_id() % salt_buckets)
    return (
        salted.dropDuplicates(["path", "_salt"]).drop("_salt").dropDuplicates(["path"])
    )


def start_path_feed(
    messages: DataFrame, output: str, checkpoint: str, run: RunConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a query that appends the output of `deduplicate_notifications` to a Parquet folder."""
    return start_parquet_sink(
        deduplicate_notifications(messages), checkpoint, output, run
    )


def read_path_feed(messages: DataFrame, output: str) -> DataFrame:
    """Read the rows that `start_path_feed` has written so far for a message stream."""
    return messages.sparkSession.read.schema(
        deduplicate_notifications(messages).schema
    ).parquet(output)
