"""Exactly-once file processing by path, in batches of bounded size."""

import logging
import math
import time
from collections.abc import Collection, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    expr,
    floor,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tillstream.functions.money import sum_money
from tillstream.functions.numbers import is_finite
from tillstream.functions.times import window_start
from tillstream.operators.cleaning import rejected_lines, cast_lines
from tillstream.operators.running import with_running_totals
from tillstream.schemas import CLEAN_FIELDS, INVOICE_COLUMNS, RAW_FIELDS
from tillstream.session import run_concurrently, scale_partitions_for_rows
from tillstream.sources.invoice_files import MISSING, OK, scan_files
from tillstream.sources.stores import ObjectStore
from tillstream.storage.folders import Folder
from tillstream.storage.scratch import MaterializedRows, save, scratch_scope
from tillstream.storage.tables import (
    GREATEST,
    MONEY_SUM,
    SUM,
    AppendTable,
    ByHash,
    KeyedTable,
    Load,
)
from tillstream.streaming.runner import BatchHandler

log = logging.getLogger(__name__)

FILES_PER_CORE = 1000
PATH_BUCKETS = 256

_LATEST_BATCH_EXPR = "max_by({}, batch_no)"


@dataclass(frozen=True)
class RateLimit:
    """Maximum files per batch (default `FILES_PER_CORE` per core) and the pause between batches."""

    max_files: int | None = None
    pause_seconds: float = 0

    def __post_init__(self):
        if self.max_files is not None and self.max_files < 1:
            raise ValueError("a batch must take at least one file")


DEFAULT_RATE_LIMIT = RateLimit()


@dataclass(frozen=True)
class BatchSink:
    """A handler for each batch's cleaned lines, with the projection and aggregation it needs.

    Lines are persisted only in this projected and aggregated form.

    Attributes:
        handle: receives rows with `path`, `sales` and `line_count`. Must be idempotent per load.
        columns: additional invoice columns that the handler requires.
        width_seconds: if set, each file's lines are pre-aggregated by window and `columns`, with
            finite and non-finite sales grouped separately. `invoice_date` is the window start.
    """

    handle: BatchHandler
    columns: Collection[str] = INVOICE_COLUMNS
    width_seconds: int | None = None


class FileBatchProcessor:
    """Sends the lines of unprocessed files to a sink, tracking progress in a state folder.

    Bad files and invalid lines do not fail processing. They are recorded in the tables below.

    Attributes:
        files: every requested file with its batch, status, line counts and total finite sales.
            Also used to skip paths that were already processed. Missing files are retried when
            requested again.
        records: each batch's output, plus its `rejected` lines. Files are parsed only to populate
            this table, so a resumed batch yields the same rows even if its files have changed.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: ObjectStore,
        folder: str,
        path_buckets: int = PATH_BUCKETS,
    ):
        self.store = store
        self.folder = Folder(spark, folder)
        self.files = KeyedTable(
            spark,
            self.folder / "files",
            "path string, batch_no int, asked_in string, status string, "
            "kept_count bigint, rejected_count bigint, total_sales double",
            {
                "batch_no": GREATEST,
                "asked_in": _LATEST_BATCH_EXPR,
                "status": _LATEST_BATCH_EXPR,
            }
            | {"kept_count": SUM, "rejected_count": SUM, "total_sales": MONEY_SUM},
            ByHash(["path"], path_buckets),
        )
        self.records = AppendTable(
            spark,
            self.folder / "records",
            f"path string, status string, {CLEAN_FIELDS}, line_count bigint, "
            f"rejected struct<{RAW_FIELDS}>",
        )
        self._rested_at = 0.0

    def take(
        self,
        paths: DataFrame,
        request: Load,
        sink: BatchSink,
        pace: RateLimit,
        *,
        may_repeat: bool = True,
    ) -> None:
        """Read each new `path` into the sink in batches. To resume, retry with the same request.

        Set `may_repeat` to False if the paths are already distinct, to avoid a shuffle.
        """

        def next_batch() -> Load:
            return Load(
                request.source, max(self.files.last_number(request.source), 0) + 1
            )

        if self.records.has(next_batch()):
            self._deliver(next_batch(), request, sink)
        new_paths = self._new_paths(paths.distinct() if may_repeat else paths, request)
        for batch_paths in _split_into_batches(new_paths, self.store, pace.max_files):
            time.sleep(max(self._rested_at - time.monotonic(), 0))
            with scratch_scope():
                self.records.append(self._read(batch_paths, sink), next_batch())
                self._deliver(next_batch(), request, sink)
            self._rested_at = time.monotonic() + pace.pause_seconds

    def _new_paths(self, paths: DataFrame, request: Load) -> MaterializedRows:
        """Return the paths that still need processing.

        Reads only the matching buckets of `files` and filters to these paths before any shuffle.
        """
        requested = save(paths, buckets=collect_set(self.files.partitioning.value()))
        if not self.files.sources():
            return requested
        seen = self.files.read(requested.figures["buckets"], among=requested.for_join())
        processed = seen.filter(
            (col("status") != MISSING) | (col("asked_in") == str(request))
        )
        return save(requested.rows.join(processed, "path", "left_anti"))

    def _read(self, paths: DataFrame, sink: BatchSink) -> DataFrame:
        scanned = scan_files(self.store.fetch(paths), ["path"])
        lines = cast_lines(scanned.withColumn("raw", struct(*INVOICE_COLUMNS)))
        rejected = when(col("is_record") & isnull("sales"), col("raw")).alias(
            "rejected"
        )
        keys = ["path", "status", *sink.columns]
        records = lines.select(
            *keys, rejected, "sales", expr("bigint(is_record) AS line_count")
        )
        if sink.width_seconds:
            # Rejected lines keep their values in `rejected`; null the copies to shrink the shuffle.
            masked_cols = {c: when(isnotnull("sales"), col(c)) for c in sink.columns}
            window = window_start("invoice_date", sink.width_seconds)
            records = (
                records.withColumns(masked_cols)
                .withColumn("invoice_date", window)
                .groupBy(*keys, "rejected", is_finite(col("sales")).alias("is_finite"))
                .agg(
                    sum_money("sales").alias("sales"),
                    F.sum("line_count").alias("line_count"),
                )
                .withColumn("sales", when(isnotnull("is_finite"), col("sales")))
                .drop("is_finite")
            )
        missing_fields = (
            f for f in self.records.schema if f.name not in records.columns
        )
        return records.withColumns(
            {f.name: lit(None).cast(f.dataType) for f in missing_fields}
        )

    def _deliver(self, batch: Load, request: Load, sink: BatchSink) -> None:
        """Send a staged batch to the sink and mark its files as processed.

        Files are marked last, so the mark guarantees that the whole batch completed.
        """
        records = self.records.read(batch)
        lines = records.select("path", *sink.columns, "sales", "line_count")
        file_stats = records.groupBy("path", "status").agg(
            expr("sum(if(sales IS NULL, 0, line_count)) AS kept_count"),
            expr("sum(if(sales IS NULL, line_count, 0)) AS rejected_count"),
            sum_money(when(is_finite(col("sales")), col("sales"))).alias("total_sales"),
            lit(batch.number).alias("batch_no"),
            lit(str(request)).alias("asked_in"),
        )
        skipped_count = count_if(col("status") != OK)
        rejected_count = F.sum("rejected_count")
        _, results = run_concurrently(
            records.sparkSession,
            lambda: sink.handle(lines.filter(isnotnull("sales")), batch),
            lambda: save(
                file_stats, skipped_files=skipped_count, rejected_lines=rejected_count
            ),
        )
        self.files.add(results.rows, batch)
        log.info(
            "Batch %d had %d files: %s", batch.number, results.count, results.figures
        )

    def skipped_files(self) -> DataFrame:
        """Return the `path` and `status` of missing or unusable files."""
        return self.files.read().filter(col("status") != OK).select("path", "status")

    def rejected_lines(self) -> DataFrame:
        """Return records that failed validation, with their `path`, `reason` and `raw_value`."""
        records = self.records.read().filter(isnotnull("rejected"))
        exploded = records.withColumn("copy", expr("explode(sequence(1, line_count))"))
        return rejected_lines(exploded.select("path", "rejected.*"))


def _split_into_batches(
    paths: MaterializedRows, store: ObjectStore, max_files: int | None
) -> Iterator[DataFrame]:
    """Yield the paths in batches, using a single store lookup for all batches.

    With `max_files`, paths are batched in sorted order. Otherwise each batch gets one chunk of
    co-located files per core, so the data scanned per batch does not grow with the store.
    """
    spark = paths.rows.sparkSession
    batch_size = max_files or FILES_PER_CORE * spark.sparkContext.defaultParallelism
    num_batches = math.ceil(paths.count / batch_size)
    if num_batches > 1:
        located = store.locate(paths)
        sort_cols = ["path"] if max_files else located.columns
        chunk = floor((col("place") - 1) / (max_files or FILES_PER_CORE))
        with scale_partitions_for_rows(spark, paths.count):
            ranked = with_running_totals(located, [], sort_cols, place=lit(1))
            batched = ranked.withColumns(
                {"run": chunk, "batch": chunk % num_batches}
            ).drop("place")
            partitioned = save(
                batched.hint("rebalance", "batch"), partition_by=["batch"]
            ).rows
        for batch in range(num_batches):
            yield partitioned.filter(col("batch") == batch).drop("batch")
    elif num_batches:
        yield paths.rows
