"""Named queries that run a streaming job until it has processed all available data."""

import math

from pyspark.sql import DataFrame, SparkSession

from tillstream.plans import inputs
from tillstream.plans.inputs import BACKLOG_PERIOD
from tillstream.sources.datasets import get_dataset
from tillstream.sources.notifications import extract_csv_notifications
from tillstream.storage.folders import generate_unique_name
from tillstream.storage.scratch import create_scratch_folder
from tillstream.streaming import ingest, stateful, totals
from tillstream.streaming.export_chain import ingest_sales_export
from tillstream.streaming.file_batches import DEFAULT_RATE_LIMIT, RateLimit
from tillstream.streaming.notice_lag import NotificationLagTracker


def _run_and_read(
    job: totals.MergingStream, spark: SparkSession, data_dir: str
) -> DataFrame:
    job.start(get_dataset(spark, data_dir, "invoice_lines").stream()).awaitTermination()
    return job.read()


def _run_sales_job(
    spark: SparkSession, data_dir: str, pace: RateLimit
) -> ingest.SalesJob:
    scratch_dir = create_scratch_folder(spark, "notified-sales")
    job = ingest.SalesJob(
        spark,
        inputs.get_upload_store(spark, data_dir),
        f"{scratch_dir}/country",
        f"{scratch_dir}/customer",
        f"sales-{generate_unique_name()}",
        state_root=scratch_dir,
        period=BACKLOG_PERIOD,
        path_buckets=inputs.get_hash_bucket_count(spark),
    )
    job.start(
        get_dataset(spark, data_dir, "notifications").stream(), pace=pace
    ).awaitTermination()
    return job


def notified_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each notified file once into the country and customer tables and return both."""
    return _run_sales_job(spark, data_dir, DEFAULT_RATE_LIMIT).tables.read()


def drain_file_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a quarter of the notified files per batch and return each path's outcome."""
    paths = (
        extract_csv_notifications(inputs.load_notifications(spark, data_dir))
        .select("path")
        .distinct()
    )
    files_per_batch = max(math.ceil(paths.count() / 4), 1)
    return _run_sales_job(spark, data_dir, RateLimit(files_per_batch)).ingest.outcomes()


def export_to_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the export by day, publish notifications, ingest the files and return both tables."""
    scratch_dir = create_scratch_folder(spark, "export-to-sales")
    job = ingest_sales_export(
        inputs.load_raw_lines(spark, data_dir),
        f"{scratch_dir}/objects",
        "export",
        f"{scratch_dir}/country",
        f"{scratch_dir}/customer",
        "export-to-sales",
        state_root=scratch_dir,
        period=BACKLOG_PERIOD,
        path_buckets=inputs.get_hash_bucket_count(spark),
    )
    return job.tables.read()


def stream_dedup_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the CSV paths in the notification stream and return each exactly once."""
    scratch_dir = create_scratch_folder(spark, "paths")
    messages = get_dataset(spark, data_dir, "notifications").stream()
    ingest.start_path_feed(
        messages, f"{scratch_dir}/paths", f"{scratch_dir}/checkpoint"
    ).awaitTermination()
    return ingest.read_path_feed(messages, f"{scratch_dir}/paths")


def stream_sales_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out one stream of invoice lines to the country and customer tables and return both."""
    scratch_dir = create_scratch_folder(spark, "fanout")
    tables = inputs.get_sales_tables(spark, scratch_dir)
    return _run_and_read(totals.SalesFanout(tables, scratch_dir), spark, data_dir)


def stream_late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lines up to two hours late and divert later ones; return both per window."""
    job = totals.LateLineRouter(
        spark, create_scratch_folder(spark, "late-lines"), period=BACKLOG_PERIOD
    )
    return _run_and_read(job, spark, data_dir)


def stream_sliding_country_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales per country over one-hour windows that slide every 15 minutes."""
    job = totals.SlidingCountrySales(
        spark, create_scratch_folder(spark, "sliding"), period=BACKLOG_PERIOD
    )
    return _run_and_read(job, spark, data_dir)


def stream_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's activity with a 30-minute inactivity gap."""
    job = totals.CustomerVisits(
        spark, create_scratch_folder(spark, "visits"), period=BACKLOG_PERIOD
    )
    return _run_and_read(job, spark, data_dir)


def stream_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's five best-selling products."""
    job = totals.DailyTopProducts(
        spark, create_scratch_folder(spark, "top"), period=BACKLOG_PERIOD
    )
    return _run_and_read(job, spark, data_dir)


def stream_keyed_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream key-value pairs into a table of running sum, count and average per key; return it."""
    job = stateful.RunningKeyedStats(spark, create_scratch_folder(spark, "keyed-stats"))
    job.start(get_dataset(spark, data_dir, "keyed_pairs").stream()).awaitTermination()
    return job.table.read()


def stream_upload_notice_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each CSV upload with its notification, or flag it as overdue after ten minutes."""
    job = NotificationLagTracker(
        spark, create_scratch_folder(spark, "notice-lag"), period=BACKLOG_PERIOD
    )
    uploads = get_dataset(spark, data_dir, "bucket_objects").stream()
    job.start(
        uploads, get_dataset(spark, data_dir, "notifications").stream()
    ).awaitTermination()
    return job.read()
