"""Commands that run a streaming job. Rerun a command with the same state location to resume it."""

import signal
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstream.cli import options
from tillstream.cli.options import Arguments, command, option, required_option
from tillstream.jobs.warehouse import WarehouseTables
from tillstream.sources.stores import FolderStore
from tillstream.sources.uploads import DAY_FOLDER
from tillstream.streaming import ingest, stateful, totals
from tillstream.streaming.export_chain import ingest_sales_export
from tillstream.streaming.notice_lag import NotificationLagTracker
from tillstream.streaming.runner import RunConfig, stop_gracefully
from tillstream.streaming.watch import FolderWatcher

LINE_STREAMS = {
    "closed-windows": stateful.ClosedWindowWriter,
    "early-totals": totals.ProvisionalTotals,
    "late-lines": totals.LateLineRouter,
    "sliding-sales": totals.SlidingCountrySales,
    "top-products": totals.DailyTopProducts,
    "visits": totals.CustomerVisits,
}

_JOB_OPTIONS = (
    required_option(
        "--job-name", "identifies the job's progress; use it again to resume"
    ),
    option("--state-root", "where progress is kept; by default spark.checkpoint.dir"),
)
_STREAM_OPTIONS = (
    required_option("--state", "the folder for the stream's checkpoint and tables"),
    options.POLL_INTERVAL_OPTION,
)


def follow(query: StreamingQuery) -> None:
    """Wait for a streaming query to terminate, stopping it gracefully on SIGINT or SIGTERM."""
    stop_requested = threading.Event()
    signals = (signal.SIGINT, signal.SIGTERM)
    old_handlers = [
        signal.signal(signum, lambda *_: stop_requested.set()) for signum in signals
    ]
    late_data_monitor = stateful.LateDataMonitor(query)
    try:
        while not query.awaitTermination(2):
            late_data_monitor.check()
            if stop_requested.is_set():
                stop_gracefully(query)
        late_data_monitor.check()
    finally:
        for signum, handler in zip(signals, old_handlers, strict=True):
            signal.signal(signum, handler)


@command(
    "sales",
    *options.MESSAGE_OPTIONS,
    options.OBJECT_STORE_OPTION,
    *options.SALES_TABLE_OPTIONS,
    *_JOB_OPTIONS,
    options.window_option(),
    options.POLL_INTERVAL_OPTION,
    *options.RATE_LIMIT_OPTIONS,
    option("--log-lines", "a folder to which each priced line is appended as JSON"),
)
def sales(spark: SparkSession, args: Arguments) -> None:
    """Stream files from upload notifications into sales totals per country and per customer."""
    job = ingest.SalesJob(
        spark,
        options.open_object_store(spark, args),
        args.country_table,
        args.customer_table,
        args.job_name,
        state_root=args.state_root,
        width_seconds=args.window_seconds,
    )
    line_logger = ingest.make_line_logger(args.log_lines) if args.log_lines else None
    follow(
        job.start(
            options.messages(spark, args).stream(),
            args.every,
            line_logger,
            options.get_rate_limit(args),
        )
    )


@command(
    "export-to-sales",
    *options.EXPORT_OPTIONS,
    required_option("--objects", "the folder or scheme beneath which the bucket lies"),
    required_option("--bucket", "a bucket for this export alone"),
    options.FOLDERS_OPTION,
    *options.SALES_TABLE_OPTIONS,
    *_JOB_OPTIONS,
    *options.RATE_LIMIT_OPTIONS,
)
def whole_chain(spark: SparkSession, args: Arguments) -> None:
    """Split an export by day, publish notifications and stream the files into both sales tables."""
    ingest_sales_export(
        options.load_export(spark, args),
        args.objects,
        args.bucket,
        args.country_table,
        args.customer_table,
        args.job_name,
        folders=args.folders,
        state_root=args.state_root,
        pace=options.get_rate_limit(args),
    )


@command(
    "load-lines",
    *options.MESSAGE_OPTIONS,
    options.OBJECT_STORE_OPTION,
    options.TABLE_OPTION,
    *_STREAM_OPTIONS,
    *options.RATE_LIMIT_OPTIONS,
)
def load_lines(spark: SparkSession, args: Arguments) -> DataFrame:
    """Stream files from upload notifications into a table of cleaned lines."""
    loader = ingest.LineLoader(
        spark, options.open_object_store(spark, args), args.table, args.state
    )
    messages = options.messages(spark, args).stream()
    follow(loader.start(messages, RunConfig(args.every), options.get_rate_limit(args)))
    return loader.loaded_files()


@command("paths", *options.MESSAGE_OPTIONS, *_STREAM_OPTIONS)
def paths(spark: SparkSession, args: Arguments) -> DataFrame:
    """Append deduplicated CSV paths from notifications to 'paths' under the state folder."""
    output = f"{args.state}/paths"
    checkpoint = f"{args.state}/checkpoint"
    messages = options.messages(spark, args).stream()
    follow(ingest.start_path_feed(messages, output, checkpoint, RunConfig(args.every)))
    return ingest.read_path_feed(messages, output)


@command(
    "notice-lag", options.UPLOAD_LOG_OPTION, *options.MESSAGE_OPTIONS, *_STREAM_OPTIONS
)
def notice_lag(spark: SparkSession, args: Arguments) -> DataFrame:
    """Join uploads to their notifications, and show those that are overdue."""
    uploads = options.open_parquet_source(
        spark, args.upload_log, "bucket_objects"
    ).stream()
    messages = options.messages(spark, args).stream()
    job = NotificationLagTracker(
        spark, args.state, id_type=dict(messages.dtypes)["message_id"]
    )
    follow(job.start(uploads, messages, RunConfig(args.every)))
    return job.read().filter("overdue")


@command(
    "watch",
    required_option("--objects", "the folder beneath which the buckets lie"),
    option("--folder", "the folder to watch in each bucket", default=DAY_FOLDER),
    *options.RATE_LIMIT_OPTIONS,
    *_STREAM_OPTIONS,
)
def watch(spark: SparkSession, args: Arguments) -> DataFrame:
    """Watch a folder for new files and maintain daily sales per bucket."""
    job = FolderWatcher(FolderStore(spark, args.objects), args.state)
    follow(job.start(args.folder, RunConfig(args.every), options.get_rate_limit(args)))
    return job.read()


@command(
    "fanout",
    options.LINES_OPTION,
    *options.SALES_TABLE_OPTIONS,
    options.window_option(),
    *_STREAM_OPTIONS,
)
def fanout(spark: SparkSession, args: Arguments) -> None:
    """Update the country and customer sales tables from a stream of raw invoice lines."""
    job = totals.SalesFanout(options.open_sales_tables(spark, args), args.state)
    follow(
        job.start(
            options.open_lines_source(spark, args).stream(), RunConfig(args.every)
        )
    )


@command(
    "append-closed",
    options.LINES_OPTION,
    *options.WAREHOUSE_TABLE_OPTIONS,
    options.window_option(),
    *_STREAM_OPTIONS,
)
def append_closed(spark: SparkSession, args: Arguments) -> None:
    """Append closed windows from a stream of raw lines to two standard catalog tables."""
    journal = f"{args.state}/journal"
    checkpoint = f"{args.state}/checkpoint"
    tables = WarehouseTables(spark, args.country_table, args.customer_table, journal)
    lines = options.open_lines_source(spark, args).stream()
    settings = {"run": RunConfig(args.every), "width_seconds": args.window_seconds}
    follow(stateful.start_warehouse_feed(lines, tables, checkpoint, **settings))


@command(
    "stream",
    option("job", "what to compute", choices=LINE_STREAMS),
    options.LINES_OPTION,
    *_STREAM_OPTIONS,
)
def stream(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run the selected streaming job on raw invoice lines."""
    job = LINE_STREAMS[args.job](spark, args.state)
    follow(
        job.start(
            options.open_lines_source(spark, args).stream(), RunConfig(args.every)
        )
    )
    return job.read()


@command(
    "running-stats",
    required_option("--input", "Parquet files with the columns k and v"),
    *_STREAM_OPTIONS,
)
def running_stats(spark: SparkSession, args: Arguments) -> DataFrame:
    """Maintain a running sum, count and average per key from a stream of key-value pairs."""
    job = stateful.RunningKeyedStats(spark, args.state)
    pairs = options.open_parquet_source(spark, args.input, "keyed_pairs").stream()
    follow(job.start(pairs, RunConfig(args.every)))
    return job.table.read()
