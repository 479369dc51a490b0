"""Shared CLI options, and helpers for declaring commands and opening their sources and tables."""

import argparse
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillstream.jobs.sales_tables import SalesTables
from tillstream.jobs.split import DEFAULT_FOLDERS
from tillstream.operators.windows import WINDOW_SECONDS
from tillstream.schemas import DATASET_SCHEMAS
from tillstream.sources.datasets import ParquetSource
from tillstream.sources.exports import FORMATS, read_export
from tillstream.sources.kafka import KafkaTopic
from tillstream.sources.stores import FolderStore, ObjectStore, UploadLogStore
from tillstream.storage.tables import Load
from tillstream.streaming.file_batches import RateLimit
from tillstream.streaming.messaging import Topic, Topics

Arguments = argparse.Namespace
Option = Callable[[argparse.ArgumentParser], object]
Action = Callable[[SparkSession, Arguments], DataFrame | None]


class Command(NamedTuple):
    """A subcommand. The docstring of `run` is its help text; any returned DataFrame is shown."""

    name: str
    options: Sequence[Option]
    run: Action


def command(name: str, *options: Option) -> Callable[[Action], Command]:
    """Return a decorator that wraps a `(spark, args)` function in a `Command`."""
    return lambda run: Command(name, options, run)


def option(name: str, help_text: str, **kwargs: object) -> Option:
    """Declare a CLI argument, forwarding `kwargs` to `ArgumentParser.add_argument`."""
    return lambda parser: parser.add_argument(name, help=help_text, **kwargs)


def required_option(name: str, help_text: str, **kwargs: object) -> Option:
    """Declare a required option."""
    return option(name, help_text, required=True, **kwargs)


def mutually_exclusive(*options: Option) -> Option:
    """Declare a group of options, exactly one of which must be provided."""

    def add_group(parser: argparse.ArgumentParser) -> None:
        group = parser.add_mutually_exclusive_group(required=True)
        for add_option in options:
            add_option(group)

    return add_group


def window_option(default: int = WINDOW_SECONDS) -> Option:
    """Declare the window duration option."""
    return option(
        "--window-seconds", "the width of a window", type=int, default=default
    )


TABLE_HELP = "a location, or a catalog name such as sales.totals"
TABLE_OPTION = required_option("--table", TABLE_HELP)
SALES_TABLE_OPTIONS = (
    required_option("--country-table", TABLE_HELP),
    required_option("--customer-table", TABLE_HELP),
)
WAREHOUSE_TABLE_OPTIONS = (
    required_option(
        "--country-table", "an ordinary catalog table; it is created if it is missing"
    ),
    required_option("--customer-table", "another one"),
)
LOAD_OPTION = option(
    "--load", "a name for this run, which makes repeating it harmless", type=Load
)
EXPORT_OPTIONS = (
    required_option("--input", "the invoice export"),
    option(
        "--format", "by default Parquet if the name says so, else CSV", choices=FORMATS
    ),
)
LINES_OPTION = required_option(
    "--input", "Parquet files of invoice lines with line_id and received_at"
)
FOLDERS_OPTION = option(
    "--folders", "the country folder and the day folder", default=DEFAULT_FOLDERS
)
UPLOAD_LOG_OPTION = required_option(
    "--upload-log", "Parquet files of uploads with their bytes"
)
OBJECT_STORE_OPTION = mutually_exclusive(
    option("--objects", "the folder or scheme beneath which the buckets lie"),
    option("--upload-log", "Parquet files of uploads with their bytes"),
)
MESSAGE_STORE_OPTION = mutually_exclusive(
    option(
        "--messages",
        "a folder of topics or, without --topic, Parquet files of messages",
    ),
    option("--kafka", "the brokers as host:port, separated by commas"),
)
MESSAGE_OPTIONS = (MESSAGE_STORE_OPTION, option("--topic", "the topic to read"))
POLL_INTERVAL_OPTION = option(
    "--every", "keep running, and look for input at this many seconds", type=float
)
RATE_LIMIT_OPTIONS = (
    option("--max-files", "the most files to take in one batch", type=int),
    option(
        "--pause",
        "the seconds to wait between two batches of files",
        type=float,
        default=0,
    ),
)


def get_rate_limit(args: Arguments) -> RateLimit:
    """Return the rate limit specified by `RATE_LIMIT_OPTIONS`."""
    return RateLimit(args.max_files, args.pause)


def open_parquet_source(spark: SparkSession, path: str, dataset: str) -> ParquetSource:
    """Open a Parquet source with the given dataset's schema."""
    return ParquetSource(spark, path, DATASET_SCHEMAS[dataset])


def load_export(spark: SparkSession, args: Arguments) -> DataFrame:
    """Read raw lines from the export specified by `EXPORT_OPTIONS`."""
    return read_export(spark, args.input, args.format)


def open_lines_source(spark: SparkSession, args: Arguments) -> ParquetSource:
    """Open the source of raw invoice lines specified by `LINES_OPTION`."""
    return open_parquet_source(spark, args.input, "invoice_lines")


def uploads(spark: SparkSession, args: Arguments, with_bytes: bool = True) -> DataFrame:
    """Read the files specified by `OBJECT_STORE_OPTION` or `UPLOAD_LOG_OPTION` as an upload log."""
    if args.upload_log:
        return open_parquet_source(spark, args.upload_log, "bucket_objects").read()
    return FolderStore(spark, args.objects).uploads(
        getattr(args, "folder", ""), with_bytes
    )


def open_object_store(spark: SparkSession, args: Arguments) -> ObjectStore:
    """Open the object store specified by `OBJECT_STORE_OPTION` for file lookups by path."""
    if args.upload_log:
        return UploadLogStore(
            open_parquet_source(spark, args.upload_log, "bucket_objects")
        )
    return FolderStore(spark, args.objects)


def messages(
    spark: SparkSession, args: Arguments
) -> KafkaTopic | Topic | ParquetSource:
    """Open the message source specified by `MESSAGE_OPTIONS`."""
    if args.kafka:
        if not args.topic:
            raise SystemExit("--kafka needs a --topic")
        return KafkaTopic(spark, args.kafka, args.topic)
    if args.topic:
        return Topics(spark, args.messages).topic(args.topic)
    return open_parquet_source(spark, args.messages, "notifications")


def open_sales_tables(spark: SparkSession, args: Arguments) -> SalesTables:
    """Open the tables specified by `SALES_TABLE_OPTIONS`, using the `window_option` duration."""
    return SalesTables(
        spark, args.country_table, args.customer_table, args.window_seconds
    )
