"""Commands that run a batch job."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstream.cli import options
from tillstream.cli.options import (
    Arguments,
    command,
    mutually_exclusive,
    option,
    required_option,
)
from tillstream.functions.times import HOUR
from tillstream.jobs import (
    keyed_stats,
    landing,
    line_tables,
    loads,
    stored_files,
    word_count,
)
from tillstream.jobs.archive import SalesArchive
from tillstream.jobs.consolidation import ConsolidatedLines
from tillstream.jobs.split import SplitTarget, extract_subsets
from tillstream.jobs.warehouse import WarehouseTables
from tillstream.operators.cleaning import clean_lines
from tillstream.operators.repair import repair_lines
from tillstream.plans.catalog import discover_queries
from tillstream.sources.exports import infer_export_types
from tillstream.sources.uploads import DAY_FOLDER, REGION_FOLDER
from tillstream.storage.objects import list_files_recursive
from tillstream.storage.tables import Load, open_table, read_table

LOAD_TABLES = {
    "country-log": loads.CountrySalesLog,
    "customer-stats": loads.CustomerStats,
    "customer-windows": loads.CustomerWindowSales,
    "products": loads.ProductCatalog,
}


def _parse_day_limit(text: str) -> int | None:
    return None if text == "all" else int(text)


def _parse_key_value(text: str) -> tuple[str, int]:
    key, value = text.rsplit("=", 1)
    return key, int(value)


@command(
    "split",
    *options.EXPORT_OPTIONS,
    required_option("--target", "the bucket or folder to land the files in"),
    options.FOLDERS_OPTION,
    option("--by", "what to split by", choices=["day", "region"], default="day"),
    option(
        "--days",
        "how many of the first days seen, or 'all'",
        type=_parse_day_limit,
        default=1,
    ),
)
def split(spark: SparkSession, args: Arguments) -> DataFrame:
    """Split an export into CSV files by day or country, and list the files."""
    target = SplitTarget(spark, args.target, args.folders)
    if args.by == "region":
        target.split_by_country(options.load_export(spark, args))
        return target.files(target.region_folder).drop("path")
    target.split_by_day(options.load_export(spark, args), args.days)
    return target.files(target.day_folder).drop("path")


@command(
    "extract",
    *options.EXPORT_OPTIONS,
    required_option("--country", "the country, exactly as the export has it"),
    required_option("--day", "the day as YYYY-MM-DD", type=date.fromisoformat),
    required_option("--target", "a new folder for both subsets"),
)
def extract(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the raw lines for one country and for one day as CSV, and count each subset."""
    lines = extract_subsets(
        options.load_export(spark, args), args.country, args.day, args.target
    )
    return lines.groupBy("subset").count()


@command("typed", *options.EXPORT_OPTIONS)
def typed(spark: SparkSession, args: Arguments) -> DataFrame:
    """Read an export and infer its column types."""
    return infer_export_types(options.load_export(spark, args))


@command("list", required_option("--target", "a bucket or folder"))
def list_target(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the files in a folder recursively, including empty and hidden files."""
    return list_files_recursive(spark, args.target)


@command(
    "land",
    options.UPLOAD_LOG_OPTION,
    required_option("--target", "the folder beneath which the buckets go"),
)
def land(spark: SparkSession, args: Arguments) -> DataFrame:
    """Copy uploads into a folder without overwriting any file, and verify them."""
    attempted_uploads = landing.land_uploads(options.uploads(spark, args), args.target)
    return landing.verify_landing(attempted_uploads, args.target)


@command(
    "totals",
    *options.EXPORT_OPTIONS,
    *options.SALES_TABLE_OPTIONS,
    options.window_option(),
    options.LOAD_OPTION,
)
def totals(spark: SparkSession, args: Arguments) -> None:
    """Aggregate an export directly into the country and customer sales tables."""
    options.open_sales_tables(spark, args).add(
        clean_lines(options.load_export(spark, args)), args.load
    )


@command(
    "append",
    *options.EXPORT_OPTIONS,
    *options.WAREHOUSE_TABLE_OPTIONS,
    required_option("--journal", "the folder that records what has been appended"),
    required_option(
        "--load", "a name for this run, which makes repeating it harmless", type=Load
    ),
    options.window_option(),
)
def append(spark: SparkSession, args: Arguments) -> None:
    """Append an export's totals to two standard catalog tables."""
    tables = WarehouseTables(
        spark, args.country_table, args.customer_table, args.journal
    )
    tables.append_lines(
        clean_lines(options.load_export(spark, args)), args.load, args.window_seconds
    )


@command(
    "archive",
    *options.SALES_TABLE_OPTIONS,
    required_option("--archive-table", options.TABLE_HELP),
    required_option(
        "--before", "the first day to keep, as YYYY-MM-DD", type=date.fromisoformat
    ),
    options.window_option(),
)
def archive(spark: SparkSession, args: Arguments) -> None:
    """Roll up old windows from both sales tables into daily totals."""
    tables = options.open_sales_tables(spark, args)
    SalesArchive(spark, args.archive_table, tables).take_before(args.before)


@command(
    "consolidate",
    options.OBJECT_STORE_OPTION,
    options.TABLE_OPTION,
    option("--bucket", "read only this bucket; may be repeated", action="append"),
)
def consolidate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge each bucket's daily and per-country files into one table of lines."""
    uploads = options.uploads(spark, args)
    lines = ConsolidatedLines(spark, args.table)
    lines.apply(
        uploads.filter(uploads.bucket_name.isin(args.bucket))
        if args.bucket
        else uploads
    )
    return lines.summary()


@command(
    "hourly",
    options.OBJECT_STORE_OPTION,
    options.TABLE_OPTION,
    option("--folder", "the folder to read in each bucket", default=REGION_FOLDER),
    options.window_option(HOUR),
    options.LOAD_OPTION,
)
def hourly(spark: SparkSession, args: Arguments) -> None:
    """Aggregate stored files into hourly sales per country, and append them to a table."""
    stored_files.append_country_sales(
        options.uploads(spark, args),
        args.table,
        args.folder,
        args.window_seconds,
        args.load,
    )


@command(
    "backfill",
    options.OBJECT_STORE_OPTION,
    *options.SALES_TABLE_OPTIONS,
    option("--folder", "the folder to read in each bucket", default=DAY_FOLDER),
    options.window_option(),
)
def backfill(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rebuild both sales tables from stored daily files, and list the skipped files."""
    tables = options.open_sales_tables(spark, args)
    return stored_files.backfill(options.uploads(spark, args), tables, args.folder)


@command(
    "rewrites",
    options.UPLOAD_LOG_OPTION,
    options.TABLE_OPTION,
    option("--folder", "the folder to read in each bucket", default=DAY_FOLDER),
)
def rewrites(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge daily file uploads into a table, and show sales corrections from overwritten files."""
    contributions = stored_files.FileContributions(spark, args.table)
    contributions.apply(options.uploads(spark, args), args.folder)
    return contributions.corrections()


@command("quarantine", options.LINES_OPTION, options.TABLE_OPTION, options.LOAD_OPTION)
def quarantine(spark: SparkSession, args: Arguments) -> DataFrame:
    """Append invalid lines to a quarantine table, and count its rows by reason."""
    table = line_tables.quarantine(
        options.open_lines_source(spark, args).read(), args.table, args.load
    )
    return table.read().groupBy("reason").count()


@command("repair", option("table", "a quarantine table"))
def repair(spark: SparkSession, args: Arguments) -> DataFrame:
    """Recover quarantined lines that have only formatting errors."""
    return repair_lines(read_table(spark, args.table))


@command("dedup", options.LINES_OPTION, options.TABLE_OPTION, options.LOAD_OPTION)
def dedup(spark: SparkSession, args: Arguments) -> None:
    """Deduplicate lines, keeping the earliest received, and append them to a table."""
    line_tables.deduplicate(
        options.open_lines_source(spark, args).read(), args.table, args.load
    )


@command(
    "load",
    option("kind", "what the table holds", choices=LOAD_TABLES),
    options.LINES_OPTION,
    options.TABLE_OPTION,
)
def load(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load lines into a table incrementally, one complete arrival month at a time."""
    table = LOAD_TABLES[args.kind](spark, args.table)
    table.apply(clean_lines(options.open_lines_source(spark, args).read()))
    return table.read()


@command(
    "keyed-stats",
    mutually_exclusive(
        option("--input", "Parquet files with the columns k and v"),
        option(
            "--pairs", "literal pairs such as a=1 b=2", type=_parse_key_value, nargs="+"
        ),
    ),
    required_option("--report", "a new folder for the report lines"),
)
def report_keyed_stats(spark: SparkSession, args: Arguments) -> DataFrame:
    """Report the sum, count and average per key."""
    if args.input:
        pairs = options.open_parquet_source(spark, args.input, "keyed_pairs").read()
    else:
        pairs = keyed_stats.pairs_from_list(spark, args.pairs)
    return keyed_stats.write_report(pairs, args.report).select("report_line")


@command(
    "word-count",
    required_option("--input", "text files"),
    required_option("--report", "a new folder for the counts"),
)
def count_words(spark: SparkSession, args: Arguments) -> None:
    """Count the words in text files."""
    counts = word_count.count_words(spark.read.text(args.input), "value")
    word_count.write_counts(counts, args.report)


@command("show", option("table", options.TABLE_HELP))
def show(spark: SparkSession, args: Arguments) -> DataFrame:
    """Read a table maintained by one of the jobs."""
    return read_table(spark, args.table)


@command("unused", option("table", options.TABLE_HELP))
def unused(spark: SparkSession, args: Arguments) -> None:
    """Print a table's unused folders. Delete them only while no job is using the table."""
    for folder in open_table(spark, args.table).unused_folders():
        print(folder)


@command(
    "query",
    option("name", "one of: %(choices)s", choices=discover_queries(), metavar="name"),
    required_option("--data", "the folder that holds the datasets"),
)
def query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a named query."""
    return discover_queries()[args.name](spark, args.data)
