"""Named queries over the stored invoice files."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.analytics import files as audits
from tillstream.jobs import landing, stored_files
from tillstream.jobs.consolidation import ConsolidatedLines
from tillstream.plans import inputs
from tillstream.sources.invoice_files import read_uploads
from tillstream.sources.uploads import split_first_and_later_uploads
from tillstream.storage.scratch import create_scratch_folder


def list_bucket_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the latest version of every object in each bucket."""
    return audits.get_latest_objects(inputs.uploads(spark, data_dir))


def read_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records of all CSV uploads. Unreadable files are logged and skipped."""
    return read_uploads(inputs.load_uploads_for_parsing(spark, data_dir))


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the invoice column types of each file to show where dirty data changes the schema."""
    return audits.inferred_types(inputs.load_uploads_for_parsing(spark, data_dir))


def read_typed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts per file and column after casting to the file's inferred types."""
    return audits.count_typed_values(inputs.load_uploads_for_parsing(spark, data_dir))


def file_ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each upload was readable, with its record counts and sales."""
    return audits.ingest_audit(inputs.load_uploads_for_parsing(spark, data_dir))


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct header with its missing and extra columns."""
    return audits.header_drift(inputs.uploads(spark, data_dir))


def duplicate_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files stored under more than one name, whose sales are double-counted."""
    return audits.find_duplicate_files(inputs.uploads(spark, data_dir))


def reconcile_day_and_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile sales between each bucket's day files and country files."""
    return audits.reconcile_splits(inputs.uploads(spark, data_dir))


def hourly_country_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append hourly sales per country from all country files to a table and return its rows."""
    uploads = inputs.uploads(spark, data_dir)
    return stored_files.append_country_sales(
        uploads, create_scratch_folder(spark, "hourly")
    ).read()


def backfill_sales_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return both sales tables, using all day files regardless of notifications."""
    tables = inputs.get_sales_tables(spark, create_scratch_folder(spark, "backfill"))
    stored_files.backfill(inputs.uploads(spark, data_dir), tables)
    return tables.read()


def apply_file_rewrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the original day files, merge their rewrites and return the sales corrections."""
    table_path = create_scratch_folder(spark, "rewrites")
    contributions = stored_files.FileContributions(
        spark, table_path, inputs.get_hash_bucket_count(spark)
    )
    for uploads in split_first_and_later_uploads(inputs.uploads(spark, data_dir)):
        contributions.apply(uploads)
    return contributions.corrections()


def consolidate_landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge day and country files into one table of lines and summarize sales and overlap."""
    folder = create_scratch_folder(spark, "consolidated")
    lines = ConsolidatedLines(spark, folder, inputs.get_hash_bucket_count(spark))
    lines.apply(inputs.load_uploads_for_parsing(spark, data_dir))
    return lines.summary()


def land_without_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy uploads to a write-once directory and report the stored files and rejected writes."""
    target_dir = create_scratch_folder(spark, "write-once")
    attempts = landing.land_uploads(inputs.uploads(spark, data_dir), target_dir)
    return landing.verify_landing(attempts, target_dir)
