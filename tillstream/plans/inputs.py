"""Inputs and tables shared by the named queries."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.jobs.sales_tables import SalesTables
from tillstream.operators.cleaning import clean_lines, filter_finite_sales
from tillstream.sources.datasets import get_dataset
from tillstream.sources.stores import UploadLogStore

# Stored data is a backlog in which each batch spans months. Live jobs partition by day instead.
BACKLOG_PERIOD = "month"


def load_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw invoice lines."""
    return get_dataset(spark, data_dir, "invoice_lines").read()


def load_valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the invoice lines."""
    return clean_lines(load_raw_lines(spark, data_dir))


def load_finite_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned invoice lines whose sales are finite."""
    return filter_finite_sales(load_valid_lines(spark, data_dir))


def uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the upload log."""
    return get_dataset(spark, data_dir, "bucket_objects").read()


def load_uploads_for_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the upload log across all cores, for queries that parse its files into records."""
    return get_dataset(spark, data_dir, "bucket_objects").read_on_all_cores()


def get_upload_store(spark: SparkSession, data_dir: str) -> UploadLogStore:
    """Return a store for looking up files in the upload log by path."""
    return UploadLogStore(get_dataset(spark, data_dir, "bucket_objects"))


def get_hash_bucket_count(spark: SparkSession) -> int:
    """Return the bucket count for a single-query table, which needs no headroom for growth."""
    return spark.sparkContext.defaultParallelism


def load_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered file notifications."""
    return get_dataset(spark, data_dir, "notifications").read()


def get_sales_tables(spark: SparkSession, folder: str) -> SalesTables:
    """Return the country and customer sales tables in `folder`, partitioned for backlog data."""
    return SalesTables(
        spark, f"{folder}/country", f"{folder}/customer", period=BACKLOG_PERIOD
    )
