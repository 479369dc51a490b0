"""Named queries that incrementally load the export into tables and maintain them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstream.jobs import loads
from tillstream.jobs.archive import SalesArchive
from tillstream.plans import inputs
from tillstream.storage.scratch import create_scratch_folder
from tillstream.storage.tables import Load

ARCHIVE_CUTOFFS = (date(2024, 5, 1), date(2024, 8, 1), date(2024, 8, 1))


def append_sales_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each load's country totals, then replay the last load to show it is idempotent."""
    lines = inputs.load_valid_lines(spark, data_dir)
    sales_log = loads.CountrySalesLog(spark, create_scratch_folder(spark, "sales-log"))
    if months := sales_log.apply(lines):
        sales_log.apply(lines.filter(loads.load_month() == months[-1]))
    return sales_log.read()


def upsert_customer_window_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each load into the customer summary so late-arriving lines update their window."""
    sales = loads.CustomerWindowSales(
        spark, create_scratch_folder(spark, "customer-sales")
    )
    sales.apply(inputs.load_valid_lines(spark, data_dir))
    return sales.read()


def merge_customer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each load into per-customer running totals and return the totals after every load."""
    scratch_dir = create_scratch_folder(spark, "customer-stats")
    stats = loads.CustomerStats(spark, f"{scratch_dir}/totals")
    stats.apply(inputs.load_valid_lines(spark, data_dir))
    return stats.read()


def upsert_product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each load into the product catalog, keeping the latest description and price."""
    catalog = loads.ProductCatalog(spark, create_scratch_folder(spark, "products"))
    catalog.apply(inputs.load_valid_lines(spark, data_dir))
    return catalog.read()


def archive_old_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up old windows of both sales tables by day, in two runs and a retry; return all rows."""
    scratch_dir = create_scratch_folder(spark, "archive")
    tables = inputs.get_sales_tables(spark, scratch_dir)
    tables.add(inputs.load_valid_lines(spark, data_dir), Load("export"))
    archive = SalesArchive(spark, f"{scratch_dir}/days", tables)
    # These tables have no other readers, so data superseded by archiving needs no retention.
    for table in (tables.country, tables.customer, archive.table):
        table.retention_seconds = 0
    for cutoff in ARCHIVE_CUTOFFS:
        archive.take_before(cutoff)
    return archive.read()
