"""Named queries that validate, profile and aggregate the invoice export."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.analytics import quality
from tillstream.jobs import line_tables
from tillstream.operators.cleaning import rejected_lines
from tillstream.operators.repair import repair_lines
from tillstream.operators.windows import WINDOW_SECONDS, window_sales
from tillstream.plans import inputs
from tillstream.schemas import INVOICE_COLUMNS
from tillstream.storage.scratch import create_scratch_folder
from tillstream.storage.tables import Load


def clean_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that pass validation, with typed columns and `sales`."""
    lines = inputs.load_valid_lines(spark, data_dir)
    return lines.select("line_id", *INVOICE_COLUMNS, "sales", "received_at")


def quarantine_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid lines to a quarantine table; return each one's reason and offending value."""
    raw_lines = inputs.load_raw_lines(spark, data_dir)
    table = line_tables.quarantine(
        raw_lines, create_scratch_folder(spark, "quarantine")
    )
    return table.read().select("line_id", "reason", "raw_value")


def repair_quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected lines that are valid after normalization, with typed columns and `sales`."""
    lines = repair_lines(rejected_lines(inputs.load_raw_lines(spark, data_dir)))
    return lines.select("line_id", "reason", *INVOICE_COLUMNS, "sales")


def dedup_resent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines into a table, keeping first arrivals; return each line's arrival count."""
    raw_lines = inputs.load_raw_lines(spark, data_dir)
    table = line_tables.deduplicate(
        raw_lines, create_scratch_folder(spark, "distinct-lines")
    )
    return table.read().select("line_id", "received_at", "copies", "last_received_at")


def country_window_sales(
    spark: SparkSession, data_dir: str, width_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Return total sales per window and country."""
    return window_sales(
        inputs.load_valid_lines(spark, data_dir), "country", width_seconds
    )


def customer_window_sales(
    spark: SparkSession, data_dir: str, width_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Return total sales per window and customer."""
    return window_sales(
        inputs.load_valid_lines(spark, data_dir), "customer_id", width_seconds
    )


def batch_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full export into the country and customer tables in one batch and return both."""
    tables = inputs.get_sales_tables(spark, create_scratch_folder(spark, "batch-sales"))
    tables.add(inputs.load_valid_lines(spark, data_dir), Load("export"))
    return tables.read()


def parse_invoice_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line's date, in any supported format, into a timestamp, day and window."""
    return quality.parse_line_dates(inputs.load_raw_lines(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column's missing values, cardinality, length and skew."""
    return quality.column_profile(inputs.load_raw_lines(spark, data_dir))


def daily_reject_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of lines accepted, or rejected by each rule, per arrival day."""
    return quality.daily_reject_rates(inputs.load_raw_lines(spark, data_dir))


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data that six allowed-lateness thresholds would drop, to help set a watermark."""
    return quality.lateness_profile(inputs.load_raw_lines(spark, data_dir))


def guest_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much excluding guest sales understates revenue, per country and month."""
    return quality.guest_sales(inputs.load_raw_lines(spark, data_dir))
