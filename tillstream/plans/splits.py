"""Named queries that split the export into CSV files."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length

from tillstream.jobs.split import SplitTarget, extract_subsets, list_split_partitions
from tillstream.plans import inputs
from tillstream.storage.scratch import create_scratch_folder


def _size_aggregates(lines: DataFrame) -> list[Column]:
    char_count = sum(length(column) for column in lines.columns)
    return [count("*").alias("line_count"), F.sum(char_count).alias("text_chars")]


def split_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the export by country and return each written partition's line and character counts."""
    target = SplitTarget(spark, create_scratch_folder(spark, "landing"))
    target.split_by_country(inputs.load_raw_lines(spark, data_dir))
    lines = target.country_lines()
    return lines.groupBy("country").agg(*_size_aggregates(lines))


def split_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the export by day; return each partition's line and character counts and time range."""
    target = SplitTarget(spark, create_scratch_folder(spark, "landing"))
    target.split_by_day(inputs.load_raw_lines(spark, data_dir))
    lines = target.day_lines()
    return lines.groupBy("day_text").agg(
        *_size_aggregates(lines),
        F.min("invoice_date").alias("first_time"),
        F.max("invoice_date").alias("last_time"),
    )


def split_first_day(spark: SparkSession, data_dir: str, days: int = 1) -> DataFrame:
    """Write the first `days` days seen in the export as a trial run and return their records."""
    target = SplitTarget(spark, create_scratch_folder(spark, "landing"))
    target.split_by_day(inputs.load_raw_lines(spark, data_dir), max_days=days)
    return target.day_lines()


def distinct_split_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the country and day partitions that a split would write, in first-seen order."""
    return list_split_partitions(inputs.load_raw_lines(spark, data_dir))


def extract_country_and_day(
    spark: SparkSession,
    data_dir: str,
    country: str = "Velmoria",
    day: date = date(2024, 2, 29),
) -> DataFrame:
    """Write one country's and one day's raw lines as CSV for redelivery and return them."""
    export = inputs.load_raw_lines(spark, data_dir)
    return extract_subsets(
        export, country, day, create_scratch_folder(spark, "subsets")
    )
