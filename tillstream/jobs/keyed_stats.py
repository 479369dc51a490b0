"""Sum, count and average per key, for pairs of a string key `k` and an integer value `v`."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, format_string, lit

from tillstream.functions.money import round_to_cents
from tillstream.functions.numbers import ratio_or_zero
from tillstream.schemas import require_columns
from tillstream.storage.scratch import save

REPORT_LINE_FORMAT = "Key: %s, Sum: %d, Count: %d, Average: %.2f"


def pairs_from_list(
    spark: SparkSession, pairs: Iterable[tuple[str | None, int | None]]
) -> DataFrame:
    """Create a DataFrame from in-memory key-value pairs."""
    return spark.createDataFrame(list(pairs), "k string, v bigint")


def keyed_stats(pairs: DataFrame) -> DataFrame:
    """Compute `total`, `value_count` and `average` per key on a batch or streaming DataFrame.

    Null keys form their own group. Null values are ignored, and a key without values gets zeros.
    """
    require_columns(pairs, ["k", "v"])
    totals = pairs.groupBy("k").agg(
        coalesce(F.sum("v"), lit(0)).alias("total"), count("v").alias("value_count")
    )
    return totals.withColumn("average", ratio_or_zero(col("total"), col("value_count")))


def write_report(pairs: DataFrame, output_path: str) -> DataFrame:
    """Write one text line per key to a new folder and return the stats with their `report_line`."""
    key = coalesce("k", lit("None"))
    average = round_to_cents(col("average"))
    line = format_string(REPORT_LINE_FORMAT, key, "total", "value_count", average)
    report = save(keyed_stats(pairs).withColumn("report_line", line)).rows
    report.select("report_line").write.text(output_path)
    return report
