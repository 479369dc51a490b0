"""Tumbling-window aggregations of cleaned lines by invoice date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, unix_seconds

from tillstream.functions.money import sum_money
from tillstream.functions.times import add_seconds, window_end, window_start

WINDOW_SECONDS = 20


def aggregate_by_window(
    lines: DataFrame, key: str, width_seconds: int, **measures: Column
) -> DataFrame:
    """Aggregate into `start_date_time`, `end_date_time`, `key` and the named measures."""
    start = window_start("invoice_date", width_seconds).alias("start_date_time")
    end = add_seconds("start_date_time", width_seconds).alias("end_date_time")
    return (
        lines.groupBy(start, col(key).alias("key"))
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .select("start_date_time", end, "key", *measures)
    )


def window_sales(
    lines: DataFrame, key: str, width_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Compute `total_sales` per window and `key` value. NaN and infinity propagate."""
    return aggregate_by_window(
        lines, key, width_seconds, total_sales=sum_money("sales")
    )


def lateness_seconds(width_seconds: int = WINDOW_SECONDS) -> Column:
    """Return whole seconds from a line's window end to its arrival; negative if still open."""
    return unix_seconds("received_at") - unix_seconds(
        window_end("invoice_date", width_seconds)
    )
