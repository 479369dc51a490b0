"""Data quality reports for the raw export."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    length,
    lit,
    struct,
    substring_index,
    unix_seconds,
    when,
    zeroifnull,
)

from tillstream.functions.money import sum_money
from tillstream.functions.numbers import ratio_or_zero
from tillstream.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    parse_mixed_time,
    utc_day,
    utc_month,
    utc_text,
    window_end,
    window_start,
)
from tillstream.operators.cleaning import (
    clean_lines,
    filter_finite_sales,
    with_reject_reason,
)
from tillstream.operators.columns import with_computed
from tillstream.operators.grains import append_null_row
from tillstream.operators.windows import WINDOW_SECONDS, lateness_seconds
from tillstream.schemas import INVOICE_COLUMNS

ALLOWED_LATENESS_CHOICES = (0, MINUTE, HOUR, 2 * HOUR, DAY, 7 * DAY)


def parse_line_dates(
    export: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Parse each line's date into a timestamp, day and window, all null if parsing fails."""
    timestamp = col("invoice_time")
    timestamp_text = utc_text(timestamp)
    return with_computed(
        export, invoice_time=parse_mixed_time(col("invoice_date"))
    ).select(
        "line_id",
        timestamp,
        substring_index(timestamp_text, " ", 1).alias("day_text"),
        substring_index(timestamp_text, " ", -1).alias("time_text"),
        unix_seconds(timestamp).alias("epoch_seconds"),
        utc_text(window_start(timestamp, window_seconds)).alias("window_start_text"),
        utc_text(window_end(timestamp, window_seconds)).alias("window_end_text"),
    )


def column_profile(
    export: DataFrame, columns: Sequence[str] = INVOICE_COLUMNS
) -> DataFrame:
    """Profile each string column: null, empty and exact distinct counts, max length and mode."""
    value, count = col("value"), col("count")
    frequencies_df = (
        append_null_row(export.select(*columns, lit(True).alias("is_line")))
        .unpivot("is_line", list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.count("is_line").alias("count"))
    )
    most_frequent = F.min(
        when(value.isNotNull(), struct((-count).alias("rarity"), value))
    )
    return frequencies_df.groupBy("column_name").agg(
        F.sum(when(value.isNull(), count).otherwise(0)).alias("null_count"),
        F.sum(when(value == "", count).otherwise(0)).alias("empty_count"),
        F.count(value).alias("distinct_count"),
        F.max(length(value)).alias("max_chars"),
        most_frequent["value"].alias("top_value"),
        zeroifnull(-most_frequent["rarity"]).alias("top_count"),
    )


def daily_reject_rates(export: DataFrame) -> DataFrame:
    """Compute the count and share of valid lines and of each reject reason per arrival day."""
    outcomes_df = (
        with_reject_reason(export)
        .groupBy(
            utc_day("received_at").alias("arrival_day"),
            coalesce("reason", lit("kept")).alias("outcome"),
        )
        .agg(F.count("*").alias("line_count"))
    )
    daily_total = F.sum("line_count").over(Window.partitionBy("arrival_day"))
    return outcomes_df.withColumn("share", col("line_count") / daily_total)


def guest_sales(export: DataFrame) -> DataFrame:
    """Report guest sales excluded from the totals for a missing customer ID, by country and month.

    A guest line is included if it passes all other validation rules. Only finite sales are counted.
    """
    is_guest = coalesce("customer_id", lit("")) == ""
    filled_id = when(is_guest, "0").otherwise(col("customer_id"))
    lines = clean_lines(
        export.withColumns({"is_guest": is_guest, "customer_id": filled_id})
    )
    guest_total = sum_money(when(col("is_guest"), col("sales")))
    return (
        filter_finite_sales(lines)
        .groupBy("country", utc_month("invoice_date").alias("sales_month"))
        .agg(
            sum_money(when(~col("is_guest"), col("sales"))).alias("counted_sales"),
            guest_total.alias("guest_sales"),
            count_if("is_guest").alias("guest_lines"),
            ratio_or_zero(guest_total, sum_money("sales")).alias("guest_share"),
        )
    )


def lateness_profile(
    export: DataFrame,
    thresholds: Sequence[int] = ALLOWED_LATENESS_CHOICES,
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Report the valid lines and sales each allowed lateness threshold (in seconds) would drop."""
    lines = filter_finite_sales(clean_lines(export))
    delays_df = lines.select(lateness_seconds(window_seconds).alias("delay"), "sales")
    late_stats = []
    for threshold in thresholds:
        is_late = col("delay") >= threshold
        late_stats.append(
            struct(
                lit(threshold).alias("allowed_seconds"),
                count_if(is_late).alias("late_lines"),
                sum_money(when(is_late, col("sales"))).alias("late_sales"),
                ratio_or_zero(count_if(is_late), F.count("*")).alias("late_share"),
            )
        )
    return delays_df.agg(array(*late_stats).alias("losses")).select(inline("losses"))
