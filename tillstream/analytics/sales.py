"""Sales reports by invoice, country and time. All expect cleaned lines with finite sales.

Each report pre-aggregates its input, so a window partition holds at most one row per calendar day
or hour of the week, regardless of how many lines a country has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    stddev_samp,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from tillstream.functions.money import to_cents, sum_money
from tillstream.functions.numbers import ratio_or_zero
from tillstream.functions.times import (
    HOUR,
    day_start,
    utc_day,
    utc_hour,
    utc_month,
    window_start,
)
from tillstream.operators.cleaning import is_known
from tillstream.operators.grains import aggregate_grains

MIN_BASELINE_DAYS = 7


def invoice_totals(lines: DataFrame) -> DataFrame:
    """Aggregate lines per invoice, taking the date, customer and country from the earliest line."""
    invoice_header = struct("invoice_date", "line_id", "customer_id", "country")
    per_product = (
        lines.filter(is_known("invoice_no"))
        .groupBy("invoice_no", "stock_code")
        .agg(
            F.min(invoice_header).alias("opening"),
            count("*").alias("lines"),
            sum_money("sales").alias("sales"),
        )
    )
    invoices = per_product.groupBy("invoice_no").agg(
        F.min("opening").alias("opening"),
        F.sum("lines").alias("line_count"),
        count_if(is_known("stock_code")).alias("product_count"),
        sum_money("sales").alias("total_sales"),
    )
    return invoices.select(
        "invoice_no", "opening.*", "line_count", "product_count", "total_sales"
    ).drop("line_id")


def sales_rollup(lines: DataFrame) -> DataFrame:
    """Roll up line counts, exact distinct customer counts and sales.

    The grains are country by hour, day and month, country alone, and the grand total.
    """
    hour = window_start("invoice_date", HOUR).alias("hour")
    hourly_customer_sales = (
        lines.groupBy("country", "customer_id", hour)
        .agg(count("*").alias("lines"), sum_money("sales").alias("sales"))
        .withColumns(
            {"day": day_start(utc_day("hour")), "month": day_start(utc_month("hour"))}
        )
    )
    periods = ("hour", "day", "month")
    grains = {period: ["country", period] for period in periods}
    grains |= {"country": ["country"], "all": []}
    measures = {
        "line_count": zeroifnull(F.sum("lines")),
        "customer_count": count_distinct("customer_id"),
        "total_sales": sum_money("sales"),
    }
    return aggregate_grains(hourly_customer_sales, grains, **measures).select(
        "grain", "country", coalesce(*periods).alias("period_start"), *measures
    )


def daily_country_sales(lines: DataFrame) -> DataFrame:
    """Return `total_sales` per `country` and `sales_day`."""
    grouped = lines.groupBy("country", utc_day("invoice_date").alias("sales_day"))
    return grouped.agg(sum_money("sales").alias("total_sales"))


def _over_day_range(aggregate: Column, start_offset: int, end_offset: int) -> Column:
    """Apply an aggregate per country over a range of calendar days relative to the current row."""
    window_spec = Window.partitionBy("country").orderBy(unix_date("sales_day"))
    return aggregate.over(window_spec.rangeBetween(start_offset, end_offset))


def daily_country_trend(lines: DataFrame) -> DataFrame:
    """Return daily sales with 7-day moving average, month-to-date sum and week-over-week ratio."""
    total_cents = F.sum(to_cents("total_sales"))
    mtd_window = Window.partitionBy("country", trunc("sales_day", "month")).orderBy(
        "sales_day"
    )
    return daily_country_sales(lines).withColumns(
        {
            "average_7d": _over_day_range(total_cents, -6, 0) / 100 / 7,
            "month_to_date": total_cents.over(mtd_window) / 100,
            "week_ratio": try_divide(
                "total_sales", _over_day_range(total_cents, -7, -7) / 100
            ),
        }
    )


def sales_spikes(
    lines: DataFrame, lookback_days: int = 28, z_threshold: float = 3
) -> DataFrame:
    """Return daily sales, flagging outliers against the country's recent trading days.

    A day is only flagged if its baseline has at least `MIN_BASELINE_DAYS` days whose sales aren't
    all equal.
    """
    sales = col("total_sales")

    def trailing(aggregate: Column) -> Column:
        return _over_day_range(aggregate, -lookback_days, -1)

    days = trailing(count(sales)).cast("int")
    has_baseline = (days >= MIN_BASELINE_DAYS) & (
        trailing(F.min(sales)) < trailing(F.max(sales))
    )
    baselines = daily_country_sales(lines).withColumns(
        {
            "baseline_days": days,
            "baseline_mean": when(has_baseline, trailing(avg(sales))),
            "baseline_sd": when(has_baseline, trailing(stddev_samp(sales))),
        }
    )
    is_outlier = F.abs(sales - col("baseline_mean")) > z_threshold * col("baseline_sd")
    return baselines.withColumn("is_spike", coalesce(is_outlier, lit(False)))


def weekday_hour_sales(lines: DataFrame) -> DataFrame:
    """Return sales and their share of the country total per weekday (Monday = 1) and hour."""
    hourly_sales = lines.groupBy(
        "country", window_start("invoice_date", HOUR).alias("hour")
    ).agg(count("*").alias("lines"), sum_money("sales").alias("sales"))
    weekday = (F.weekday(utc_day("hour")) + 1).alias("weekday_no")
    totals = hourly_sales.groupBy(
        "country", weekday, utc_hour("hour").alias("hour_no")
    ).agg(
        F.sum("lines").alias("line_count"),
        count("*").alias("active_days"),
        sum_money("sales").alias("total_sales"),
    )
    country_total = F.sum(to_cents("total_sales")).over(Window.partitionBy("country"))
    return totals.withColumn(
        "share", ratio_or_zero(to_cents("total_sales"), country_total)
    )
