"""Forecast daily sales per country using a linear trend and weekly seasonality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_from_unix_date,
    explode,
    get,
    lit,
    pmod,
    sequence,
    unix_date,
    when,
)

from tillstream.analytics.sales import daily_country_sales
from tillstream.storage.scratch import save

DAYS_PER_WEEK = 7
# Forecasts below half a cent, including negative ones, are reported as 0.
MIN_FORECAST = 0.005


def forecast_country_sales(
    lines: DataFrame, training_days: int = 366, horizon_days: int = 14
) -> DataFrame:
    """Forecast each country's sales by least squares, with weekday intercepts and a shared slope.

    Trains on the last `training_days` of cleaned lines, treating days without lines as 0 sales.
    All countries are therefore fitted on the same days, which reduces the fit to weighted sums:
    the slope is computed from day offsets centered on the mean offset of their weekday.
    """
    if training_days <= DAYS_PER_WEEK:
        raise ValueError(
            "a trend and a weekday pattern need more than a week of training"
        )
    daily_sales = save(
        daily_country_sales(lines), last_day=F.max(unix_date("sales_day"))
    )
    last_day = daily_sales.figures["last_day"] or 0

    # Days are offsets from the last day, and the weekday index is the offset modulo 7.
    offsets = range(1 - training_days, 1)
    weekday_offsets = [
        [day for day in offsets if day % DAYS_PER_WEEK == weekday]
        for weekday in range(DAYS_PER_WEEK)
    ]
    mean_offsets = [sum(days) / len(days) for days in weekday_offsets]
    sum_of_squares = sum(
        (day - mean_offsets[day % DAYS_PER_WEEK]) ** 2 for day in offsets
    )

    weekday = pmod("offset", lit(DAYS_PER_WEEK))
    centered_offset = col("offset") - get(lit(mean_offsets), weekday)
    sales = col("total_sales")
    levels = (
        F.sum(when(weekday == index, sales).otherwise(0)) / len(days)
        for index, days in enumerate(weekday_offsets)
    )
    coefficients = (
        daily_sales.rows.withColumn("offset", unix_date("sales_day") - last_day)
        .filter(col("offset") >= offsets.start)
        .groupBy("country")
        .agg(
            (F.sum(centered_offset * sales) / sum_of_squares).alias("slope"),
            array(*levels).alias("levels"),
        )
    )
    forecast = get("levels", weekday) + col("slope") * centered_offset
    return coefficients.withColumn(
        "offset", explode(sequence(lit(1), lit(horizon_days)))
    ).select(
        "country",
        date_from_unix_date(col("offset") + last_day).alias("forecast_day"),
        when(forecast < MIN_FORECAST, 0.0).otherwise(forecast).alias("forecast_sales"),
    )
