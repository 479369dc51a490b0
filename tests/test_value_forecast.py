"""Backtests of customer lifetime value predictions against actual spend."""

from datetime import timedelta
from functools import cache

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, when

from tests.compare import collect_rows
from tests.samples import make_export_df, make_line
from tillstream.functions.times import utc_day
from tillstream.models.lifetime_value import predict_lifetime_values
from tillstream.operators.cleaning import clean_lines
from tillstream.plans import inputs


@cache
def lifetime_backtest(spark, data_dir, days_back):
    """Return predictions as of `days_back` days before the data ends, with next-60-day actuals."""
    lines = inputs.load_finite_lines(spark, data_dir)
    day = utc_day("invoice_date")
    cutoff = lines.agg(F.max(day)).first()[0] - timedelta(days_back)
    is_train = day <= lit(cutoff)
    observed_df = lines.where(day <= lit(cutoff + timedelta(60)))
    sums = (
        F.sum(when(period, col("sales")).otherwise(0))
        for period in (is_train, ~is_train)
    )
    spend_df = observed_df.groupBy("customer_id").agg(
        *sums, count_distinct(when(~is_train, day))
    )
    spend_df = spend_df.toDF("customer_id", "past", "actual", "actual_days")
    joined_df = predict_lifetime_values(lines.where(is_train)).join(
        spend_df, "customer_id"
    )
    return pd.DataFrame(collect_rows(joined_df), columns=joined_df.columns).drop(
        columns="customer_id"
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_lifetime_values_predict_spend_rank_and_purchase_frequency(
    spark, data_root, scale
):
    backtest_pdf = lifetime_backtest(spark, str(data_root / scale), 60)
    rank_correlation = backtest_pdf.rank().corr()["actual"]
    assert rank_correlation["next_period_sales"] > max(0.6, rank_correlation["past"])
    totals = backtest_pdf.sum()
    assert totals["expected_days"] == pytest.approx(totals["actual_days"], rel=0.1)


@pytest.mark.parametrize("days_back", [60, 120])
def test_lifetime_values_predict_total_sales_on_large_sample(
    spark, data_root, days_back
):
    totals = lifetime_backtest(spark, str(data_root / "sf0.1"), days_back).sum()
    assert totals["next_period_sales"] == pytest.approx(totals["actual"], rel=0.1)


def test_lifetime_values_are_unbiased_across_periods_on_small_sample(spark, generated):
    """Pool three periods, since one bulk order can be a quarter of a period's total here."""
    pooled = sum(
        lifetime_backtest(spark, generated, days).sum() for days in (60, 120, 180)
    )
    forecast = pooled["next_period_sales"]
    actual = pytest.approx(pooled["actual"], rel=0.25)
    assert forecast == actual
    assert forecast / 2 != actual and forecast * 2 != actual


def test_outlier_order_is_not_capped(spark):
    typical_lines = [
        make_line(customer_id=n, quantity=10, unit_price=1) for n in range(200)
    ]
    outlier = make_line(customer_id=200, quantity=10**6, unit_price=1)
    predictions_df = predict_lifetime_values(
        clean_lines(make_export_df(spark, [*typical_lines, outlier]))
    )
    assert predictions_df.agg(F.sum("spend_per_day")).first()[0] == pytest.approx(
        1_002_000, abs=2
    )
