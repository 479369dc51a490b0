"""Detect anomalous invoices by comparing each one with the same customer's other invoices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    lit,
    ln,
    log1p,
    sqrt,
    struct,
    var_pop,
    when,
    zeroifnull,
)

from tillstream.functions.money import sum_money
from tillstream.operators.cleaning import is_known
from tillstream.storage.scratch import materialize_for_join, save

# Prior weight, in invoices, for shrinking a customer's statistics toward the global statistics.
PRIOR_INVOICES = 4
# Variance floor, so that small changes in a constant feature do not produce extreme z-scores.
MIN_VARIANCE = 0.01
ANOMALY_THRESHOLD = 4.0


def _log_scaled_features() -> dict[str, Column]:
    """Return the log-scaled invoice features used for scoring, keyed by name."""
    return {
        "value": log1p("total_sales"),
        "lines": ln("line_count"),
        "quantity": log1p("max_quantity"),
        "price": log1p("max_price"),
    }


def _leave_one_out_z_score(feature: str, global_variance: float) -> Column:
    """Compute the z-score of a centered feature relative to the customer's other invoices.

    The invoice is excluded from its customer's sums so that an outlier cannot mask itself.
    """
    value = col(feature)
    weight = col("invoices") - 1 + PRIOR_INVOICES
    mean = (col(f"{feature}_sum") - value) / weight
    sum_of_squares = (
        col(f"{feature}_squares") - value * value + PRIOR_INVOICES * global_variance
    )
    variance = greatest(sum_of_squares / weight - mean * mean, lit(MIN_VARIANCE))
    return (value - mean) / sqrt(variance * (1 + 1 / weight))


def score_invoices(lines: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Return one anomaly score per invoice and customer, from cleaned lines with finite sales.

    `score` is the largest absolute z-score among invoice value, line count, maximum quantity and
    maximum price. `reason` gives the direction and feature, such as `high_value`. Invoices scoring
    at or above `threshold` are `flagged`.
    """
    invoices = (
        lines.filter(is_known("invoice_no"))
        .groupBy("invoice_no", "customer_id")
        .agg(
            F.min("invoice_date").alias("invoice_date"),
            count("*").alias("line_count"),
            sum_money("sales").alias("total_sales"),
            F.max("quantity").alias("max_quantity"),
            F.max("unit_price").alias("max_price"),
        )
    )
    features = _log_scaled_features()
    moments = {
        name: array(zeroifnull(avg(name)), zeroifnull(var_pop(name)))
        for name in features
    }
    materialized = save(invoices.withColumns(features), **moments)
    centered_df = materialized.rows.withColumns(
        {name: col(name) - mean for name, (mean, _) in materialized.figures.items()}
    )
    customer_stats = centered_df.groupBy("customer_id").agg(
        count("*").alias("invoices"),
        *(F.sum(name).alias(f"{name}_sum") for name in features),
        *(F.sum(col(name) * col(name)).alias(f"{name}_squares") for name in features),
    )
    z_scores = centered_df.join(
        materialize_for_join(customer_stats), "customer_id"
    ).withColumns(
        {
            name: _leave_one_out_z_score(name, variance)
            for name, (_, variance) in materialized.figures.items()
        }
    )

    feature_scores = (
        struct(
            F.abs(name).alias("score"),
            when(col(name) < 0, f"low_{name}")
            .otherwise(f"high_{name}")
            .alias("reason"),
        )
        for name in features
    )
    return (
        z_scores.withColumn("worst", greatest(*feature_scores))
        .select(
            "invoice_no",
            "customer_id",
            "invoice_date",
            "line_count",
            "total_sales",
            "worst.*",
        )
        .withColumn("flagged", col("score") >= threshold)
    )
