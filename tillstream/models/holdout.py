"""Time-based holdout splits and point-in-time customer features.

Days are counted from the Unix epoch, and the history includes the cutoff day.
"""

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, exp, lit, log1p, unix_date, when

from tillstream.functions.money import sum_money
from tillstream.functions.times import utc_day
from tillstream.storage.scratch import save

HOLDOUT_DAYS = 60
_LOOKBACK_DAYS = (30, 90, 180)
# Added to each customer's purchase span so that one-time buyers get a nonzero purchase interval.
_PRIOR_SPAN_DAYS = 30
_FEATURES = (
    "recency",
    "tenure",
    "days",
    "overdue",
    *(f"days_in_{span}" for span in _LOOKBACK_DAYS),
)


def epoch_day(timestamp_col: str) -> Column:
    """Convert a timestamp column to UTC days since the Unix epoch."""
    return unix_date(utc_day(timestamp_col))


@dataclass(frozen=True)
class PurchaseDays:
    """Total `sales` per `customer_id` and `day`, and the latest purchase day overall."""

    rows: DataFrame
    last_day: int

    @classmethod
    def of(cls, lines: DataFrame) -> "PurchaseDays":
        """Aggregate cleaned lines by customer and day. Sales must be finite."""
        grouped = lines.groupBy("customer_id", epoch_day("invoice_date").alias("day"))
        daily_sales = save(
            grouped.agg(sum_money("sales").alias("sales")), last_day=F.max("day")
        )
        return cls(daily_sales.rows, daily_sales.figures["last_day"] or 0)

    def until(self, cutoff: int) -> "PurchaseDays":
        """Return the purchases made on or before the cutoff day."""
        return PurchaseDays(self.rows.filter(col("day") <= cutoff), cutoff)

    def customers(self, cutoff: int) -> DataFrame:
        """Compute features and totals as of the cutoff day for each customer seen by then.

        `later_days` and `later_sales` cover purchases after the cutoff, up to the end of the data.
        """
        days_ago = cutoff - col("day")
        in_history = days_ago >= 0
        recency = F.min(when(in_history, days_ago))
        tenure = F.max(when(in_history, days_ago))
        frequency = count_if(in_history)
        overdue_ratio = recency * frequency / (tenure - recency + _PRIOR_SPAN_DAYS)
        features = (
            recency,
            tenure,
            frequency,
            overdue_ratio,
            *(count_if(in_history & (days_ago < span)) for span in _LOOKBACK_DAYS),
        )
        summary = self.rows.groupBy("customer_id").agg(
            *(
                log1p(value).alias(name)
                for name, value in zip(_FEATURES, features, strict=True)
            ),
            count_if(in_history).alias("past_days"),
            count_if(~in_history).alias("later_days"),
            sum_money(when(~in_history, col("sales"))).alias("later_sales"),
        )
        return summary.filter(col("past_days") > 0)


def fit_customer_model(
    customers: DataFrame, label: Column, family: str, fallback: Column
) -> Column:
    """Fit a `binomial` or `poisson` regression on the output of `PurchaseDays.customers`.

    Returns the prediction as a column expression over the same schema, or `fallback` if the label
    is constant and no model can be trained.
    """
    labeled_df = customers.select(*_FEATURES, label.cast("double").alias("label"))
    training_data = save(labeled_df, varies=F.min("label") < F.max("label"))
    if not training_data.figures["varies"]:
        return fallback
    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    assembled_df = assembler.transform(training_data.rows)
    model = GeneralizedLinearRegression(family=family, regParam=0.01, tol=1e-4).fit(
        assembled_df
    )
    terms = (
        col(name) * float(weight) for name, weight in zip(_FEATURES, model.coefficients)
    )
    linear_predictor = sum(terms, lit(model.intercept))
    return (
        1 / (1 + exp(-linear_predictor))
        if family == "binomial"
        else exp(linear_predictor)
    )
