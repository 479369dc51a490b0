"""Named queries that fit a model to the invoice lines."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillstream.models import segments
from tillstream.models.forecast import forecast_country_sales
from tillstream.models.lifetime_value import predict_lifetime_values
from tillstream.models.recommendations import recommend_products
from tillstream.models.repeat_purchase import predict_repeat_purchases
from tillstream.models.unusual_invoices import score_invoices
from tillstream.plans.inputs import load_finite_lines, load_valid_lines

log = logging.getLogger(__name__)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_customers(load_finite_lines(spark, data_dir))


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's purchase probability and true label for the held-out last 60 days."""
    result = predict_repeat_purchases(load_finite_lines(spark, data_dir))
    log.info("Area under the ROC curve on the held-out days: %s", result.auc)
    return result.predictions


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products per customer, holding out the last 60 days for evaluation."""
    result = recommend_products(load_valid_lines(spark, data_dir))
    log.info(
        "Held-out hits: %d, against %d for best sellers",
        result.hits,
        result.baseline_hits,
    )
    return result.picks


def country_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each country's daily sales for the next two weeks."""
    return forecast_country_sales(load_finite_lines(spark, data_dir))


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's spend over the next 60 days and over their remaining lifetime."""
    return predict_lifetime_values(load_finite_lines(spark, data_dir))


def unusual_invoice_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each invoice is for its customer, to detect errors and fraud."""
    return score_invoices(load_finite_lines(spark, data_dir))
