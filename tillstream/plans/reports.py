"""Named queries that report on sales, customers, products and returns."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.analytics import customers, products, returns, sales, sketches
from tillstream.plans.inputs import load_raw_lines, load_finite_lines, load_valid_lines


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per invoice with its customer, size and value."""
    return sales.invoice_totals(load_finite_lines(spark, data_dir))


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales per country by hour, day and month, with country totals and a grand total."""
    return sales.sales_rollup(load_finite_lines(spark, data_dir))


def daily_country_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily sales per country to the trailing seven days, the month and the prior week."""
    return sales.daily_country_trend(load_finite_lines(spark, data_dir))


def weekday_hour_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each country's sales by weekday and hour."""
    return sales.weekday_hour_sales(load_finite_lines(spark, data_dir))


def sales_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily country sales far from their recent baseline, e.g. due to duplicate files."""
    return sales.sales_spikes(load_finite_lines(spark, data_dir))


def top_customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers per country and month."""
    return customers.top_customers(load_finite_lines(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.rfm_scores(load_finite_lines(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers in each monthly acquisition cohort who buy in each later month."""
    return customers.cohort_retention(load_finite_lines(spark, data_dir))


def product_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by sales and classify them as A, B or C."""
    return products.abc_classes(load_finite_lines(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid lines priced at more than twice, or less than half, their product's median."""
    return products.price_outliers(load_finite_lines(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's prevailing prices with their effective date ranges."""
    return products.price_history(load_finite_lines(spark, data_dir))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price elasticity from line quantities and prices."""
    return products.price_elasticity(load_finite_lines(spark, data_dir))


def net_sales_after_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far gross sales overstate revenue net of returns, per country and month."""
    return returns.net_sales(load_raw_lines(spark, data_dir))


def match_returns_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return line to its most likely original purchase."""
    return returns.match_returns(load_raw_lines(spark, data_dir))


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers and invoices per country and month, with rolled-up totals."""
    return sketches.distinct_customers(load_valid_lines(spark, data_dir))


def approx_rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers over trailing 1-, 7- and 30-day windows for each day."""
    return sketches.active_customers(load_valid_lines(spark, data_dir))


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of line sales per country."""
    return sketches.sales_quantiles(load_finite_lines(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: customers, countries and products on at least 0.5% of all lines."""
    return sketches.heavy_hitters(load_valid_lines(spark, data_dir))
