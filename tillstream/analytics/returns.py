"""Reports on returns: raw export lines that have a negative quantity but are otherwise valid."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct, try_divide, unix_seconds, when

from tillstream.functions.money import sum_money
from tillstream.functions.times import DAY, utc_month
from tillstream.operators.asof import asof_join
from tillstream.operators.cleaning import (
    clean_lines,
    filter_finite_sales,
    is_known,
    clean_lines_with_returns,
)
from tillstream.storage.scratch import materialize_for_join, save


def net_sales(export: DataFrame) -> DataFrame:
    """Compute gross, returned and net sales and the return rate per country and month."""
    is_return = col("quantity") < 0
    monthly_df = (
        filter_finite_sales(clean_lines_with_returns(export))
        .groupBy("country", utc_month("invoice_date").alias("sales_month"))
        .agg(
            sum_money(when(~is_return, col("sales"))).alias("gross_sales"),
            sum_money(when(is_return, F.abs("sales"))).alias("returned_sales"),
            sum_money("sales").alias("net_sales"),
            count_if(is_return).alias("return_lines"),
        )
    )
    return monthly_df.withColumn(
        "return_rate", try_divide("returned_sales", "gross_sales")
    )


def match_returns(export: DataFrame) -> DataFrame:
    """Join each return to the customer's latest purchase of the product at or before it, if any."""
    join_keys = ["customer_id", "stock_code"]
    columns = [
        *join_keys,
        unix_seconds("invoice_date").alias("second"),
        "line_id",
        "quantity",
    ]

    # Pre-filter on the minus sign to avoid parsing lines that cannot be returns.
    prefiltered_df = clean_lines_with_returns(
        export.filter(col("quantity").contains("-"))
    )
    returns_df = save(prefiltered_df.filter(col("quantity") < 0).select(*columns)).rows
    return_keys_df = materialize_for_join(
        returns_df.filter(is_known("stock_code")).select(*join_keys).distinct()
    )
    purchases_df = clean_lines(export).filter(col("quantity") > 0).select(*columns)
    candidates_df = purchases_df.join(return_keys_df, join_keys, "left_semi")

    matched_df = asof_join(
        returns_df,
        candidates_df,
        join_keys,
        "second",
        struct("line_id", "quantity"),
        DAY,
    )
    return matched_df.select(
        col("line_id").alias("return_line_id"),
        col("latest.event.line_id").alias("sale_line_id"),
        (col("second") - col("latest.time")).alias("seconds_held"),
        (col("quantity") + col("latest.event.quantity") < 0).alias("exceeds_purchase"),
    )
