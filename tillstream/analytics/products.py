"""Product reports. All expect cleaned lines with finite sales and skip unknown stock codes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    isnotnull,
    lag,
    lead,
    lit,
    ln,
    min_by,
    regr_intercept,
    regr_slope,
    struct,
    when,
)

from tillstream.functions.money import to_cents, sum_money
from tillstream.functions.numbers import ratio_or_zero
from tillstream.functions.times import utc_day
from tillstream.operators.cleaning import is_known
from tillstream.operators.running import with_running_totals
from tillstream.storage.scratch import materialize_for_join, save

# A product gets the first class whose limit exceeds the sales share (%) of higher-ranked products.
ABC_LIMITS = {"A": 80, "B": 95}


def abc_classes(lines: DataFrame) -> DataFrame:
    """Rank products by sales and compute their cumulative share and ABC class."""
    grouped = lines.filter(is_known("stock_code")).groupBy("stock_code")
    products = save(
        grouped.agg(sum_money("sales").alias("total_sales")),
        cents=F.sum(to_cents("total_sales")),
    )
    ranked_df = with_running_totals(
        products.rows,
        groups=[],
        order=[desc("total_sales"), "stock_code"],
        sales_rank=lit(1),
        cents_so_far=to_cents("total_sales"),
    )
    total_cents = products.figures["cents"] or 0.0
    preceding_cents = col("cents_so_far") - to_cents("total_sales")
    class_exprs = (
        when(preceding_cents * 100 < total_cents * limit, name)
        for name, limit in ABC_LIMITS.items()
    )
    return ranked_df.select(
        "stock_code",
        "total_sales",
        "sales_rank",
        ratio_or_zero(col("cents_so_far"), lit(total_cents)).alias("cumulative_share"),
        coalesce(*class_exprs, lit("C")).alias("abc_class"),
    )


def median_prices(lines: DataFrame) -> DataFrame:
    """Compute each product's exact lower median `unit_price` from line counts per price."""
    counts_df = save(lines.groupBy("stock_code", "unit_price").count()).rows
    totals_df = counts_df.groupBy("stock_code").agg(F.sum("count").alias("total"))
    ranked_df = with_running_totals(
        counts_df, ["stock_code"], ["unit_price"], so_far=col("count")
    )
    upper_half_df = ranked_df.join(
        materialize_for_join(totals_df), "stock_code"
    ).filter("2 * so_far >= total")
    return upper_half_df.groupBy("stock_code").agg(
        F.min("unit_price").alias("median_price")
    )


def price_outliers(lines: DataFrame, factor: float = 2) -> DataFrame:
    """Return lines priced above `median * factor` or below `median / factor` for their product."""
    known_df = lines.filter(is_known("stock_code"))
    prices_df = save(known_df.select("line_id", "stock_code", "unit_price")).rows
    price = col("unit_price")
    median = col("median_price")
    direction = when(price > median * factor, "high").when(
        price < median / factor, "low"
    )
    return (
        prices_df.join(materialize_for_join(median_prices(prices_df)), "stock_code")
        .select("line_id", "stock_code", price, median, direction.alias("direction"))
        .filter(isnotnull("direction"))
    )


def price_history(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each product's daily modal price.

    The modal price is the one on the most lines that day, with ties broken by the lowest price.
    `valid_until` is null for the current price, and `former_price` is null for the first.
    """
    modal_price = min_by("unit_price", struct(-col("count"), "unit_price"))
    history_window = Window.partitionBy("stock_code").orderBy("valid_from")
    return (
        lines.filter(is_known("stock_code"))
        .groupBy(
            "stock_code", utc_day("invoice_date").alias("valid_from"), "unit_price"
        )
        .count()
        .groupBy("stock_code", "valid_from")
        .agg(modal_price.alias("unit_price"))
        .withColumn("former_price", lag("unit_price").over(history_window))
        .filter(~col("unit_price").eqNullSafe(col("former_price")))
        .withColumn("valid_until", lead("valid_from").over(history_window))
        .select("stock_code", "valid_from", "valid_until", "unit_price", "former_price")
    )


def price_elasticity(lines: DataFrame, min_lines: int = 30) -> DataFrame:
    """Fit a least-squares regression of log quantity on log price for each product.

    Products with fewer than `min_lines` lines, or a constant price or quantity, are excluded.
    """
    regression_cols = ln("quantity"), ln("unit_price")
    has_variance = expr(
        "min(unit_price) < max(unit_price) AND min(quantity) < max(quantity)"
    )
    return (
        lines.filter(is_known("stock_code") & (col("quantity") > 0))
        .groupBy("stock_code")
        .agg(
            count("*").alias("line_count"),
            regr_slope(*regression_cols).alias("elasticity"),
            regr_intercept(*regression_cols).alias("intercept"),
            has_variance.alias("varies"),
        )
        .filter(col("varies") & (col("line_count") >= min_lines))
        .drop("varies")
    )
