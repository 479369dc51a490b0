"""Customer reports. All functions expect cleaned lines with finite sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    desc,
    floor,
    lit,
    months_between,
    row_number,
    unix_date,
    when,
)

from tillstream.functions.money import sum_money
from tillstream.functions.numbers import ratio_or_zero
from tillstream.functions.times import utc_day, utc_month
from tillstream.operators.running import with_running_totals
from tillstream.storage.scratch import save

SCORE_LEVELS = 5


def top_customers(lines: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top customers by sales per country and month, with their share of the total.

    Spark also applies the rank limit before the shuffle, so no task sorts an entire country.
    """
    market_keys = ["country", "sales_month"]
    spend_df = (
        lines.withColumn("sales_month", utc_month("invoice_date"))
        .groupBy(*market_keys, "customer_id")
        .agg(sum_money("sales").alias("total_sales"))
    )
    rank_window = Window.partitionBy(*market_keys).orderBy(
        desc("total_sales"), "customer_id"
    )
    ranked_df = spend_df.withColumn("sales_rank", row_number().over(rank_window))
    totals_df = spend_df.groupBy(*market_keys).agg(
        sum_money("total_sales").alias("market_sales")
    )
    share = ratio_or_zero(col("total_sales"), col("market_sales"))
    return (
        ranked_df.filter(col("sales_rank") <= top_n)
        .join(totals_df, market_keys)
        .select(
            *market_keys,
            "sales_rank",
            "customer_id",
            "total_sales",
            share.alias("share")
        )
    )


def rfm_metrics(lines: DataFrame) -> DataFrame:
    """Compute `recency_days`, `frequency` (invoice count) and `monetary` value per customer."""
    invoices_df = lines.groupBy("customer_id", "invoice_no").agg(
        F.max("invoice_date").alias("last_time"), sum_money("sales").alias("sales")
    )
    customers = save(
        invoices_df.groupBy("customer_id").agg(
            unix_date(utc_day(F.max("last_time"))).alias("last_day"),
            count("*").alias("frequency"),
            sum_money("sales").alias("monetary"),
        ),
        today=F.max("last_day"),
    )
    recency = lit(customers.figures["today"]).cast("int") - col("last_day")
    rfm_df = customers.rows.withColumn("recency_days", recency)
    return rfm_df.select("customer_id", "recency_days", "frequency", "monetary")


def rfm_scores(lines: DataFrame) -> DataFrame:
    """Return `rfm_metrics` with each metric scored 1 to 5 by the share of customers ranked lower.

    Only distinct values are ranked, which gives the lower threshold of each score. Customers are
    then scored against those few thresholds, avoiding another sort or shuffle.
    """
    rfm_df = rfm_metrics(lines)
    metrics = {
        "r_score": -col("recency_days").cast("double"),
        "f_score": col("frequency").cast("double"),
        "m_score": col("monetary"),
    }
    values_df = rfm_df.withColumns(metrics).unpivot([], list(metrics), "scale", "merit")
    counts_df = values_df.groupBy("scale", "merit").count()
    ranked_df = with_running_totals(
        counts_df, ["scale"], ["merit"], so_far=col("count")
    )
    count_below = col("so_far") - col("count")
    score = floor(count_below * SCORE_LEVELS / max(rfm_df.count(), 1)) + 1
    thresholds = ranked_df.groupBy("scale", score).agg(F.min("merit")).collect()

    for name, metric in metrics.items():
        eligible_scores = [
            when(metric >= threshold, level)
            for score_name, level, threshold in thresholds
            if score_name == name
        ]
        rfm_df = rfm_df.withColumn(name, array_max(array(lit(1), *eligible_scores)))
    return rfm_df


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month."""
    monthly_df = lines.groupBy(
        "customer_id", utc_month("invoice_date").alias("month")
    ).agg(sum_money("sales").alias("sales"))
    cohorts_df = (
        monthly_df.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .withColumn(
            "months_since", F.round(months_between("month", "cohort_month")).cast("int")
        )
        .groupBy("cohort_month", "months_since")
        .agg(
            count("*").alias("active_customers"),
            sum_money("sales").alias("total_sales"),
        )
    )
    # Every member is active in the cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohorts_df.withColumn("cohort_size", cohort_size).select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        (col("active_customers") / col("cohort_size")).alias("retention"),
        "total_sales",
    )
