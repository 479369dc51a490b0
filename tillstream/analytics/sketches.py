"""Approximate aggregates using mergeable sketches, which shuffle kilobytes instead of every value.

All functions expect cleaned lines.
"""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tillstream.functions.times import utc_day, utc_month
from tillstream.operators.grains import aggregate_grains

# 2**14 HyperLogLog registers give a standard error of 0.8%.
HLL_PRECISION = 14
# The relative rank error of a quantile sketch is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
HEAVY_HITTER_COLUMNS = {
    "customer": "customer_id",
    "country": "country",
    "product": "stock_code",
}

# A frequent-items sketch of this capacity has 8192 counters and a maximum error of 0.043% of lines.
_TRACKED_KEYS = 6000
_SKETCH_MERGE_BUCKETS = 256
# Each merge bucket emits this many evenly spaced quantiles per country, weighted by line count.
_SUMMARY_POINTS = 2500


def _group_by_merge_bucket(df: DataFrame, *keys: Column | str) -> GroupedData:
    """Group by `keys` and a merge bucket derived from the partition ID.

    A second aggregation combines the buckets, so no task has to merge one sketch per input split.
    """
    bucketed = df.withColumn("merger", spark_partition_id() % _SKETCH_MERGE_BUCKETS)
    return bucketed.groupBy(*keys, "merger")


def _distinct_sketch(column: str) -> Column:
    # Hash the values first because the sketch ignores empty strings.
    return hll_sketch_agg(xxhash64(column), HLL_PRECISION)


def _estimate_distinct_count(sketches: Column | str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketches))


def distinct_customers(lines: DataFrame) -> DataFrame:
    """Estimate distinct customers and invoices by country and month, by each alone, and overall."""
    month = utc_month("invoice_date").alias("sales_month")
    distinct_columns = {"customers": "customer_id", "invoices": "invoice_no"}
    sketches = (
        _group_by_merge_bucket(lines, "country", month)
        .agg(
            *(
                _distinct_sketch(column).alias(name)
                for name, column in distinct_columns.items()
            )
        )
        .groupBy("country", "sales_month")
        .agg(*(hll_union_agg(name).alias(name) for name in distinct_columns))
    )
    grains = {
        "country_month": ["country", "sales_month"],
        "country": ["country"],
        "month": ["sales_month"],
        "all": [],
    }
    estimates = {name: _estimate_distinct_count(name) for name in distinct_columns}
    return aggregate_grains(sketches, grains, **estimates)


def active_customers(
    lines: DataFrame, window_days: tuple[int, ...] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct customers over trailing calendar-day windows ending on each trading day."""
    daily_sketches = (
        _group_by_merge_bucket(lines, utc_day("invoice_date").alias("day"))
        .agg(
            count("*").alias("lines"),
            _distinct_sketch("customer_id").alias("customers"),
        )
        .groupBy("day")
        .agg(
            F.sum("lines").alias("lines"), hll_union_agg("customers").alias("customers")
        )
    )
    age = col("age")
    return (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(max(window_days) - 1)))
        )
        .groupBy(date_add("day", age).alias("sales_day"))
        .agg(
            F.max(when(age == 0, col("lines"))).alias("line_count"),
            *(
                _estimate_distinct_count(when(age < days, col("customers"))).alias(
                    f"active_{days}d"
                )
                for days in window_days
            ),
        )
        .filter(isnotnull("line_count"))
    )


def sales_quantiles(lines: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of line sales per country. Sales must be finite."""
    percentiles = ", ".join(
        f"{(i + 0.5) / _SUMMARY_POINTS}D" for i in range(_SUMMARY_POINTS)
    )
    points = percentile_approx(
        "sales", expr(f"array({percentiles})"), QUANTILE_ACCURACY
    )
    window_spec = Window.partitionBy("country")
    cdf = F.sum("weight").over(window_spec.orderBy("sales")) / F.sum("weight").over(
        window_spec
    )
    distribution = (
        _group_by_merge_bucket(lines, "country")
        .agg(count("*").alias("weight"), points.alias("points"))
        .select("country", "weight", explode("points").alias("sales"))
        .groupBy("country", "sales")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("share", cdf)
    )
    return distribution.groupBy("country").agg(
        expr(f"sum(weight) div {_SUMMARY_POINTS} AS line_count"),
        *(
            expr(f"min(if(share >= {q}, sales, NULL)) AS {name}")
            for name, q in QUANTILES.items()
        ),
    )


def heavy_hitters(
    lines: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find the customers, countries and products that appear in at least `min_share` of all lines.

    Keys less than `tolerance` below the threshold may also be returned.
    """
    keys = lines.select(
        *(col(column).alias(kind) for kind, column in HEAVY_HITTER_COLUMNS.items())
    )
    unpivoted = keys.unpivot([], list(HEAVY_HITTER_COLUMNS), "key_kind", "key")
    partial_sketches = _group_by_merge_bucket(unpivoted, "key_kind").agg(
        expr(f"approx_top_k_accumulate(key, {_TRACKED_KEYS})").alias("sketch"),
        count("*").alias("lines"),
    )
    merged = partial_sketches.groupBy("key_kind").agg(
        expr(f"approx_top_k_combine(sketch, {_TRACKED_KEYS})").alias("sketch"),
        F.sum("lines").alias("total_lines"),
    )
    top_k = inline(expr(f"approx_top_k_estimate(sketch, {_TRACKED_KEYS})"))
    estimates = merged.select(
        "key_kind", top_k.alias("key", "estimated_lines"), "total_lines"
    )
    return estimates.filter(
        col("estimated_lines") >= col("total_lines") * (min_share - tolerance / 2)
    )
