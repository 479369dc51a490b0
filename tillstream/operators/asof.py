"""As-of join: match each row to the latest event with the same key at or before the row's time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, floor, isnotnull, lit, struct

from tillstream.storage.scratch import materialize_for_join, save


def asof_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time: str,
    event: Column,
    span: int,
) -> DataFrame:
    """Add a `latest` struct with the matching event's `time` and `event`, or null if unmatched.

    `time` names an integer column on both sides; negate it for a forward as-of join. Ties on time
    are broken by the greatest `event` value. `df` is read twice.

    To avoid join fan-out and sorting a key's full history in one task, time is split into buckets
    of length `span`. Each bucket is forward-filled independently, seeded with the latest event
    from the preceding buckets.
    """
    candidates = events.select(
        *keys,
        time,
        struct(col(time).alias("time"), event.alias("event")).alias("latest")
    )
    lookups = df.select(*keys, time, lit(True).alias("asked"))
    agg_exprs = [F.max("latest").alias("latest"), F.max("asked").alias("asked")]
    timeline = save(
        candidates.unionByName(lookups, allowMissingColumns=True)
        .groupBy(*keys, time)
        .agg(*agg_exprs)
        .withColumn("piece", floor(col(time) / span))
    ).rows

    preceding_buckets = (
        Window.partitionBy(*keys)
        .orderBy("piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_seeds = (
        timeline.groupBy(*keys, "piece")
        .agg(*agg_exprs)
        .withColumn("latest", F.max("latest").over(preceding_buckets))
        .filter("asked")
        .drop("asked")
    )

    # Seed rows have a null time, so they sort first within their bucket.
    fill_window = Window.partitionBy(*keys, "piece").orderBy(asc_nulls_first(time))
    fill_window = fill_window.rowsBetween(Window.unboundedPreceding, 0)
    matches = (
        timeline.unionByName(bucket_seeds, allowMissingColumns=True)
        .withColumn("latest", F.max("latest").over(fill_window))
        .filter(col("asked") & isnotnull("latest"))
        .select(*keys, time, "latest")
    )
    return df.join(materialize_for_join(matches), [*keys, time], "left")
