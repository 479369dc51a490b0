"""Running totals and ranks over groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, lit, spark_partition_id

from tillstream.storage.scratch import save


def with_running_totals(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column | str],
    **amounts: Column,
) -> DataFrame:
    """Add the running total of each amount within its group, including the current row.

    `order` must be unique within a group, and group keys must not be null. An amount of 1 produces
    row numbers. If `groups` is empty, the totals run over the whole DataFrame.

    A plain window would sort a whole group in one task. Instead, rows are range-partitioned, and
    each partition is summed independently and offset by the total of the preceding partitions.
    The partitions are materialized first because their sampled bounds differ between evaluations.
    """
    partitioned = df.repartitionByRange(*groups, *order).withColumn(
        "_range", spark_partition_id()
    )
    materialized = save(partitioned).rows.withColumns(amounts)
    range_keys = [*groups, "_range"]

    offset_window = Window.partitionBy(*groups).orderBy("_range")
    offset_window = offset_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        materialized.groupBy(*range_keys)
        .agg(*(F.sum(name).alias(name) for name in amounts))
        .select(
            *range_keys,
            *(
                F.sum(name).over(offset_window).alias(f"_before_{name}")
                for name in amounts
            ),
        )
        .dropna(how="all", subset=[f"_before_{name}" for name in amounts])
    )

    local_window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.sum(name).over(local_window) + coalesce(f"_before_{name}", lit(0))
        for name in amounts
    }
    # Safe to broadcast: at most one group spans each boundary, so offsets are fewer than ranges.
    joined = materialized.join(broadcast(offsets), range_keys, "left")
    return joined.withColumns(totals).select(*df.columns, *amounts)
