"""Single-pass aggregation at multiple grains using grouping sets."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, grouping_id, isnotnull, when


def append_null_row(rows: DataFrame) -> DataFrame:
    """Append an all-null row, for results that must exist even when the input is empty."""
    return rows.unionByName(
        rows.sparkSession.sql("SELECT 1").select(), allowMissingColumns=True
    )


def aggregate_grains(
    rows: DataFrame, grains: Mapping[str, Sequence[str]], **measures: Column
) -> DataFrame:
    """Aggregate the measures for each named grouping set, with its name in the `grain` column.

    The grouping columns must not contain nulls; in the result, null marks the columns that a grain
    omits. A grain with no columns (a grand total) returns one row even when the input is empty.
    """
    columns = list(
        dict.fromkeys(column for grain in grains.values() for column in grain)
    )

    def matches_grain(grain: Sequence[str]) -> Column:
        bitmask = sum(
            2**bit
            for bit, column in enumerate(reversed(columns))
            if column not in grain
        )
        matches_level = col("_level") == bitmask
        # Exclude the appended null row, which forms its own group in every grain that has columns.
        return matches_level & isnotnull(grain[0]) if grain else matches_level

    labels = (when(matches_grain(grain), name) for name, grain in grains.items())
    agg_exprs = (measure.alias(name) for name, measure in measures.items())
    return (
        append_null_row(rows)
        .groupingSets([list(grain) for grain in grains.values()], *columns)
        .agg(grouping_id().alias("_level"), *agg_exprs)
        .select(coalesce(*labels).alias("grain"), *columns, *measures)
        .filter(isnotnull("grain"))
    )
