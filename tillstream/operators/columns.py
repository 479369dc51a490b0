"""Helpers for adding columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def computed_once(**columns: Column) -> Column:
    """Wrap columns for a `select` so each is evaluated once per row, regardless of downstream use.

    Catalyst inlines a plain projection into every filter that references its column, so a value
    would be re-parsed for each predicate. A generator blocks this pushdown, and a single-row
    generator still runs within whole-stage code generation.
    """
    return inline(
        array(struct(*(column.alias(name) for name, column in columns.items())))
    )


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add new columns like `withColumns`, using `computed_once` to avoid re-evaluation."""
    return df.select("*", computed_once(**columns))
