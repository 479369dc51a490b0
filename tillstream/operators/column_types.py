"""Infer and cast the types of string columns, following dataframe library conventions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, when

from tillstream.functions.numbers import is_number, parse_float, parse_integer

# Strings that dataframe libraries parse as missing values.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")
# Ordered from narrowest to widest: each type can represent the values of those before it.
TYPES = ("bigint", "double", "string")


def is_missing(text: Column) -> Column:
    """Check whether a string is null or one of the `NULL_MARKERS`."""
    return text.isNull() | text.isin(*NULL_MARKERS)


def type_rank(text: Column) -> Column:
    """Return the `TYPES` index of a string's narrowest type. Missing values widen to double."""
    return (
        when(is_missing(text), TYPES.index("double"))
        .when(~is_number(text), TYPES.index("string"))
        .when(text.contains(".") | parse_integer(text).isNull(), TYPES.index("double"))
        .otherwise(TYPES.index("bigint"))
    )


def type_name(rank: Column) -> Column:
    """Return the type name for a `type_rank` value."""
    return get(lit(list(TYPES)), rank)


def cast_text(text: Column, dtype: str) -> Column:
    """Cast a string to a compatible type. Missing values become null, and -0.0 becomes 0.0."""
    casts = {
        "bigint": parse_integer(text),
        "double": parse_float(text) + 0.0,
        "string": text,
    }
    return when(~is_missing(text), casts[dtype])


def with_inferred_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast each of the given string columns to the narrowest type that fits all of its values."""
    ranks = df.agg(*(F.max(type_rank(col(name))) for name in columns)).first()
    types = zip(columns, (TYPES[-1 if rank is None else rank] for rank in ranks))
    return df.withColumns({name: cast_text(col(name), dtype) for name, dtype in types})
