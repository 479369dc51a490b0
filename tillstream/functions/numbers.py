"""Strict parsers for numeric strings. Malformed input returns null.

Spark's casts accept values that are invalid in point-of-sale data (`2.5d`, `0x1p3`, control
characters), so each parser validates the format before casting. Patterns match ASCII digits only.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    get,
    lit,
    regexp_extract_all,
    try_divide,
    when,
)

_PADDING = r"\p{IsWhite_Space}*+"
_INTEGER = r"[+-]?\d++"
_DECIMAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_INFINITY = r"[+-]?(?i:inf(?:inity)?)"

# Fast path: nearly all values have these formats, which are cheap to match and need no trimming.
_SIMPLE_INTEGER = r"\A\d+\z"
_SIMPLE_DECIMAL = r"\A(?>\d+\.?\d*)\z"


def _padded_pattern(pattern: str) -> str:
    return rf"\A{_PADDING}(?:{pattern}){_PADDING}\z"


def _extract_number(text: Column, fast_path_pattern: str, pattern: str) -> Column:
    """Extract group 1 of a full match of `pattern`, ignoring surrounding whitespace, else null."""
    matches = regexp_extract_all(text, lit(_padded_pattern(pattern)), 1)
    return when(text.rlike(fast_path_pattern), text).otherwise(get(matches, 0))


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer with optional sign and surrounding whitespace. `6.0` is rejected."""
    return _extract_number(text, _SIMPLE_INTEGER, f"({_INTEGER})").try_cast("bigint")


def parse_decimal(text: Column) -> Column:
    """Parse a double with optional sign, decimal point, exponent and surrounding whitespace."""
    return _extract_number(text, _SIMPLE_DECIMAL, f"({_DECIMAL})").try_cast("double")


def parse_float(text: Column) -> Column:
    """Parse a decimal number or a case-insensitive `nan`, `inf` or `infinity` as a double."""
    # The cast only accepts an unsigned `nan`, so keep its sign outside the capture group.
    pattern = rf"(?:[+-](?=[nN]))?({_DECIMAL}|{_INFINITY}|(?i:nan))"
    return _extract_number(text, _SIMPLE_DECIMAL, pattern).try_cast("double")


def is_number(text: Column) -> Column:
    """Check whether a string represents a decimal number or infinity."""
    return text.rlike(_padded_pattern(f"{_DECIMAL}|{_INFINITY}"))


def whole_part(number: Column) -> Column:
    """Truncate a double toward zero. Return null if the result overflows a 64-bit integer."""
    return when(number < 2.0**63, number.try_cast("bigint"))


def is_finite(number: Column) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(number) < float("inf")


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or 0 if either is null or the denominator is zero."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))
