"""Monetary rounding and summation with results independent of row order and batch size."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, signum, when


def round_to_cents(amount: Column) -> Column:
    """Round a double's exact binary value half-even to two decimal places, like Python's `round`.

    Spark's `round` and `bround` use the shortest decimal representation instead, so they round
    2.675 (stored as 2.67499...) to 2.68. Scaling by 100 can only round incorrectly when the product
    falls exactly on a half cent. The sign of the multiplication error breaks that tie, and
    expanding 100 as 128 - 32 + 4 computes the error without further rounding.
    """
    scaled = amount * 100
    error = amount * 128 - scaled - amount * 32 + amount * 4
    is_tie = F.abs(scaled - rint(scaled)) == 0.5
    whole_cents = rint(when(is_tie, scaled + signum(error) * 0.5).otherwise(scaled))
    # From 2**53 cents up, doubles are over a cent apart. These, NaN and infinity pass through.
    return when(F.abs(scaled) < 2.0**53, whole_cents / 100).otherwise(amount)


def to_cents(amount: Column | str) -> Column:
    """Convert an amount with two decimal places to whole cents.

    The result stays a double: sums are exact up to 2**53, never overflow, and propagate NaN and
    infinity.
    """
    return rint((col(amount) if isinstance(amount, str) else amount) * 100)


def sum_money(amount: Column | str) -> Column:
    """Sum amounts with two decimal places, exact to the cent. Return 0 if all are null."""
    return coalesce(F.sum(to_cents(amount)) / 100, lit(0.0))
