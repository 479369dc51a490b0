"""Timestamp parsing, formatting and windowing in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    regexp_replace,
    substring_index,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    trim,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

_YEAR = r"(?!0000)\d{4}"
_FIELD = r"\d{1,2}+"
_YEAR_FIRST = rf"{_YEAR}-{_FIELD}-{_FIELD}"
_MONTH_FIRST = rf"({_FIELD})/({_FIELD})/({_YEAR})"
_TIME = rf"{_FIELD}:{_FIELD}:{_FIELD}"
_LENIENT_TIME = rf"{_FIELD}:{_FIELD}(?::{_FIELD}(?:\.\d++)?)?"

# Fast path: nearly all timestamps are canonical, which is cheap to match and needs no rewriting.
_CANONICAL_PATTERN = r"\A[1-9]\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d\z"
_SPACED_PATTERN = rf"\A{_YEAR_FIRST} ++{_TIME}\z"
_MIXED_PATTERN = (
    rf"\A *+(?:{_YEAR_FIRST}|{_MONTH_FIRST})(?:(?: ++|T){_LENIENT_TIME})? *+\z"
)


def _parse_utc_timestamp(text: Column) -> Column:
    """Parse a date-time string as a UTC timestamp, returning null if it is invalid."""
    since_epoch = text.try_cast("timestamp_ntz") - expr(_EPOCH_NTZ)
    return timestamp_seconds(since_epoch.cast("bigint"))


def _append_missing_part(
    text: Column, separator: str, num_parts: int, default: str
) -> Column:
    """Append `default` to a delimited string that is one part short of `num_parts`."""
    return substring_index(concat(text, lit(separator + default)), separator, num_parts)


def parse_strict_time(text: Column) -> Column:
    """Parse exactly `year-month-day hour:minute:second`, returning null for anything else."""
    return _parse_utc_timestamp(
        when(text.rlike(_CANONICAL_PATTERN), text).when(
            text.rlike(_SPACED_PATTERN), regexp_replace(text, " +", " ")
        )
    )


def parse_mixed_time(text: Column) -> Column:
    """Parse `year-month-day` or `month/day/year` with an optional time, or return null.

    The time follows spaces or a `T`. Seconds are optional, and fractional seconds are truncated.
    """
    year_first = regexp_replace(trim(text), _MONTH_FIRST, "$3-$1-$2")
    spaced = regexp_replace(substring_index(year_first, ".", 1), " +|T", " ")
    normalized = _append_missing_part(
        _append_missing_part(spaced, " ", 2, "0:0"), ":", 3, "0"
    )
    return _parse_utc_timestamp(
        when(text.rlike(_CANONICAL_PATTERN), text).when(
            text.rlike(_MIXED_PATTERN), normalized
        )
    )


def utc_text(time: Column | str) -> Column:
    """Format a timestamp as `YYYY-MM-DD HH:MM:SS` in UTC."""
    return timestamp_add("SECOND", unix_seconds(time), expr(_EPOCH_NTZ)).cast("string")


def utc_day(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(time) / DAY).cast("int"))


def utc_month(time: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(time), "month")


def utc_hour(time: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return (pmod(unix_seconds(time), lit(DAY)) / HOUR).cast("int")


def day_start(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return timestamp_seconds(unix_date(day).cast("bigint") * DAY)


def add_seconds(time: Column | str, seconds: int) -> Column:
    """Add elapsed seconds to a timestamp, unaffected by daylight saving time."""
    return timestamp_micros(unix_micros(time) + seconds * 1_000_000)


def window_start(time: Column | str, width_seconds: int) -> Column:
    """Return the start of a timestamp's epoch-aligned window. Supports dates before 1970."""
    if width_seconds <= 0:
        raise ValueError(f"a window must last at least a second, not {width_seconds}")
    seconds = unix_seconds(time)
    return timestamp_seconds(seconds - pmod(seconds, lit(width_seconds)))


def window_end(time: Column | str, width_seconds: int) -> Column:
    """Return the exclusive end of a timestamp's epoch-aligned window."""
    return add_seconds(window_start(time, width_seconds), width_seconds)
