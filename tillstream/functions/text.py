"""Column expressions for UTF-8 decoding, object paths and folder names."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    regexp_replace,
    split,
    substr,
    substring,
    try_validate_utf8,
    xxhash64,
)

OBJECT_SCHEME = "gs://"
CSV_SUFFIX = ".csv"


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8. Return null if any byte sequence is invalid."""
    return try_validate_utf8(content.cast("string"))


def object_path(bucket: Column | str, name: Column | str) -> Column:
    """Build the URI that identifies an object in messages and reports."""
    return concat(lit(OBJECT_SCHEME), bucket, lit("/"), name)


def split_object_path(path: Column) -> tuple[Column, Column]:
    """Split a URI built by `object_path` into its bucket and object name."""
    parts = split(substr(path, lit(len(OBJECT_SCHEME) + 1)), "/", 2)
    return get(parts, 0), get(parts, 1)


def is_csv_name(name: Column) -> Column:
    """Check whether an object name ends with `.csv` (case-sensitive)."""
    return name.endswith(CSV_SUFFIX)


def folder_name(value: Column) -> Column:
    """Build a short ASCII folder name from a readable slug and a hash of the full value.

    The hash distinguishes values that differ only in case, accents, script or punctuation.
    """
    slug = substring(regexp_replace(value, "[^A-Za-z0-9]+", "_"), 1, 48)
    return concat(slug, lit("-"), F.hex(xxhash64(value)))
