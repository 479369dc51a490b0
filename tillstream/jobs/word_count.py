"""Word count: a minimal smoke test that a cluster can read, shuffle and write."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    concat_ws,
    count,
    explode,
    lit,
    regexp_extract_all,
    substring_index,
)

WORD_PATTERN = r"[\p{L}\p{N}_']+"
_SEPARATOR = ": "


def count_words(texts: DataFrame, column: str = "text") -> DataFrame:
    """Count `occurrences` of each `word`: a run of letters, digits, underscores and apostrophes."""
    words = texts.select(
        explode(regexp_extract_all(column, lit(WORD_PATTERN), 0)).alias("word")
    )
    return words.groupBy("word").agg(count("*").alias("occurrences"))


def write_counts(counts: DataFrame, output_path: str) -> None:
    """Write one `word: count` line per word to a new folder."""
    counts.select(concat_ws(_SEPARATOR, "word", "occurrences")).write.text(output_path)


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read the counts written by `write_counts`."""
    return spark.read.text(path).select(
        substring_index("value", _SEPARATOR, 1).alias("word"),
        substring_index("value", _SEPARATOR, -1).cast("bigint").alias("occurrences"),
    )
