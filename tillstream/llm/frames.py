"""Shared DataFrame helpers for preparing operator inputs and staging intermediate results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, make_valid_utf8, struct

from tillstream.session import tuned
from tillstream.storage.scratch import MaterializedRows, save

# Lower than elsewhere, because executors also need memory for models and Python workers.
BROADCAST_THRESHOLD_BYTES = 16 * 2**20
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def stage(df: DataFrame, **metrics: Column) -> MaterializedRows:
    """Materialize a DataFrame to shared scratch storage and clean up its shuffle files."""
    with tuned(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return save(df, **metrics)


def prepare_skew_join_side(source: DataFrame | MaterializedRows) -> DataFrame:
    """Stage rows for a join against a table that may have a hot key.

    The rows are broadcast if their measured size is small. Otherwise they are shuffled directly
    from their files, which lets adaptive query execution split the other side's skewed partitions.
    """
    staged = source if isinstance(source, MaterializedRows) else stage(source)
    return (
        broadcast(staged.rows)
        if staged.size_bytes <= BROADCAST_THRESHOLD_BYTES
        else staged.rows
    )


def sample_by_hash(
    df: DataFrame, row_count: int, hash_col: Column, sample_size: int
) -> DataFrame:
    """Return up to `sample_size` of `row_count` rows, taking the lowest 64-bit `hash_col` values.

    Only about twice that many rows pass the scan filter, regardless of the number of tasks.
    """
    cutoff = min(2**64 * 2 * sample_size // max(row_count, 1), 2**64 - 1) - 2**63
    return df.filter(hash_col <= cutoff).orderBy(hash_col).limit(sample_size)


def sanitize_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return coalesce(make_valid_utf8(text), lit(""))


def deduplicate_by_key(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Select `key` and `columns`, dropping null keys and keeping one row per key.

    Among duplicates, the greatest row ordered by `columns` is kept, so non-null values take
    precedence over nulls. Only the keys are shuffled unless there are duplicates.
    """
    keyed_df = df.select(col(key).cast("bigint"), *columns).filter(col(key).isNotNull())
    duplicate_keys = stage(
        keyed_df.groupBy(key).count().filter("count > 1").select(key)
    )
    if not duplicate_keys.count:
        return keyed_df
    deduplicated_df = (
        keyed_df.join(prepare_skew_join_side(duplicate_keys), key, "left_semi")
        .groupBy(key)
        .agg(F.max(struct(*columns)).alias("row"))
        .select(key, "row.*")
    )
    return keyed_df.join(
        prepare_skew_join_side(duplicate_keys), key, "left_anti"
    ).unionByName(deduplicated_df)
