"""Upload logs: one row per upload of an object, as in the `bucket_objects` dataset.

An object's uploads are ordered by `created_at`, then `upload_id`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, max_by, min_by, struct

from tillstream.functions.text import is_csv_name
from tillstream.storage.scratch import materialize_for_join

OBJECT_KEY_COLUMNS = ("bucket_name", "object_name")
REGION_FOLDER = "region_wise"
DAY_FOLDER = "day_wise"


def upload_order() -> Column:
    """Return a sort key that orders uploads from earliest to latest."""
    return struct("created_at", "upload_id")


def is_csv_in(folder: str) -> Column:
    """Return a predicate that matches CSV uploads under the given folder of their bucket."""
    name = col("object_name")
    return name.startswith(f"{folder.rstrip('/')}/") & is_csv_name(name)


def add_upload_history(uploads_df: DataFrame) -> DataFrame:
    """Add the `is_first` and `is_newest` flags and the object's `upload_count` to each upload.

    The aggregation uses only metadata, and only overwritten objects are joined back. File bytes
    are therefore not shuffled unless there are too many overwritten objects to broadcast.
    """
    history_df = uploads_df.groupBy(*OBJECT_KEY_COLUMNS).agg(
        min_by("upload_id", upload_order()).alias("first_id"),
        max_by("upload_id", upload_order()).alias("newest_id"),
        count("*").alias("count"),
    )
    upload_id = col("upload_id")
    return uploads_df.join(
        materialize_for_join(history_df.filter("count > 1")),
        list(OBJECT_KEY_COLUMNS),
        "left",
    ).select(
        *uploads_df.columns,
        (upload_id == coalesce("first_id", upload_id)).alias("is_first"),
        (upload_id == coalesce("newest_id", upload_id)).alias("is_newest"),
        coalesce("count", lit(1)).alias("upload_count"),
    )


def get_latest_uploads(uploads_df: DataFrame) -> DataFrame:
    """Return the latest upload of each object."""
    return (
        add_upload_history(uploads_df).filter("is_newest").select(*uploads_df.columns)
    )


def get_first_and_latest_uploads(uploads_df: DataFrame) -> DataFrame:
    """Return each object's first and latest uploads, or one row if it was uploaded only once."""
    return (
        add_upload_history(uploads_df)
        .filter("is_first OR is_newest")
        .select(*uploads_df.columns)
    )


def split_first_and_later_uploads(uploads_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the log into each object's first upload and all later uploads."""
    history_df = add_upload_history(uploads_df)
    first_df = history_df.filter("is_first")
    later_df = history_df.filter("NOT is_first")
    return first_df.select(*uploads_df.columns), later_df.select(*uploads_df.columns)
