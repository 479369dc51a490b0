"""Object stores for looking up files named in notifications, backed by an upload log or a folder."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    assert_true,
    col,
    concat,
    expr,
    isnotnull,
    isnull,
    lit,
    xxhash64,
)

from tillstream.functions.text import object_path, split_object_path
from tillstream.sources.datasets import ParquetSource
from tillstream.sources.uploads import OBJECT_KEY_COLUMNS, upload_order
from tillstream.storage.objects import list_objects, read_objects
from tillstream.storage.scratch import MaterializedRows, save

# A backlog is unbounded, so its paths are broadcast only up to this small size threshold.
SHORT_BACKLOG_BYTES = 2 * 2**20


class ObjectStore(Protocol):
    """Interface for retrieving files by path."""

    def locate(self, backlog: MaterializedRows) -> DataFrame:
        """Return each `path`, preceded by any columns that sort files in storage order."""

    def fetch(self, paths_df: DataFrame) -> DataFrame:
        """Return each distinct `path` with its `object_name` and `file_bytes` (null if missing).

        Rows from `locate` skip a second lookup if they include a `run` number, which identifies a
        group of files that is read together.
        """


def _in_id_ranges(id_ranges: Iterable[Sequence[int | None]]) -> Column:
    """Test whether `upload_id` is in any range. Uses SQL to avoid a deeply nested expression."""
    predicates = (
        f"upload_id BETWEEN {first} AND {last}"
        for first, last in id_ranges
        if first is not None
    )
    return expr(" OR ".join(predicates) or "false")


@dataclass(frozen=True)
class UploadLogStore:
    """Object store that returns the earliest upload of each path and ignores overwrites.

    The log is listed again on every fetch, so a running job sees uploads added after it started.
    """

    log: ParquetSource

    def locate(self, backlog: MaterializedRows) -> DataFrame:
        """See `ObjectStore.locate`. Resolves the whole backlog in one scan of the log's metadata."""
        return self._earliest(
            backlog, cut_down=backlog.size_bytes <= SHORT_BACKLOG_BYTES
        )

    def _earliest(self, requested: MaterializedRows, cut_down: bool) -> DataFrame:
        """Return the earliest `upload_id` for each requested `path`, or null if there is none."""
        uploads_df = self.log.read().select(
            object_path(*OBJECT_KEY_COLUMNS).alias("path"),
            upload_order().alias("upload"),
        )
        if cut_down:
            uploads_df = uploads_df.join(requested.for_join(), "path", "left_semi")
        flagged_df = requested.rows.withColumn("asked", lit(True))
        return (
            uploads_df.unionByName(flagged_df, allowMissingColumns=True)
            .groupBy("path")
            .agg(
                F.min("upload")["upload_id"].alias("upload_id"),
                F.max("asked").alias("asked"),
            )
            .filter("asked")
            .select("upload_id", "path")
        )

    def fetch(self, paths_df: DataFrame) -> DataFrame:
        """See `ObjectStore.fetch`. Filters the log to the requested paths before any shuffle."""
        id_range = array(F.min("upload_id"), F.max("upload_id"))
        if "run" in paths_df.columns:
            resolved = save(paths_df.select("upload_id", "path"))
            id_ranges = [
                ids for _, ids in paths_df.groupBy("run").agg(id_range).collect()
            ]
        else:
            resolved = save(
                self._earliest(save(paths_df.select("path")), cut_down=True),
                span=id_range,
            )
            id_ranges = [resolved.figures["span"]]
        # Files requested together were uploaded together, so the ID ranges prune the scan.
        pruned_df = self.log.read_on_all_cores().filter(_in_id_ranges(id_ranges))
        contents_df = pruned_df.select("upload_id", "file_bytes")
        matched_df = contents_df.join(resolved.for_join(), "upload_id")
        missing_df = resolved.rows.filter(isnull("upload_id"))
        _, name = split_object_path(col("path"))
        files_df = matched_df.unionByName(missing_df, allowMissingColumns=True)
        return files_df.select("path", name.alias("object_name"), "file_bytes")


@dataclass(frozen=True)
class FolderStore:
    """Object store over `<root>/<bucket>/<name>`. If `strict`, a missing file fails the fetch."""

    spark: SparkSession
    root: str
    strict: bool = False

    def bucket_location(self, bucket: str) -> str:
        """Return the location of a bucket's objects."""
        return (
            f"{self.root}{bucket}"
            if self.root.endswith("/")
            else f"{self.root}/{bucket}"
        )

    def locate(self, backlog: MaterializedRows) -> DataFrame:
        """See `ObjectStore.locate`. No lookup is needed, as the path determines the location."""
        return backlog.rows

    def fetch(self, paths_df: DataFrame) -> DataFrame:
        """See `ObjectStore.fetch`."""
        bucket, name = split_object_path(col("path"))
        keys_df = paths_df.select(
            bucket.alias("bucket_name"), name.alias("object_name")
        )
        files_df = read_objects(keys_df, self.root)
        if self.strict:
            error_message = concat(
                object_path(*OBJECT_KEY_COLUMNS), lit(f" is not beneath {self.root}")
            )
            files_df = files_df.filter(
                assert_true(isnotnull("file_bytes"), error_message).isNull()
            )
        return files_df.select(
            object_path(*OBJECT_KEY_COLUMNS).alias("path"), "object_name", "file_bytes"
        )

    def objects(self, folder: str = "") -> DataFrame:
        """List object keys, sizes and update times, optionally under `folder`'s first segment."""
        return list_objects(self.spark, self.root, folder.split("/")[0])

    def uploads(self, folder: str = "", with_bytes: bool = True) -> DataFrame:
        """Return the `objects` listing as an upload log with one upload per object."""
        listing_df = self.objects(folder).select(
            *OBJECT_KEY_COLUMNS,
            xxhash64(*OBJECT_KEY_COLUMNS).alias("upload_id"),
            lit(None).cast("string").alias("content_type"),
            col("updated_at").alias("created_at"),
        )
        metadata_df = save(listing_df).rows
        return read_objects(metadata_df, self.root) if with_bytes else metadata_df
