"""Copy uploads into a write-once landing folder."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, regexp_replace, when

from tillstream.sources.uploads import OBJECT_KEY_COLUMNS, add_upload_history
from tillstream.storage.objects import create_objects, compute_file_checksums
from tillstream.storage.scratch import save


def land_uploads(uploads: DataFrame, target: str) -> DataFrame:
    """Write each object's first upload to `<target>/<bucket>/<name>` unless the file exists.

    Folder placeholders are skipped. Returns a manifest of attempted writes for `verify_landing`.
    """
    first_uploads = add_upload_history(
        uploads.filter(~col("object_name").endswith("/"))
    ).filter("is_first")
    write_results = save(create_objects(first_uploads, target)).rows
    return write_results.join(
        first_uploads.select(*OBJECT_KEY_COLUMNS, "upload_id", "upload_count"),
        list(OBJECT_KEY_COLUMNS),
    )


def verify_landing(manifest: DataFrame, target: str) -> DataFrame:
    """Read back the landed files and report each object's size, checksum and rejected uploads.

    If a file from an earlier run does not match the manifest's checksum, all of the object's
    uploads count toward `refused_count` and its `upload_id` is null.
    """
    folders = manifest.select(
        regexp_replace("stored_name", r"/[^/]*\z", "").alias("folder")
    )
    checksums = compute_file_checksums(folders.distinct(), target)
    checksum_matches = col("sha256") == col("offered_sha256")
    return manifest.join(checksums, "stored_name", "left").select(
        *OBJECT_KEY_COLUMNS,
        when(checksum_matches, col("upload_id")).alias("upload_id"),
        "size_bytes",
        "sha256",
        (col("upload_count") - checksum_matches.cast("bigint")).alias("refused_count"),
    )
