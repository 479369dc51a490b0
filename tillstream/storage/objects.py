"""Read, create and list individual objects from inside Spark tasks.

Spark's file sources need their paths before a job starts and name their own output files. These
helpers handle paths that come from DataFrame rows and files that must keep their names. Objects are
stored at `<root>/<bucket>/<name>`, where the root is a folder or a bare scheme such as `gs://`.
"""

import hashlib
import json
import re
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import chain, islice
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstream.storage.folders import resolve_location

# Serialize this module with task closures, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_SEGMENT_LENGTH = 200
_MAX_PATH_LENGTH = 3000
_BATCH_BYTES = 32 * 2**20
# Requests for small objects are latency-bound, so each task runs several concurrently.
_MAX_CONCURRENT_REQUESTS = 8
_HASHED_NAME_PATTERN = re.compile(r"\+[0-9a-f]{64}")
# Matches uncommitted writes and the sidecar files that hold the full names of truncated paths.
_INTERNAL_PATH_PATTERN = re.compile(r"/\.(?:draft|name)-[0-9a-f]{32}\Z|/_temporary/")
_LISTING_SCHEMA = "stored_name string, size_bytes bigint, updated_at timestamp"


def _encode_segment(segment: str, is_file: bool) -> str:
    escaped = quote(segment, safe=" ()=&'!@$;")
    if not is_file:
        escaped = escaped.replace(".", "%2E")
    if not escaped or escaped.startswith((".", "_")):
        escaped = f"+{escaped}"
    if len(escaped) > _MAX_SEGMENT_LENGTH:
        escaped = f"{escaped[:100]}+{hashlib.sha256(segment.encode()).hexdigest()}{escaped[-16:]}"
    return f"{escaped}+.object" if is_file and "." not in escaped else escaped


def stored_name(bucket: str, name: str) -> str:
    """Return an object's path relative to the root, which is `<bucket>/<name>` for ordinary names.

    Object stores accept names that file systems don't, so other names are percent-encoded such
    that they can't escape the bucket's folder, be hidden from Spark, or exceed length limits. Only
    file names contain a dot, so the objects `a` and `a/b` can coexist. A `+` marks cases that
    percent-encoding alone can't express. A truncated name keeps its top-level folder, and the full
    name is stored in a sidecar file.
    """
    *folders, filename = name.split("/")
    path = "/".join(
        [
            *(_encode_segment(part, False) for part in (bucket, *folders)),
            _encode_segment(filename, True),
        ]
    )
    if len(path) <= _MAX_PATH_LENGTH:
        return path
    return "/".join([*path.split("/")[:2], _encode_segment(name, True)])


def _name_sidecar_path(stored: str) -> str:
    return f"{stored.rpartition('/')[0]}/.name-{hashlib.sha256(stored.encode()).hexdigest()[:32]}"


class StorageRoot:
    """Executor-side access to the files under a location returned by `resolve_location`."""

    def __init__(self, location: str):
        if location.startswith("file:"):
            self.fs = arrow_fs.LocalFileSystem()
            path = location.removeprefix("file:")
        else:
            self.fs, path = arrow_fs.FileSystem.from_uri(
                location.replace("s3a://", "s3://", 1)
            )
        self.prefix = "" if location.endswith("://") else f"{path.rstrip('/')}/"

    def has_file(self, name: str) -> bool:
        """Return whether a file (not a folder) with this name exists."""
        return self.fs.get_file_info(self.prefix + name).type == arrow_fs.FileType.File

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reading."""
        return self.fs.open_input_file(self.prefix + name)

    def content(self, name: str) -> bytes:
        """Read an entire file as bytes."""
        with self.open(name) as file:
            return file.read()


def _is_safe_path(path: str) -> bool:
    """Return whether a path is a valid file path that stays under the root."""
    encoded = path.encode()
    has_valid_segments = all(
        len(part) < 256 and part.strip(b".") for part in encoded.split(b"/")
    )
    return (
        has_valid_segments and len(encoded) <= _MAX_PATH_LENGTH and b"\0" not in encoded
    )


def _read(
    root: StorageRoot, bucket: str, name: str, *details: object
) -> Iterable[tuple]:
    # External writers store objects under their unencoded names.
    candidates = filter(_is_safe_path, [stored_name(bucket, name), f"{bucket}/{name}"])
    existing_path = next(filter(root.has_file, dict.fromkeys(candidates)), None)
    yield bucket, name, *details, root.content(existing_path) if existing_path else None


def _put(root: StorageRoot, stored: str, content: bytes) -> None:
    folder = root.prefix + stored.rpartition("/")[0]
    temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
    root.fs.create_dir(folder)
    with root.fs.open_output_stream(temp_path, compression=None) as file:
        file.write(content)
    root.fs.move(temp_path, root.prefix + stored)


def _create_object(
    root: StorageRoot, bucket: str, name: str, content: bytes
) -> Iterable[tuple]:
    encoded_path = stored_name(bucket, name)
    if not root.has_file(encoded_path):
        if _HASHED_NAME_PATTERN.search(encoded_path):
            _put(
                root,
                _name_sidecar_path(encoded_path),
                json.dumps([bucket, name]).encode(),
            )
        _put(root, encoded_path, content)
    yield bucket, name, encoded_path, hashlib.sha256(content).hexdigest()


def _decode_object_path(
    root: StorageRoot, stored: str, *details: object
) -> Iterable[tuple]:
    """Invert `stored_name`. Paths it can't have produced are external and used as is."""
    if _HASHED_NAME_PATTERN.search(stored) and root.has_file(
        _name_sidecar_path(stored)
    ):
        yield *json.loads(root.content(_name_sidecar_path(stored))), *details
    elif "/" in stored:
        stripped_path = re.sub(r"(?<![^/])\+|\+\.object\Z", "", stored)
        decoded = [*map(unquote, stripped_path.split("/", 1))]
        yield *(
            decoded if stored_name(*decoded) == stored else stored.split("/", 1)
        ), *details


def _expand_folder(
    root: StorageRoot, stored: str, *details: object, recursive: bool
) -> Iterable[tuple]:
    """Yield the entries of a folder, identified by a null size. Files pass through unchanged."""
    if details[0] is not None:
        yield stored, *details
        return
    selector = arrow_fs.FileSelector(root.prefix + stored, True, recursive)
    entries = {entry.path: entry for entry in root.fs.get_file_info(selector)}
    for path, entry in entries.items():
        # Hadoop stores the checksums of a local file `x` in `.x.crc`.
        data_path, is_checksum = re.subn(r"/\.([^/]+)\.crc\Z", r"/\1", path)
        name = path.removeprefix(root.prefix)
        if entry.is_file and not (
            _INTERNAL_PATH_PATTERN.search(name) or is_checksum and data_path in entries
        ):
            yield name, entry.size, entry.mtime
        elif entry.type == arrow_fs.FileType.Directory and not recursive:
            yield name, None, None


def _list_folder_files(root: StorageRoot, folder: str) -> Iterable[tuple]:
    for entry in root.fs.get_file_info(arrow_fs.FileSelector(root.prefix + folder)):
        if entry.type == arrow_fs.FileType.File and not entry.base_name.startswith("."):
            yield (f"{folder}/{entry.base_name}",)


def _checksum_file(root: StorageRoot, stored: str) -> Iterable[tuple]:
    content = root.content(stored)
    yield stored, len(content), hashlib.sha256(content).hexdigest()


def _process_arrow_batches(
    action: Callable[..., Iterable[tuple]],
    location: str,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Apply `action` to each row and yield the results in batches of bounded size."""
    root = StorageRoot(location)
    results = []
    buffered_bytes = 0

    def process_row(row: tuple) -> list[tuple]:
        return list(action(root, *(value.as_py() for value in row)))

    rows = (row for batch in batches for row in zip(*batch.columns))
    with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
        while chunk := list(islice(rows, _MAX_CONCURRENT_REQUESTS)):
            for result in chain.from_iterable(pool.map(process_row, chunk)):
                results.append(result)
                buffered_bytes += sum(map(sys.getsizeof, result))
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.record_batch(list(zip(*results)), schema=schema)
                    results, buffered_bytes = [], 0
    if results:
        yield pa.record_batch(list(zip(*results)), schema=schema)


def _flat_map_rows(
    df: DataFrame, action: Callable, root: str, schema: str
) -> DataFrame:
    location = resolve_location(df.sparkSession, root)
    output_schema = StructType.fromDDL(schema)
    return df.mapInArrow(
        partial(
            _process_arrow_batches, action, location, to_arrow_schema(output_schema)
        ),
        output_schema,
    )


def _repartition_across_cores(paths_df: DataFrame) -> DataFrame:
    """Repartition paths across all cores. The rows are tiny, so one task would otherwise do all I/O."""
    return paths_df.repartition(paths_df.sparkSession.sparkContext.defaultParallelism)


def list_files_recursive(
    spark: SparkSession, root: str, subfolder: str | None = None
) -> DataFrame:
    """List the `stored_name`, `size_bytes` and `updated_at` of every file under a root.

    Unlike Spark's own listing, this includes empty files and names that start with `_` or `.`.
    Tasks list the top two levels, then recurse into each folder found, or those named `subfolder`.
    """
    entries_df = spark.sql(
        "SELECT '' stored_name, bigint(NULL) size_bytes, now() updated_at"
    )
    for recursive in (False, False, True):
        if recursive and subfolder:
            subfolder_names = subfolder, _encode_segment(subfolder, False)
            entries_df = entries_df.where(
                substring_index("stored_name", "/", -1).isin(*subfolder_names)
            )
        expand = partial(_expand_folder, recursive=recursive)
        entries_df = _flat_map_rows(
            _repartition_across_cores(entries_df), expand, root, _LISTING_SCHEMA
        )
    return entries_df


def list_objects(
    spark: SparkSession, root: str, subfolder: str | None = None
) -> DataFrame:
    """Run `list_files_recursive` and decode each path into `bucket_name` and `object_name`."""
    schema = "bucket_name string, object_name string, size_bytes bigint, updated_at timestamp"
    return _flat_map_rows(
        list_files_recursive(spark, root, subfolder), _decode_object_path, root, schema
    )


def read_objects(keys_df: DataFrame, root: str) -> DataFrame:
    """Add `file_bytes` (null if missing). The first two columns must be bucket and object name."""
    return _flat_map_rows(
        _repartition_across_cores(keys_df),
        _read,
        root,
        f"{keys_df.schema.toDDL()}, file_bytes binary",
    )


def create_objects(objects_df: DataFrame, root: str) -> DataFrame:
    """Lazily write each object's `file_bytes`, skipping files that already exist.

    Writes are atomic, so tasks are safe to retry. Returns each object's
    `stored_name` and the `offered_sha256` checksum of its input bytes.
    """
    schema = "bucket_name string, object_name string, stored_name string, offered_sha256 string"
    input_df = objects_df.select("bucket_name", "object_name", "file_bytes")
    return _flat_map_rows(input_df, _create_object, root, schema)


def compute_file_checksums(folders_df: DataFrame, root: str) -> DataFrame:
    """Read the files in each `folder` and return their `stored_name`, `size_bytes` and `sha256`."""
    files_df = _flat_map_rows(
        _repartition_across_cores(folders_df.select("folder")),
        _list_folder_files,
        root,
        "stored_name string",
    )
    schema = "stored_name string, size_bytes bigint, sha256 string"
    return _flat_map_rows(
        _repartition_across_cores(files_df), _checksum_file, root, schema
    )
