"""Write pages to WARC archives and read archives in parallel splits.

A task that starts mid-file can't distinguish a real record from one embedded in a payload. Each
task therefore reports every candidate record with its successor's offset, and only candidates
reachable along this chain from the start of the file are treated as records.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from string import ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    expr,
    lit,
    lpad,
    md5,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha1,
    substr,
    transform,
    translate,
    when,
)

from tillstream.llm.frames import (
    prepare_skew_join_side,
    deduplicate_by_key,
    stage,
    sanitize_text,
)
from tillstream.llm.tasks import ddl_to_arrow_schema, rows_to_columns
from tillstream.llm.warc_records import RECORD_END, Archive
from tillstream.storage.folders import Folder, read_files_recursive, resolve_location
from tillstream.storage.objects import StorageRoot
from tillstream.storage.scratch import MaterializedRows

SPLIT_BYTES = 8 * 2**20

_SPLITS_PER_TASK = 16
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_PREFIX = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def payload_digest(payload: Column | str) -> Column:
    """Return the payload's SHA-1 digest in uppercase base32, as used in WARC headers."""
    # Ten hex digits map to eight base32 digits.
    hex_chunks = regexp_extract_all(sha1(payload), lit(".{10}"), 0)
    base32hex = array_join(
        transform(hex_chunks, lambda x: lpad(conv(x, 16, 32), 8, "0")), ""
    )
    return translate(
        base32hex, digits + ascii_uppercase[:22], ascii_uppercase + "234567"
    )


def _record_id(page_id_col: str, date: str) -> Column:
    """Build a name-based UUID so retries are idempotent and revisits can derive the original id."""
    name_hash = md5(concat_ws(" ", lit(date), page_id_col, "digest"))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(name_hash, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _record(date: str) -> Column:
    """Serialize a page as a WARC record, omitting null fields and the trailing blank lines."""
    is_revisit = col("original_id") < col("page_id")
    payload = when(is_revisit, "").otherwise(col("html"))
    block = concat(
        lit(_HTTP_HEADER_PREFIX), octet_length("html"), lit("\r\n\r\n"), payload
    )
    uri = sanitize_text("url")
    for character in " \t\r\n":
        uri = replace(uri, lit(character), lit(f"%{ord(character):02X}"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id", date),
        "WARC-Date": lit(date),
        "WARC-Target-URI": coalesce(nullif(uri, lit("")), lit("about:blank")),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("original_id", date)),
        "Page-ID": col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(block),
    }
    header_lines = (concat(lit(f"{name}: "), value) for name, value in fields.items())
    return concat_ws("\r\n", lit("WARC/1.1"), *header_lines, lit(""), block)


def write_warc(
    pages: DataFrame, location: str, captured_at: datetime | None = None
) -> None:
    """Write pages (`page_id`, `url`, `html`) to uncompressed WARC files in a new directory.

    Among pages with identical payloads, the smallest id is written as a response record and the
    rest as revisit records with no payload. The id is stored in the `Page-ID` header.

    Null html becomes an empty payload, and html is never truncated. A missing URL becomes
    `about:blank`. Rows with a null id are dropped, and the rest are deduplicated by id, keeping the
    greatest html. Other columns are ignored. Empty input writes no records.
    """
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    hashed_pages = (
        deduplicate_by_key(pages, "page_id", "html", "url")
        .fillna({"html": ""})
        .withColumn("digest", payload_digest("html"))
    )
    originals = hashed_pages.groupBy("digest").agg(
        F.min("page_id").alias("original_id")
    )
    duplicate_digests = prepare_skew_join_side(originals.filter(count("*") > 1))
    records = hashed_pages.join(duplicate_digests, "digest", "left").select(
        _record(date)
    )
    records.write.text(location, compression="none", lineSep=RECORD_END.decode())


def _map_archive_offsets(
    splits: MaterializedRows,
    location: str,
    read_split: Callable[..., Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Open each row's `file` and call `read_split` with the archive, `offset` and `size`."""
    spark = splits.rows.sparkSession
    schema = f"file string, size bigint, {schema}"
    arrow_schema = ddl_to_arrow_schema(schema)
    resolved_location = resolve_location(spark, location)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root = StorageRoot(resolved_location)
        for name, size, offset in (
            row.values() for batch in batches for row in batch.to_pylist()
        ):
            with root.open(name) as file:
                archive = Archive(file, size, gzipped=name.endswith(".gz"))
                results = [
                    (name, size, *row) for row in read_split(archive, offset, size)
                ]
            yield pa.record_batch(
                rows_to_columns(results, len(arrow_schema)), schema=arrow_schema
            )

    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(splits.count / _SPLITS_PER_TASK),
    )
    return (
        splits.rows.select("file", "size", "offset")
        .repartition(num_partitions)
        .mapInArrow(read_partition, schema)
    )


def _scan_split_for_candidates(
    archive: Archive, start: int, size: int, split_bytes: int
) -> Iterator[tuple]:
    exit_offsets: dict[int, int] = {}
    offsets = archive.magic_offsets(start, min(start + split_bytes, size))
    links = [
        (pos, record.successor) for pos in offsets if (record := archive.record_at(pos))
    ]
    for offset, successor in reversed(links):
        exit_offsets[offset] = exit_offsets.get(successor, successor)
        yield offset, successor, exit_offsets[offset]


def _files(spark: SparkSession, location: str) -> DataFrame:
    relative_path = substr(
        "path", lit(len(Folder(spark, location).location) + 2)
    ).alias("file")
    return read_files_recursive(spark, location, "binaryFile").select(
        relative_path, col("length").alias("size")
    )


def find_candidate_records(
    spark: SparkSession, location: str, split_bytes: int
) -> DataFrame:
    """Return the `file`, `offset` and `successor` of every byte range that parses as a record.

    Chains are also resolved within each split: `exit` is where a chain leaves the split or ends.
    """
    start_offsets = expr(f"explode(sequence(0, greatest(size - 1, 0), {split_bytes}))")
    splits = stage(_files(spark, location).withColumn("offset", start_offsets))
    scan_split = partial(_scan_split_for_candidates, split_bytes=split_bytes)
    return _map_archive_offsets(
        splits, location, scan_split, "offset bigint, successor bigint, exit bigint"
    )


def _find_split_entry_offsets(
    start_offsets: DataFrame, candidates: DataFrame
) -> MaterializedRows:
    """Find where the record chains from `start_offsets` enter each split, using pointer jumping.

    Each iteration follows the jumps from all reachable offsets and then doubles the jump length,
    so a file with n splits takes O(log n) iterations.
    """
    join_keys = ["file", "size", "offset"]
    exit_exprs = ["file", "size", "exit AS offset"]
    entry_offsets = (
        candidates.selectExpr(*exit_exprs).unionByName(start_offsets).distinct()
    )
    jumps = stage(
        candidates.join(entry_offsets, join_keys, "left_semi").drop("successor")
    )
    reachable = stage(start_offsets)
    while jumps.count:
        next_offsets = jumps.rows.join(
            reachable.rows, join_keys, "left_semi"
        ).selectExpr(*exit_exprs)
        reachable = stage(reachable.rows.unionByName(next_offsets))
        next_jumps = jumps.rows.selectExpr("file", "offset AS exit", "exit AS beyond")
        doubled_jumps = jumps.rows.join(next_jumps, ["file", "exit"])
        jumps = stage(doubled_jumps.selectExpr(*join_keys, "beyond AS exit"))
    return reachable


def _read_split_records(
    archive: Archive, offset: int, size: int, split_bytes: int
) -> Iterator[tuple]:
    split_end = min((offset // split_bytes + 1) * split_bytes, size)
    entry_offset = offset
    while offset < split_end and (record := archive.record_at(offset, with_block=True)):
        is_http = record.fields.get("content-type", "").startswith("application/http")
        payload = record.block.partition(RECORD_END)[2] if is_http else record.block
        yield offset, record.fields, payload
        offset = record.successor
    if entry_offset == offset < size:
        yield offset, None, None


def read_warc(
    spark: SparkSession, location: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read a directory of WARC files as `file`, `offset`, `record_type`, `fields` and `payload`.

    Files named `*.gz` must contain one gzip member per record. Field names are lowercased, and
    HTTP headers are stripped from payloads. A truncated or corrupt file ends with a single row
    of type `damaged`, because nothing past that point can be verified.
    """
    candidates = stage(find_candidate_records(spark, location, split_bytes)).rows
    start_offsets = _files(spark, location).withColumn("offset", lit(0).cast("bigint"))
    records = _map_archive_offsets(
        _find_split_entry_offsets(start_offsets, candidates),
        location,
        partial(_read_split_records, split_bytes=split_bytes),
        "offset bigint, fields map<string, string>, payload binary",
    )
    record_type = "if(fields IS NULL, 'damaged', fields['warc-type']) AS record_type"
    return records.selectExpr("file", "offset", record_type, "fields", "payload")
