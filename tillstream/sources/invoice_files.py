"""Parse invoice records from whole CSV files, resolving columns from each file's header.

The input has one row per file, with its `object_name` and `file_bytes`. Each file is parsed in
the task that holds it, so parsing never shuffles file contents.
"""

import logging
from collections.abc import Sequence
from functools import cache
from threading import Thread

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    col,
    explode_outer,
    get,
    isnotnull,
    isnull,
    lit,
    reverse,
    size,
    transform,
    when,
)

from tillstream.functions import csv_text
from tillstream.functions.text import is_csv_name, object_path
from tillstream.operators.columns import computed_once, with_computed
from tillstream.schemas import CSV_NAMES

log = logging.getLogger(__name__)

OK = "ok"
MISSING = "missing"
_SKIPPED_STATUSES = (MISSING, "unreadable", "empty", "bad_header")

# Upper bound on the records in a binary value, since each record takes at least two bytes.
_ALL_RECORDS = 2**30


@cache
def _header_parsing_steps() -> tuple[Column, ...]:
    is_csv = is_csv_name(col("object_name"))
    text = when(is_csv, csv_text.decode_file_text(col("file_bytes")))

    # Search in reverse so a duplicate column name resolves to its last occurrence. A missing
    # column gets the header length, which is an out-of-range index.
    num_columns = size("_names")
    column_indices = transform(
        lit(list(CSV_NAMES.values())),
        lambda name: (num_columns - array_position(reverse("_names"), name)).cast(
            "int"
        ),
    )
    status = (
        when(~is_csv, "not_csv")
        .when(isnull("file_bytes"), MISSING)
        .when(isnull("_text"), "unreadable")
        .when(col("_header") == "", "empty")
        .when(array_contains(column_indices, num_columns), "bad_header")
        .otherwise(OK)
    )
    return (
        computed_once(_text=text),
        computed_once(_header=csv_text.first_record(col("_text"))),
        computed_once(_names=csv_text.parse_header(col("_header"))),
        computed_once(_places=column_indices, status=status),
    )


def _parse_file_headers(files: DataFrame) -> DataFrame:
    """Add each file's `status`, decoded `_text` and invoice column indices (`_places`)."""
    for step in _header_parsing_steps():
        files = files.select("*", step)
    return files


@cache
def _invoice_values() -> tuple[Column, ...]:
    return tuple(
        csv_text.unquote(get("_fields", get("_places", index))).alias(name)
        for index, name in enumerate(CSV_NAMES)
    )


def scan_files(files: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return the records of all files, each with its file's `keep` columns and `status`.

    The status is the first match among `not_csv`, `missing` (null bytes), `unreadable`
    (invalid UTF-8), `empty` (no header), `bad_header` (lacks an invoice column) and `ok`.

    A file with no records still produces one row, with `is_record` set to false. Empty fields
    are empty strings, and fields missing from a short record are null.
    """
    after_header = F.slice(csv_text.split_records(col("_text")), 2, _ALL_RECORDS)
    data_records = when(col("status") == OK, after_header)
    records = _parse_file_headers(files).select(
        *keep, "status", "_places", explode_outer(data_records).alias("_record")
    )
    return with_computed(records, _fields=csv_text.split_fields(col("_record"))).select(
        *keep, "status", isnotnull("_record").alias("is_record"), *_invoice_values()
    )


def read_records(files: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the raw invoice records of all readable CSV files, with each file's `keep` columns."""
    scanned = scan_files(files.filter(is_csv_name(col("object_name"))), keep)
    return scanned.filter("is_record").drop("status", "is_record")


def _log_skipped(observation: Observation) -> None:
    try:
        metrics = observation.get
    except Py4JJavaError:
        # Spark prunes plan nodes that produce no rows, which also drops their observed metrics.
        log.warning(
            "No file gave a record to work on; an ingest audit shows each file's status"
        )
        return
    for reason, (count, example_path) in metrics.items():
        if example_path:
            log.warning(
                "Skipping as %s: %s files, such as %s", reason, count, example_path
            )


def filter_and_log_skipped(scanned: DataFrame) -> DataFrame:
    """Return only the rows from successfully parsed uploads.

    Skipped files are counted in the same pass and logged after the first action on the result.
    """
    status = col("status")
    path = object_path("bucket_name", "object_name")
    paths = {reason: when(status == reason, path) for reason in _SKIPPED_STATUSES}
    metrics = (
        array(F.count(x).cast("string"), F.min(x)).alias(reason)
        for reason, x in paths.items()
    )
    observation = Observation()
    observed = scanned.observe(observation, *metrics)
    Thread(target=_log_skipped, args=[observation], daemon=True).start()
    return observed.filter(status == OK).drop("status")


def read_uploads(uploads: DataFrame) -> DataFrame:
    """Return raw records with their `upload_id`. Unreadable CSV files are skipped and logged."""
    files = uploads.filter(is_csv_name(col("object_name")))
    scanned = scan_files(files, ["upload_id", "bucket_name", "object_name"])
    return (
        filter_and_log_skipped(scanned)
        .filter("is_record")
        .select("upload_id", *CSV_NAMES)
    )
