"""Parallel reader for CSV files of any size, including files with multiline values.

Spark's built-in reader uses one task per multiline file and rewrites line breaks in values. This
reader splits files into line-aligned byte ranges. A range begins either between records or inside
quotes, so a first pass probes both cases and chains the results to locate each range's first
record. A second pass reads from there to the next range's first record. Records are never shuffled.
"""

import csv
import io
import math
import re
import sys
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    get,
    lag,
    last,
    lead,
    lit,
    make_valid_utf8,
    pmod,
    posexplode,
    substr,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstream.functions import csv_text
from tillstream.functions.csv_text import BYTE_ORDER_MARK, RECORD_PATTERN
from tillstream.operators.columns import with_computed
from tillstream.operators.running import with_running_totals
from tillstream.schemas import SchemaError
from tillstream.storage.folders import Folder, read_files_recursive
from tillstream.storage.objects import StorageRoot
from tillstream.storage.scratch import MaterializedRows, save

# Serialize this module with task closures so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RANGE_BYTES = 8 * 2**20
# Fail beyond this size, since an unclosed quote would turn the rest of the file into one value.
MAX_RECORD_BYTES = 2**28

_RANGES_PER_TASK = 16
_IDS_PER_RANGE = 2**38
_CODECS = {"gz": "gzip", "bz2": "bz2", "zst": "zstd"}
_LINE_END = re.compile(rb"[\r\n]")
_RECORD = re.compile(RECORD_PATTERN.encode())
_COMPLETE_RECORDS = re.compile(rf"(?:(?:{RECORD_PATTERN})?+[\r\n])*+".encode())


def _complete_records_length(text: bytes) -> int:
    """Return the byte length of the complete records at the start of `text`."""
    if b'"' not in text:
        return max(text.rfind(b"\n"), text.rfind(b"\r")) + 1
    return _COMPLETE_RECORDS.match(text).end()


def _find_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the first line start at or after `offset`, or the file size if there is none."""
    while 0 < offset < file.size():
        if line_end := _LINE_END.search(block := file.read_at(2**16, offset - 1)):
            return offset + line_end.start()
        offset += len(block)
    return min(offset, file.size())


def _chunks(
    file: pa.NativeFile, codec: str | None, start: int, stop: int
) -> Iterator[tuple]:
    """Yield (relative offset, bytes) chunks of complete records between two record boundaries."""
    file.seek(start)
    stream = pa.CompressedInputStream(file, codec) if codec else file
    position = 0
    buffer = b""
    remaining = math.inf if codec else stop - start
    while block := stream.read(min(RANGE_BYTES, remaining)):
        remaining -= len(block)
        buffer += (
            block
            if start or position or buffer
            else block.removeprefix(BYTE_ORDER_MARK)
        )
        if length := _complete_records_length(buffer):
            yield position, buffer[:length]
            position = position + length
            buffer = buffer[length:]
        elif len(buffer) > MAX_RECORD_BYTES:
            raise ValueError(
                f"the record at byte {start + position} has a quote that never closes"
            )
    yield position, buffer


def _probe_range(
    file: pa.NativeFile, codec: str | None, start: int, stop: int
) -> Iterator[tuple]:
    """Yield the header (for a file's first range only), then the first record's offset and whether
    the range ends inside quotes, for each initial state: outside quotes, then inside quotes.
    """
    start = _find_line_start(file, start)
    stop = _find_line_start(file, stop)
    text = b"" if codec else file.read_at(stop - start, start)
    unquoted = text if start else text.removeprefix(BYTE_ORDER_MARK)
    quoted = b'"' + text
    complete_len = _complete_records_length(quoted)
    resume_offset = start + _RECORD.match(quoted).end() if complete_len else None
    header = (
        None if start else _RECORD.search(next(_chunks(file, codec, 0, file.size()))[1])
    )
    opens_quote = _complete_records_length(unquoted) < len(unquoted)
    stays_quoted = complete_len < len(quoted)
    yield header and header[0], start, opens_quote, resume_offset, stays_quoted


def _process_range_batches(
    action: Callable, layout: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        folder, file_name = row["path"].rsplit("/", 1)
        with StorageRoot(folder).open(file_name) as file:
            for result in action(file, row["codec"], row["start"], row["stop"]):
                yield pa.record_batch(
                    [[value] for value in (*row.values(), *result)], layout
                )


def _map_ranges(
    ranges: DataFrame, count: int, action: Callable, result_fields: str
) -> DataFrame:
    fields = "path string, codec string, number bigint, size bigint, start bigint, stop bigint"
    schema = StructType.fromDDL(f"{fields}, {result_fields}")
    cores = ranges.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(cores, math.ceil(count / _RANGES_PER_TASK))
    repartitioned = ranges.select(*StructType.fromDDL(fields).names).repartition(
        num_partitions
    )
    return repartitioned.mapInArrow(
        partial(_process_range_batches, action, to_arrow_schema(schema)), schema
    )


def _plan_byte_ranges(
    spark: SparkSession, source: str, range_bytes: int
) -> MaterializedRows:
    """Split files into byte ranges numbered by path and offset. Compressed files are not split."""
    base = Folder(spark, re.sub(r"[^/]*[*?\[{].*", "", source) or ".")
    path = concat(lit(base.resolved()), substr("path", lit(len(base.location) + 1)))
    codec = coalesce(
        *(when(path.endswith(f".{ext}"), name) for ext, name in _CODECS.items())
    )
    ranges = (
        read_files_recursive(spark, source, "binaryFile")
        .select(path.alias("path"), codec.alias("codec"), col("length").alias("size"))
        .withColumn("step", expr(f"if(codec IS NULL, {range_bytes}, size)"))
        .withColumn("start", expr("explode(sequence(0, size - 1, step))"))
        .withColumn("stop", col("start") + col("step"))
    )
    return save(with_running_totals(ranges, [], ["path", "start"], number=lit(1)))


def _align_ranges_to_records(probes: DataFrame) -> DataFrame:
    """Align ranges to record boundaries, dropping those in which no record starts.

    Each range preserves the quote state, flips it, or resets it to a fixed value. Its end state
    therefore follows from the most recent reset and the parity of the flips since then.
    """
    file_window = Window.partitionBy("path").orderBy("number")
    flip_count = count_if(col("opens") & ~col("stays_open")).over(file_window)
    reset_state = expr("if(opens = stays_open, int(opens) - flips, NULL)")
    end_state = pmod(
        zeroifnull(last(reset_state, True).over(file_window)) + col("flips"), 2
    )
    return (
        probes.withColumn("flips", flip_count)
        .withColumn("ends_inside", end_state == 1)
        .withColumn("begins_inside", lag("ends_inside", 1, False).over(file_window))
        .withColumn("start", expr("if(begins_inside, resumed, line_start)"))
        .where("start IS NOT NULL")
        .withColumn("stop", coalesce(lead("start").over(file_window), "size"))
    )


def read_csv(
    spark: SparkSession, source: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read a CSV file, directory or glob as string columns. All files must have the same header.

    Values are preserved verbatim, and missing ones become empty strings. Unless the files already
    have one, a `line_id` column is added that increases with file path and record position.
    """
    ranges = _plan_byte_ranges(spark, source, range_bytes)
    probe_fields = "header binary, line_start bigint, opens boolean, resumed bigint, stays_open boolean"
    probes = save(
        _map_ranges(ranges.rows, ranges.count, _probe_range, probe_fields),
        headers=array(F.min("header"), F.max("header")),
    )
    columns, other_columns = (
        next(
            csv.reader(
                io.StringIO((header or b"").decode(errors="replace"), newline="")
            ),
            [],
        )
        for header in probes.figures["headers"]
    )
    if columns != other_columns:
        raise SchemaError(
            f"the files of {source} differ in their headers: {columns} and {other_columns}"
        )

    aligned = _align_ranges_to_records(probes.rows)
    chunks = _map_ranges(aligned, ranges.count, _chunks, "position bigint, text binary")
    records = csv_text.split_records(make_valid_utf8(col("text").cast("string")))
    df = chunks.select("*", posexplode(records).alias("place", "record"))
    df = df.where("start + position + place > 0").selectExpr(
        f"number * {_IDS_PER_RANGE} + position + place AS line_id", "record"
    )
    fields = (coalesce(get("fields", index), lit("")) for index in range(len(columns)))
    values = (
        csv_text.unquote_field(field).alias(name)
        for field, name in zip(fields, columns)
    )
    df = with_computed(df, fields=csv_text.split_fields(col("record")))
    return df.select(*({"line_id"} - set(columns)), *values)
