"""Helpers for running NumPy and Arrow code in Spark tasks with bounded memory."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstream.llm.arrays import lengths_to_offsets, run_starts
from tillstream.session import apply_default_settings

# Processing a text takes tens of times its size in memory, so tasks work on slices of this size.
SLICE_BYTES = 2**20
MEMO_BYTES = 12 * 2**20

T = TypeVar("T")


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def rows_to_columns(rows: Sequence[tuple], width: int) -> list[Sequence]:
    """Transpose rows into columns, returning `width` empty columns if there are no rows."""
    return list(zip(*rows)) or [()] * width


def iter_bounded_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices of about `SLICE_BYTES` each, without splitting any text."""
    slice_ids = (
        lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
        // SLICE_BYTES
    )
    for start, stop in pairwise([*run_starts(slice_ids).tolist(), len(texts)]):
        yield slice(start, stop)
        # Arrow's pool retains freed memory; release it so NumPy and Python can use it.
        pa.default_memory_pool().release_unused()


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Default the Arrow batch size limit to `SLICE_BYTES` to bound buffering in the JVM and Python."""
    apply_default_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES)}
    )


def map_texts(
    rows: DataFrame, map_fn: Callable[..., Sequence], schema: str
) -> DataFrame:
    """Apply `map_fn` to size-bounded slices of `rows`, whose last column must be the text.

    `map_fn` takes one Arrow array per input column and returns the output columns.
    """
    arrow_schema = ddl_to_arrow_schema(schema)
    limit_arrow_batch_size(rows.sparkSession)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_bounded_slices(batch.columns[-1]):
                yield pa.record_batch(
                    list(map_fn(*batch[row_slice].columns)), schema=arrow_schema
                )

    return rows.mapInArrow(map_batches, schema)


def cache_per_worker(
    spark: SparkSession, build: Callable[..., T], *sources: Any
) -> Callable[[], T]:
    """Return a getter that lazily computes and caches `build(*sources)` once per worker process.

    The sources are broadcast, so they must be plain data of a known, bounded size. The result is
    cached on the broadcast value and is freed when the worker moves on to another job.
    """
    broadcast = spark.sparkContext.broadcast({"sources": sources})

    def get_or_build() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(*cache["sources"])
        return cache["built"]

    return get_or_build


class ArrowCache:
    """LRU cache of function results, limited to about `MEMO_BYTES` of keys.

    Entries are stored in Arrow arrays, which use a tenth of the memory of Python objects.
    """

    _BYTES_PER_ENTRY = 12

    def __init__(self, key_type: pa.DataType, value_type: pa.DataType):
        self._keys = pa.array([], key_type)
        self._values = pa.array([], value_type)

    def get(self, keys: pa.Array, compute: Callable[[Any], Any]) -> pa.Array:
        """Return the value for each key, calling `compute` on cache misses. Keys must be distinct."""
        request_indices = pc.index_in(self._keys, keys).fill_null(-1).to_numpy()
        value_indices = np.full(len(keys), -1)
        value_indices[request_indices[request_indices >= 0]] = np.flatnonzero(
            request_indices >= 0
        )
        new_values = pa.array(
            [*map(compute, keys.filter(value_indices < 0).to_pylist())],
            self._values.type,
        )
        value_indices[value_indices < 0] = len(self._keys) + np.arange(len(new_values))
        values = pa.concat_arrays([self._values, new_values]).take(value_indices)

        all_keys = pa.concat_arrays([keys, self._keys.filter(request_indices < 0)])
        cumulative_bytes = np.cumsum(
            pc.binary_length(all_keys).to_numpy() + self._BYTES_PER_ENTRY
        )
        num_retained = np.searchsorted(cumulative_bytes, MEMO_BYTES)
        self._keys = all_keys[:num_retained]
        self._values = pa.concat_arrays(
            [values, self._values.filter(request_indices < 0)]
        )[:num_retained]
        return values
