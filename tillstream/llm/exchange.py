"""Shuffle billions of small records through Spark in compressed batches ("packs").

Shuffling one fingerprint per row costs several times its size and a microsecond or two. Packing
records with the same target bucket together brings their size close to their entropy.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from tillstream.llm.arrays import run_starts
from tillstream.llm.tasks import ddl_to_arrow_schema

PACK_SCHEMA = "route bigint, pack binary"
RECORDS_PER_BUCKET = 2**19


def bucket_count(spark: SparkSession, num_records: float) -> int:
    """Return a bucket count targeting `RECORDS_PER_BUCKET`, at least the default parallelism."""
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(num_records / RECORDS_PER_BUCKET),
    )


@dataclass(frozen=True)
class Exchange:
    """Shuffles records of a NumPy `dtype`, grouping them by their `bucket` field.

    Each task writes to at most `fan_out` routes to keep packs large. With more buckets than that,
    the shuffle runs in multiple rounds, each routing records to a narrower range of buckets.
    """

    dtype: np.dtype
    buckets: int
    fan_out: int = 1024

    def _strides(self) -> list[int]:
        """Return the number of buckets per route for each shuffle round, in order."""
        strides = [1]
        while strides[0] * self.fan_out < self.buckets:
            strides.insert(0, strides[0] * self.fan_out)
        return strides

    def pack(
        self, records: np.ndarray, stride: int | None = None
    ) -> tuple[np.ndarray, list]:
        """Group and compress records by route, returning the columns of `PACK_SCHEMA`."""
        routes = records["bucket"] // (stride or self._strides()[0])
        order = np.argsort(
            routes.astype(np.min_scalar_type(self.buckets)), kind="stable"
        )
        routes, starts = routes[order], run_starts(routes[order])
        # Store bytes of equal significance together so that unused bytes compress well.
        byte_matrix = (
            records.take(order).view(np.uint8).reshape(-1, self.dtype.itemsize)
        )
        compress = zstandard.ZstdCompressor(level=1).compress
        packs = [
            compress(byte_matrix[a:b].T.tobytes())
            for a, b in pairwise([*starts, len(byte_matrix)])
        ]
        return routes[starts].astype(np.int64), packs

    def _chunks(self, batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        decompress = zstandard.ZstdDecompressor().decompress
        buffer, num_records = [], 0
        for pack in (pack for batch in batches for pack in batch["pack"]):
            byte_planes = np.frombuffer(decompress(pack.as_py()), np.uint8)
            buffer.append(
                byte_planes.reshape(self.dtype.itemsize, -1)
                .T.flatten()
                .view(self.dtype)
            )
            num_records += len(buffer[-1])
            if num_records >= 2 * RECORDS_PER_BUCKET:
                yield np.concatenate(buffer)
                buffer, num_records = [], 0
        if buffer:
            yield np.concatenate(buffer)

    def _hop(self, packs_df: DataFrame, stride: int) -> DataFrame:
        arrow_schema = ddl_to_arrow_schema(PACK_SCHEMA)

        def repack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in self._chunks(batches):
                yield pa.record_batch(
                    list(self.pack(chunk, stride)), schema=arrow_schema
                )

        rebalanced_df = packs_df.hint("rebalance", "route").sortWithinPartitions(
            "route"
        )
        return rebalanced_df.mapInArrow(repack, PACK_SCHEMA)

    def reduce(
        self,
        packs_df: DataFrame,
        reduce_fn: Callable[[Iterator[np.ndarray]], Iterable[Sequence]],
        schema: str,
    ) -> DataFrame:
        """Pass each bucket in bounded-size chunks to `reduce_fn`, which yields result columns."""
        arrow_schema = ddl_to_arrow_schema(schema)

        def reduce_bucket(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for columns in reduce_fn(self._chunks(batches)):
                yield pa.record_batch(list(columns), schema=arrow_schema)

        for stride in self._strides()[1:]:
            packs_df = self._hop(packs_df, stride)
        return packs_df.groupBy("route").applyInArrow(reduce_bucket, schema)
