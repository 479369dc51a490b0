"""Materialize intermediate results in the cluster's shared folder so they survive executor loss."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat_ws, lit, octet_length
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tillstream.storage.folders import OwnedFolder

BROADCAST_LIMIT_BYTES = 64 * 2**20
_BYTES_PER_VALUE = 16
_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)

_scope: ContextVar[list[OwnedFolder] | None] = ContextVar("scratch_scope", default=None)


def configured_folder(spark: SparkSession) -> str | None:
    """Return the `spark.checkpoint.dir` folder, if set. It persists after the session ends."""
    return spark.conf.get("spark.checkpoint.dir", None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder. Only a local session can fall back to a temporary one."""
    context = spark.sparkContext
    location = configured_folder(spark) or context.getCheckpointDir()
    if location:
        return location
    if context.master != "local" and not context.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_folder = OwnedFolder(spark, f"file:{tempfile.gettempdir()}", "tillstream")
    temp_folder.discard_at_exit()
    context.setCheckpointDir(temp_folder.location)
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder in the shared folder, deleted when the application or `scratch_scope` exits."""
    folder = OwnedFolder(spark, get_shared_folder(spark), f"tillstream-{purpose}")
    folder.discard_at_exit()
    if (scoped_folders := _scope.get()) is not None:
        scoped_folders.append(folder)
    return folder.location


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete a block's scratch folders on normal exit, so they don't accumulate in long runs."""
    scoped_folders: list[OwnedFolder] = []
    token = _scope.set(scoped_folders)
    try:
        yield
    finally:
        _scope.reset(token)
    for folder in scoped_folders:
        folder.discard()


@dataclass(frozen=True)
class MaterializedRows:
    """A materialized DataFrame and the metrics collected while writing it."""

    rows: DataFrame
    count: int
    size_bytes: int
    figures: dict[str, Any]

    @property
    def is_small(self) -> bool:
        """Whether the estimated size is within the broadcast limit."""
        return self.size_bytes <= BROADCAST_LIMIT_BYTES

    def for_join(self) -> DataFrame:
        """Return the rows as the lookup side of a join whose other side may have a hot key.

        Small DataFrames are broadcast. Larger ones are shuffled directly from their files, a
        plan shape that lets adaptive query execution split skewed partitions.
        """
        return broadcast(self.rows) if self.is_small else self.rows


def _estimate_row_bytes(schema: StructType) -> Column:
    fixed_bytes = lit(_BYTES_PER_VALUE * (len(schema) + 1)).cast("bigint")
    variable_width_columns = [
        col(field.name).cast("string")
        for field in schema
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES)
    ]
    return fixed_bytes + octet_length(concat_ws("", *variable_width_columns))


def save(
    rows: DataFrame, partition_by: Sequence[str] = (), **figures: Column
) -> MaterializedRows:
    """Materialize rows and truncate lineage. `figures` are aggregates computed in the same pass."""
    spark = rows.sparkSession
    location = f"{create_scratch_folder(spark, 'rows')}/rows"
    observation = Observation()
    observed_df = rows.observe(
        observation,
        F.count(lit(1)).alias("_count"),
        F.sum(_estimate_row_bytes(rows.schema)).alias("_bytes"),
        *(metric.alias(name) for name, metric in figures.items()),
    )
    observed_df.write.partitionBy(*partition_by).parquet(location)
    metrics = observation.get
    return MaterializedRows(
        rows=spark.read.schema(rows.schema).parquet(location),
        count=metrics["_count"],
        size_bytes=metrics["_bytes"] or 0,
        figures={name: metrics[name] for name in figures},
    )


def materialize_for_join(rows: DataFrame) -> DataFrame:
    """Materialize rows as the lookup side of a join; see `MaterializedRows.for_join`."""
    return save(rows).for_join()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache rows on the executors for the duration of a block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
