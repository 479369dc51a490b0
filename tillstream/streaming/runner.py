"""Helpers for starting streaming queries that write each micro-batch exactly once."""

import json
import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillstream.session import tuned
from tillstream.storage.folders import Folder
from tillstream.storage.scratch import scratch_scope
from tillstream.storage.tables import Load

BatchHandler = Callable[[DataFrame, Load], None]

# State grows with key cardinality, so keep it on disk in RocksDB instead of on the executor heap.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class RunConfig:
    """Trigger and name settings for a streaming query.

    Attributes:
        every_seconds: processing-time trigger interval; the query runs until stopped. By default
            the query processes all available input and then terminates.
        name: the query name reported by Spark.
    """

    every_seconds: float | None = None
    name: str | None = None

    def start(
        self,
        stream_df: DataFrame,
        checkpoint_path: str,
        configure_sink: Callable[[DataStreamWriter], DataStreamWriter],
    ) -> StreamingQuery:
        """Start or resume a query with this trigger and name. `configure_sink` sets its output."""
        writer = configure_sink(stream_df.writeStream).option(
            "checkpointLocation", checkpoint_path
        )
        if self.name is not None:
            writer = writer.queryName(self.name)
        if self.every_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.every_seconds:.3f} seconds")
        # A query captures the session config when it starts.
        with tuned(stream_df.sparkSession, STATE_STORE_CONFIG):
            return writer.start()


AVAILABLE_NOW = RunConfig()


def start_parquet_sink(
    stream_df: DataFrame, checkpoint_path: str, output_path: str, run: RunConfig
) -> StreamingQuery:
    """Append a stream to a Parquet directory using Spark's built-in exactly-once file sink."""
    return run.start(
        stream_df,
        checkpoint_path,
        lambda writer: writer.format("parquet").option("path", output_path),
    )


def start_foreach_batch(
    stream_df: DataFrame,
    checkpoint_path: str,
    handler: BatchHandler,
    run: RunConfig,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `handler` with each micro-batch and a `Load` that is stable across replays.

    The load includes the query ID from the checkpoint. A query restarted with a new checkpoint
    resets its batch IDs to 0, and those batches must not be mistaken for retries.
    """
    checkpoint_folder = Folder(stream_df.sparkSession, checkpoint_path)

    @cache
    def get_query_id() -> str:
        return json.loads(checkpoint_folder.read_text("metadata"))["id"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(batch_df, Load(get_query_id(), batch_id))

    return run.start(
        stream_df,
        checkpoint_folder.location,
        lambda writer: writer.outputMode(output_mode).foreachBatch(process_batch),
    )


def stop_gracefully(query: StreamingQuery, timeout_seconds: float = 60) -> None:
    """Stop the query between micro-batches, or on timeout. An interrupted batch is replayed."""
    deadline = time.monotonic() + timeout_seconds
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and time.monotonic() < deadline
    ):
        time.sleep(0.05)
    query.stop()
