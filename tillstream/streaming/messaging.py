"""Topics and subscriptions backed by Parquet on the shared file system.

A message is a row of `message_id`, `published_at` and a binary `payload`. Subscriptions and file
ingestion accept any DataFrame with that schema, so a broker connector can replace a topic.
"""

import logging
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat_ws,
    count,
    count_if,
    current_timestamp,
    dense_rank,
    encode,
    expr,
    isnotnull,
    isnull,
    lit,
    octet_length,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.text import decode_utf8, folder_name
from tillstream.sources.datasets import file_stream_options
from tillstream.storage.folders import Folder, generate_unique_name
from tillstream.storage.scratch import save
from tillstream.storage.tables import LEAST, AppendTable, KeyedTable, Load
from tillstream.streaming.runner import AVAILABLE_NOW, RunConfig, start_foreach_batch

log = logging.getLogger(__name__)

PULL_SIZE = 10
PUBLISHED = "published"

# Request metadata stored with each message in the log.
_REQUEST_COLUMNS = ("request_id", "topic")


@dataclass(frozen=True)
class Topic:
    """A view of the message log for a single topic."""

    log: AppendTable
    subfolder: str

    def read(self) -> DataFrame:
        """Return the topic's current messages as a batch DataFrame."""
        return self.log.read_subfolder(self.subfolder).drop(*_REQUEST_COLUMNS)

    def stream(self, max_files_per_batch: int | None = None) -> DataFrame:
        """Return the topic's existing and future messages as a streaming DataFrame."""
        options = file_stream_options(self.log.spark, max_files_per_batch)
        return self.log.stream_subfolder(self.subfolder, options).drop(
            *_REQUEST_COLUMNS
        )


class Topics:
    """Manages the topics under a folder. Each has its own subfolders in one append-only log."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._known = KeyedTable(
            spark, f"{folder}/topics", "topic string, log string", {"log": LEAST}
        )
        self._log = AppendTable(
            spark,
            f"{folder}/log",
            "message_id string, published_at timestamp, payload binary, "
            "request_id bigint, topic string",
        )

    def create(self, topics: DataFrame) -> None:
        """Create each `topic` that does not already exist."""
        topic_logs = topics.select("topic", folder_name(col("topic")).alias("log"))
        self._known.merge(topic_logs)

    def create_one(self, topic: str) -> None:
        """Create a topic if it does not already exist."""
        self.create(self.spark.sql("SELECT :topic AS topic", {"topic": topic}))

    def has(self, load: Load) -> bool:
        """Return whether the load has already been published."""
        return self._log.has(load)

    def publish(self, requests: DataFrame, load: Load | None = None) -> DataFrame:
        """Append each `message_text` to its `topic` as UTF-8, in a single atomic write.

        Returns each `request_id`, which must be unique, with its `topic` and its `status`:
        `unknown_topic`, `no_text` or `published`. Published requests also include
        `stored_text`, `payload_size` and `message_id`, as read back from the log.
        """
        load = load or Load(generate_unique_name())
        status = (
            when(isnull("log"), "unknown_topic")
            .when(isnull("message_text"), "no_text")
            .otherwise(PUBLISHED)
        )
        routed = requests.join(self._known.read(), "topic", "left").withColumn(
            "status", status
        )
        messages = routed.filter(col("status") == PUBLISHED).select(
            concat_ws("-", lit(str(load)), "request_id").alias("message_id"),
            current_timestamp().alias("published_at"),
            encode("message_text", "UTF-8").alias("payload"),
            *_REQUEST_COLUMNS,
            "log",
        )
        self._log.append(messages, load, subfolder="log")

        published = self._log.read(load).select(
            *_REQUEST_COLUMNS,
            lit(PUBLISHED).alias("status"),
            decode_utf8(col("payload")).alias("stored_text"),
            octet_length("payload").cast("bigint").alias("payload_size"),
            "message_id",
        )
        failed = routed.filter(col("status") != PUBLISHED).select(
            *_REQUEST_COLUMNS, "status"
        )
        return published.unionByName(failed, allowMissingColumns=True)

    def topic(self, name: str) -> Topic:
        """Look up a topic by name, raising LookupError if it does not exist."""
        topic_row = self._known.read().filter(col("topic") == name).first()
        if topic_row is None:
            raise LookupError(f"there is no topic {name!r}")
        return Topic(self._log, topic_row["log"])


class Subscription:
    """Tracks message deliveries and acknowledgements for one consumer.

    A message is acknowledged only after its delivery is recorded, and only if it is valid UTF-8.
    """

    def __init__(self, spark: SparkSession, folder: str, id_type: str = "bigint"):
        self._folder = Folder(spark, folder)
        self.deliveries = AppendTable(
            spark,
            self._folder / "deliveries",
            f"message_id {id_type}, published_at timestamp, message_text string",
        )
        self.acknowledged = AppendTable(
            spark, self._folder / "acks", f"message_id {id_type}"
        )
        self._settled_files = AppendTable(
            spark, self._folder / "settled_files", "file string"
        )

    @staticmethod
    def _decoded(messages: DataFrame) -> DataFrame:
        text = decode_utf8(col("payload")).alias("message_text")
        return messages.select("message_id", "published_at", text)

    def _record(self, decoded: DataFrame, load: Load) -> None:
        self.deliveries.append(decoded, load)
        valid_messages = self.deliveries.read(load).filter(isnotnull("message_text"))
        self.acknowledged.append(valid_messages.select("message_id"), load)

    def listen(
        self, messages: DataFrame, run: RunConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start a query that records and acknowledges deliveries from a message stream."""
        checkpoint = self._folder / "checkpoint"
        return start_foreach_batch(
            self._decoded(messages), checkpoint, self._record, run
        )

    def acknowledge(self, message_ids: Collection[int | str]) -> None:
        """Manually acknowledge delivered messages, such as those that cannot be decoded."""
        delivered = self.deliveries.read().select("message_id")
        self.acknowledged.append(
            delivered.filter(col("message_id").isin(*message_ids)).distinct()
        )

    def _oldest_waiting(self, messages: DataFrame, limit: int) -> list:
        """Return the oldest unacknowledged message IDs and record fully acknowledged files."""
        acks = self.acknowledged.read().withColumn("done", lit(True))
        candidates = messages.select("file", "published_at", "message_id").distinct()
        sort_cols = "done", "published_at", "message_id"
        rank = dense_rank().over(Window.partitionBy("file").orderBy(*sort_cols))
        ranked = candidates.join(acks, "message_id", "left").withColumn("place", rank)
        is_fully_acked = expr("place = 1 AND done AND file != ''")
        top_n = save(
            ranked.filter(col("place") <= limit), settled=count_if(is_fully_acked)
        )
        if top_n.figures["settled"]:
            self._settled_files.append(
                top_n.rows.filter(is_fully_acked).select("file").distinct()
            )
        unacked = top_n.rows.filter("done IS NULL").select(*sort_cols[1:]).distinct()
        return [row.message_id for row in unacked.orderBy(*sort_cols[1:]).take(limit)]

    def pull(self, messages: DataFrame, max_messages: int = PULL_SIZE) -> DataFrame:
        """Record, acknowledge and return the oldest pending messages, with their `pull_order`.

        An undecodable message is redelivered on every pull until it is passed to `acknowledge`.
        Files whose messages are all acknowledged are skipped on later pulls.
        """
        file_path = col("_metadata.file_path") if messages.inputFiles() else lit("")
        if self._settled_files.sources():
            # Safe to collect: bounded by the file count, and Spark lists files on the driver anyway.
            acked_files = [row.file for row in self._settled_files.read().collect()]
            messages = messages.filter(~file_path.isin(acked_files))
        ids = self._oldest_waiting(messages.withColumn("file", file_path), max_messages)
        order = (
            array_position(lit(ids), col("message_id")).cast("int").alias("pull_order")
        )
        decoded = self._decoded(messages.filter(col("message_id").isin(ids))).distinct()
        pulled = save(
            decoded.select("message_id", order, "published_at", "message_text")
        )
        if pulled.count:
            self._record(pulled.rows.drop("pull_order"), Load(generate_unique_name()))
        else:
            log.info("No messages are waiting in %s", self._folder.location)
        return pulled.rows

    def received(self) -> DataFrame:
        """Return each delivered message with its `deliveries` count and `acknowledged` flag."""
        acks = self.acknowledged.read().withColumn("is_ack", lit(True))
        return (
            self.deliveries.read()
            .unionByName(acks, allowMissingColumns=True)
            .groupBy("message_id")
            .agg(
                F.min("published_at").alias("published_at"),
                F.min("message_text").alias("message_text"),
                count_if(isnull("is_ack")).alias("deliveries"),
                (count("is_ack") > 0).alias("acknowledged"),
            )
        )
