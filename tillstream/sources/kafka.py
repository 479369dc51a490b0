"""Kafka source and sink. Requires Spark's `spark-sql-kafka-0-10` connector on the classpath."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, encode, lit

# Each message may reference a whole file, so a backlog is processed in bounded micro-batches.
MESSAGES_PER_BATCH = 100_000


def to_messages(records: DataFrame) -> DataFrame:
    """Map Kafka records to `message_id`, `published_at` and `payload` columns."""
    return records.select(
        concat_ws("-", "partition", "offset").alias("message_id"),
        col("timestamp").alias("published_at"),
        coalesce("value", lit(b"")).alias("payload"),
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. `servers` is a comma-separated list of `host:port` bootstrap servers."""

    spark: SparkSession
    servers: str
    name: str

    def _options(self, **extra_options: str | int) -> dict[str, str | int]:
        return {"kafka.bootstrap.servers": self.servers, **extra_options}

    def read(self) -> DataFrame:
        """Read all retained messages as a batch DataFrame."""
        options = self._options(subscribe=self.name)
        return to_messages(self.spark.read.load(format="kafka", **options))

    def stream(self, max_messages_per_batch: int = MESSAGES_PER_BATCH) -> DataFrame:
        """Stream messages starting from the earliest offsets."""
        options = self._options(
            subscribe=self.name,
            startingOffsets="earliest",
            maxOffsetsPerTrigger=max_messages_per_batch,
        )
        return to_messages(self.spark.readStream.load(format="kafka", **options))

    def publish(self, messages: DataFrame) -> None:
        """Publish each `message_text` as UTF-8 with at-least-once delivery."""
        values = messages.select(encode("message_text", "UTF-8").alias("value"))
        values.write.save(
            format="kafka", mode="append", **self._options(topic=self.name)
        )
