"""Publish file notifications when the object store does not emit them or has dropped some."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from tillstream.analytics.notifications import UNANNOUNCED, reconcile_notifications
from tillstream.functions.text import split_object_path
from tillstream.sources.notifications import build_notification_payload
from tillstream.sources.uploads import OBJECT_KEY_COLUMNS
from tillstream.storage.scratch import save
from tillstream.storage.tables import Load
from tillstream.streaming.messaging import Topics

TOPIC = "invoice-files"


def publish_notifications(
    objects: DataFrame, topics: Topics, topic: str = TOPIC, load: Load | None = None
) -> None:
    """Publish a notification per `bucket_name` and `object_name`, creating the topic if needed."""
    requests = objects.select(
        monotonically_increasing_id().alias("request_id"),
        lit(topic).alias("topic"),
        build_notification_payload(*map(col, OBJECT_KEY_COLUMNS)).alias("message_text"),
    )
    topics.create_one(topic)
    topics.publish(requests, load)


def publish_missing_notifications(
    uploads: DataFrame, messages: DataFrame, topics: Topics, topic: str = TOPIC
) -> DataFrame:
    """Backfill notifications for uploaded CSV files that have none, and return those objects.

    This is safe if the original notification is only delayed, as the sales job deduplicates paths.
    """
    missing = reconcile_notifications(uploads, messages).filter(
        col("status") == UNANNOUNCED
    )
    objects = save(
        missing.select(*split_object_path(col("path"))).toDF(*OBJECT_KEY_COLUMNS)
    ).rows
    publish_notifications(objects, topics, topic)
    return objects
