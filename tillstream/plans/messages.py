"""Named queries that publish, consume, parse and audit messages."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.analytics import notifications as audits
from tillstream.plans import inputs
from tillstream.sources.datasets import get_dataset
from tillstream.sources.notifications import (
    extract_csv_notifications,
    classify_notifications,
)
from tillstream.storage.scratch import create_scratch_folder
from tillstream.streaming import announcements
from tillstream.streaming.messaging import Subscription, Topics


def parse_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message's file path, and whether it names a CSV file, something else or nothing."""
    classified = classify_notifications(inputs.load_notifications(spark, data_dir))
    return classified.select("message_id", "outcome", "path").distinct()


def publish_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the topics, publish the outgoing messages and return each request's outcome."""
    topics = Topics(spark, create_scratch_folder(spark, "topics"))
    topics.create(get_dataset(spark, data_dir, "topics").read())
    return topics.publish(get_dataset(spark, data_dir, "outgoing_messages").read())


def listen_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume all notifications and return each message with its deliveries."""
    subscription = Subscription(spark, create_scratch_folder(spark, "subscription"))
    subscription.listen(
        get_dataset(spark, data_dir, "notifications").stream()
    ).awaitTermination()
    return subscription.received()


def pull_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pull and acknowledge the ten oldest notifications."""
    subscription = Subscription(spark, create_scratch_folder(spark, "subscription"))
    return subscription.pull(inputs.load_notifications(spark, data_dir))


def reconcile_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile CSV uploads with notifications, including unmatched rows on either side."""
    uploads = inputs.uploads(spark, data_dir)
    return audits.reconcile_notifications(
        uploads, inputs.load_notifications(spark, data_dir)
    )


def announce_missed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill notifications for CSV files that have none and return the published paths."""
    topics = Topics(spark, create_scratch_folder(spark, "topics"))
    uploads = inputs.uploads(spark, data_dir)
    messages = inputs.load_notifications(spark, data_dir)
    announcements.publish_missing_notifications(uploads, messages, topics)
    return extract_csv_notifications(topics.topic(announcements.TOPIC).read()).select(
        "path"
    )


def notification_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, redelivered, malformed and duplicate messages by day to spot producer faults."""
    return audits.daily_health(inputs.load_notifications(spark, data_dir))
