"""Audits of file notifications."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, isnull, when

from tillstream.functions.text import is_csv_name, object_path
from tillstream.functions.times import utc_day
from tillstream.sources.notifications import (
    ACCEPTED,
    MALFORMED,
    NOT_CSV,
    extract_csv_notifications,
    classify_notifications,
)
from tillstream.sources.uploads import OBJECT_KEY_COLUMNS

UNANNOUNCED = "unannounced"


def reconcile_notifications(uploads: DataFrame, messages: DataFrame) -> DataFrame:
    """Classify each CSV path in either input as `matched`, `unannounced` or `missing_file`."""
    uploaded_df = uploads.select(object_path(*OBJECT_KEY_COLUMNS).alias("path")).filter(
        is_csv_name(col("path"))
    )
    notifications_df = extract_csv_notifications(messages).select("path", "message_id")
    counts_df = (
        uploaded_df.unionByName(notifications_df, allowMissingColumns=True)
        .groupBy("path")
        .agg(
            count_if(isnull("message_id")).alias("upload_count"),
            count_distinct("message_id").alias("message_count"),
            count("message_id").alias("delivery_count"),
        )
    )
    status = (
        when(col("upload_count") == 0, "missing_file")
        .when(col("message_count") == 0, UNANNOUNCED)
        .otherwise("matched")
    )
    return counts_df.select("path", status.alias("status"), *counts_df.columns[1:])


def daily_health(deliveries: DataFrame) -> DataFrame:
    """Count messages per publish date, along with redeliveries, rejects and repeated paths.

    `repeated_paths` counts messages after the first for each CSV file that day. It spikes when a
    producer is stuck, while `redeliveries` spikes when a consumer fails to acknowledge.
    """
    outcome = col("outcome")
    csv_path = when(outcome == ACCEPTED, col("path"))
    return (
        classify_notifications(deliveries)
        .groupBy(
            "message_id",
            utc_day("published_at").alias("published_day"),
            "outcome",
            "path",
        )
        .count()
        .groupBy("published_day")
        .agg(
            count("*").alias("messages"),
            F.sum(col("count") - 1).alias("redeliveries"),
            count_if(outcome == MALFORMED).alias("malformed"),
            count_if(outcome == NOT_CSV).alias("not_csv"),
            (count(csv_path) - count_distinct(csv_path)).alias("repeated_paths"),
        )
    )
