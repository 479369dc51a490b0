"""End-to-end pipeline: split an export by day, publish notifications and ingest the files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillstream.jobs.split import DEFAULT_FOLDERS, SplitTarget
from tillstream.sources.stores import FolderStore
from tillstream.storage.tables import Load
from tillstream.streaming.announcements import TOPIC, publish_notifications
from tillstream.streaming.file_batches import (
    DEFAULT_RATE_LIMIT,
    PATH_BUCKETS,
    RateLimit,
)
from tillstream.streaming.ingest import SalesJob
from tillstream.streaming.messaging import Topics

# Split output files are much larger than shop uploads, so use fewer files per batch.
LANDED_FILES_PER_CORE = 64

_NOTIFICATION_LOAD = Load("export")


def ingest_sales_export(
    export: DataFrame,
    root: str,
    bucket: str,
    country_table: str,
    customer_table: str,
    job_name: str,
    *,
    folders: str = DEFAULT_FOLDERS,
    state_root: str | None = None,
    period: str = "day",
    pace: RateLimit = DEFAULT_RATE_LIMIT,
    path_buckets: int = PATH_BUCKETS,
) -> SalesJob:
    """Land an export in `<root>/<bucket>` and add its sales to the country and customer tables.

    Use a unique bucket and job name per export, and reuse them to resume after an interruption.
    All notifications are published atomically. Before that commit, nothing has been counted and a
    retry reruns the split. After it, a retry leaves the files unchanged and resumes the stream.
    A missing landed file fails the pipeline and is retried on the next call.
    """
    spark = export.sparkSession
    store = FolderStore(spark, root, strict=True)
    job_options = {
        "state_root": state_root,
        "period": period,
        "path_buckets": path_buckets,
    }
    job = SalesJob(spark, store, country_table, customer_table, job_name, **job_options)
    topics = Topics(spark, job.ingest.folder / "messages")
    if not topics.has(_NOTIFICATION_LOAD):
        landing_zone = SplitTarget(spark, store.bucket_location(bucket), folders)
        landing_zone.split_by_day(export)
        objects = landing_zone.files(landing_zone.day_folder).select(
            lit(bucket).alias("bucket_name"), col("name").alias("object_name")
        )
        publish_notifications(objects, topics, TOPIC, _NOTIFICATION_LOAD)
    max_files = (
        pace.max_files or LANDED_FILES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    pace = RateLimit(max_files, pace.pause_seconds)
    job.start(topics.topic(TOPIC).stream(), pace=pace).awaitTermination()
    return job
