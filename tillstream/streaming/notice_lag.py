"""Join the upload and notification streams to measure notification lag."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    isnotnull,
    isnull,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.text import is_csv_name, object_path
from tillstream.functions.times import DAY, HOUR, MINUTE, add_seconds
from tillstream.operators.asof import asof_join
from tillstream.sources.notifications import extract_csv_notifications
from tillstream.sources.uploads import OBJECT_KEY_COLUMNS
from tillstream.storage.scratch import save
from tillstream.storage.tables import LEAST, ByPeriod, KeyedTable, Load
from tillstream.streaming.runner import AVAILABLE_NOW, RunConfig, start_foreach_batch

_MICROS_PER_SECOND = 1_000_000
_UPLOAD = ("upload_id", "path", "time")
_EARLIEST_MATCH_EXPR = (
    "min_by({}, struct(lag_micros, message_id)) FILTER (WHERE message_id IS NOT NULL)"
)


class NotificationLagTracker:
    """Matches each CSV upload to its first notification published within `deadline_seconds`.

    A stream-stream join would evict uploads at the watermark and match every duplicate
    notification to every overwrite of a file. Instead, both sides are stored in time-partitioned
    tables and each batch reprocesses only the time range around its own rows, so notifications
    are matched no matter how late they arrive.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        deadline_seconds: int = 10 * MINUTE,
        period: str = "day",
        id_type: str = "bigint",
    ):
        if not 0 <= deadline_seconds <= DAY:
            raise ValueError("the deadline must lie within a day of the upload")
        self.folder = folder
        self.deadline_seconds = deadline_seconds
        self._by_time = ByPeriod("time", period)
        notification_fields = f"path string, time timestamp, message_id {id_type}"
        self._notices = KeyedTable(
            spark,
            f"{folder}/notices",
            notification_fields,
            {"message_id": LEAST},
            self._by_time,
        )
        self._uploads = KeyedTable(
            spark,
            f"{folder}/uploads",
            f"upload_id bigint, {notification_fields}, lag_micros bigint",
            {"message_id": _EARLIEST_MATCH_EXPR, "lag_micros": LEAST},
            self._by_time,
        )

    def start(
        self, uploads: DataFrame, messages: DataFrame, run: RunConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start a query that matches the upload stream against the message stream."""
        csv_uploads = uploads.filter(is_csv_name(col("object_name"))).select(
            "upload_id",
            object_path(*OBJECT_KEY_COLUMNS).alias("path"),
            col("created_at").alias("time"),
        )
        notifications = extract_csv_notifications(messages).select(
            "message_id", "path", col("published_at").alias("time")
        )
        events = csv_uploads.unionByName(notifications, allowMissingColumns=True)
        return start_foreach_batch(
            events, f"{self.folder}/checkpoint", self._apply, run
        )

    def _apply(self, batch: DataFrame, load: Load) -> None:
        shifts = (-self.deadline_seconds, 0, self.deadline_seconds)
        periods = (
            collect_set(self._by_time.of(add_seconds("time", shift)))
            for shift in shifts
        )
        epoch_seconds = unix_seconds("time")
        time_range = array(
            F.min(epoch_seconds) + shifts[0], F.max(epoch_seconds) + shifts[-1]
        )
        events = save(batch, periods=concat(*periods), reach=time_range)

        def read_time_range(table: KeyedTable) -> DataFrame:
            rows = table.read(events.figures["periods"])
            return rows.filter(epoch_seconds.between(*events.figures["reach"]))

        self._notices.add(
            events.rows.filter(isnull("upload_id")).drop("upload_id"), load
        )
        new_uploads = events.rows.filter(isnotnull("upload_id")).select(*_UPLOAD)
        uploads = (
            read_time_range(self._uploads).select(*_UPLOAD).unionByName(new_uploads)
        )
        self._uploads.add(self._matched(uploads, read_time_range(self._notices)), load)

    def _matched(self, uploads: DataFrame, notifications: DataFrame) -> DataFrame:
        negated_time = -unix_micros("time")
        joined = asof_join(
            uploads.withColumn("countdown", negated_time),
            notifications.withColumn("countdown", negated_time),
            keys=["path"],
            time="countdown",
            event=col("message_id"),
            span=HOUR * _MICROS_PER_SECOND,
        )
        lag = col("countdown") - col("latest.time")
        within_deadline = lag <= self.deadline_seconds * _MICROS_PER_SECOND
        return joined.select(
            *_UPLOAD,
            when(within_deadline, col("latest.event")).alias("message_id"),
            when(within_deadline, lag).alias("lag_micros"),
        )

    def read(self) -> DataFrame:
        """Return each upload with `message_id` and `lag_micros`, flagged `overdue` if unmatched."""
        return (
            self._uploads.read()
            .drop("time")
            .withColumn("overdue", isnull("message_id"))
        )
