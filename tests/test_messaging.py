"""Test publishing and streaming and pull subscriptions. Undecodable payloads are synthetic."""

import pytest

from tests.compare import assert_same_rows, collect_rows, fetch_sql_rows
from tests.crashes import run_with_simulated_crashes
from tests.samples import START, MicroBatchSource, time_at, make_df, notice
from tillstream.plans.messages import publish_messages
from tillstream.plans.streams import stream_dedup_paths
from tillstream.storage.tables import Load
from tillstream.streaming.messaging import Subscription, Topics
from tillstream.streaming.runner import RunConfig, stop_gracefully


def make_outgoing_messages_df(spark, *pairs):
    return make_df(
        spark, "outgoing_messages", [{"topic": t, "message_text": m} for t, m in pairs]
    )


def test_published_message_text_round_trips(spark, data_dir):
    report = collect_rows(publish_messages(spark, data_dir))
    expected = fetch_sql_rows(
        data_dir,
        """
        SELECT request_id, topic,
            CASE WHEN created_at IS NULL THEN 'unknown_topic'
                WHEN message_text IS NULL THEN 'no_text' ELSE 'published' END AS status,
            CASE WHEN status = 'published' THEN message_text END AS stored_text, strlen(stored_text)
        FROM outgoing_messages LEFT JOIN topics USING (topic)
        """,
    )
    assert_same_rows([row[:-1] for row in report], expected)
    ids = [row[-1] for row in report if row[-1] is not None]
    assert len(set(ids)) == len(ids) == sum(row[2] == "published" for row in report)


def test_deduplication_keeps_one_notification_per_path(spark, data_dir):
    deduplicated_rows = collect_rows(stream_dedup_paths(spark, data_dir))
    notifications = fetch_sql_rows(
        data_dir,
        "SELECT path, message_id, published_at FROM {notices} WHERE path LIKE '%.csv'",
    )
    assert set(deduplicated_rows) <= set(notifications)
    assert sorted(row[0] for row in deduplicated_rows) == sorted(
        {row[0] for row in notifications}
    )


def test_topics_have_separate_logs_and_publish_is_idempotent(spark, tmp_path):
    topics = Topics(spark, tmp_path)
    for name in ("news", "News", "quiet", "news"):
        topics.create_one(name)
    for _ in range(2):
        topics.publish(
            make_outgoing_messages_df(
                spark, ("news", "é"), ("news", "é"), ("News", "")
            ),
            Load("batch"),
        )
    names = ("news", "News", "quiet")
    logs = {
        name: collect_rows(topics.topic(name).read().select("payload"))
        for name in names
    }
    assert logs == {"news": [("é".encode(),)] * 2, "News": [(b"",)], "quiet": []}
    with pytest.raises(LookupError):
        topics.topic("sport")


def test_listener_receives_new_messages_and_stops_gracefully(spark, tmp_path):
    topics = Topics(spark, tmp_path / "topics")
    topics.create_one("news")
    subscription = Subscription(spark, tmp_path / "subscription", id_type="string")
    query = subscription.listen(
        topics.topic("news").stream(), RunConfig(every_seconds=0.2)
    )
    topics.publish(make_outgoing_messages_df(spark, ("news", "hello")))
    query.processAllAvailable()
    stop_gracefully(query)
    assert not query.isActive and query.exception() is None
    received_df = subscription.received().select("message_text", "acknowledged")
    assert collect_rows(received_df) == [("hello", True)]


def test_deliveries_are_recorded_exactly_once_before_acknowledgement(spark, tmp_path):
    source = MicroBatchSource(spark, tmp_path, "notifications")
    valid_message = notice(b"hello", message_id=1)
    corrupt_message = notice(b"\xff", message_id=2)
    source.deliver([corrupt_message, valid_message], [valid_message, valid_message])
    subscription = Subscription(spark, tmp_path / "subscription")

    def run():
        assert subscription.received().filter("deliveries = 0").count() == 0
        subscription.listen(source.stream()).awaitTermination()

    assert run_with_simulated_crashes(run) == 3
    expected = [(1, START, "hello", 3, True), (2, START, None, 1, False)]
    assert_same_rows(subscription.received(), expected)


def test_pull_redelivers_message_until_acknowledged(spark, tmp_path):
    payloads = [b"third", b"\xff", b"second", b"fourth"]
    day_offsets = [1, -1, 0, 1]
    pending_messages = [
        notice(payload, message_id=i, published_at=time_at(days=day_offset))
        for i, (payload, day_offset) in enumerate(zip(payloads, day_offsets))
    ]
    messages_df = make_df(spark, "notifications", pending_messages * 2)

    def pull():
        pulled_df = Subscription(spark, tmp_path).pull(messages_df, max_messages=2)
        return [row.message_text for row in pulled_df.orderBy("pull_order").collect()]

    assert [pull() for _ in range(3)] == [
        [None, "second"],
        [None, "third"],
        [None, "fourth"],
    ]
    assert [pull() for _ in range(3)] == [[None]] * 3
    Subscription(spark, tmp_path).acknowledge([1])
    assert pull() == []


def test_pull_skips_files_without_pending_messages(spark, tmp_path):
    source = MicroBatchSource(spark, tmp_path, "notifications")
    source.deliver([notice(b"first")], [notice(b"second"), notice(b"third")])
    subscription = Subscription(spark, tmp_path / "subscription")

    def pull():
        return subscription.pull(source.read(), max_messages=1).first().message_text

    assert [pull(), pull()] == ["first", "second"]
    # Corrupt the fully acknowledged file so that any attempt to read it fails.
    (tmp_path / "notifications/1.parquet").write_bytes(b"no longer Parquet")
    assert pull() == "third"
