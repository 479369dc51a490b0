"""Tests that streams match batch results regardless of micro-batch boundaries and restarts."""

import random
from datetime import date, datetime

import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.crashes import run_with_simulated_crashes
from tests.samples import (
    START,
    MicroBatchSource,
    time_at,
    csv_bytes,
    make_line,
    notice,
    make_upload,
)
from tillstream.jobs.sales_tables import SalesTables
from tillstream.sources.stores import FolderStore
from tillstream.streaming import stateful, totals
from tillstream.streaming.file_batches import RateLimit
from tillstream.streaming.notice_lag import NotificationLagTracker
from tillstream.streaming.runner import AVAILABLE_NOW
from tillstream.streaming.watch import FolderWatcher


def fanout(spark, folder, period):
    tables = SalesTables(
        spark, f"{folder}/country", f"{folder}/customer", period=period
    )
    return totals.SalesFanout(tables, folder)


LINE_STREAMS = {
    "stream_sales_fanout": fanout,
    "stream_late_lines": totals.LateLineRouter,
    "stream_sliding_country_sales": totals.SlidingCountrySales,
    "stream_customer_sessions": totals.CustomerVisits,
    "stream_top_products": totals.DailyTopProducts,
}


def delete_last_commit(checkpoint_dir):
    """Delete the latest checkpoint commit to simulate a crash between write and commit."""
    last_commit = max(
        (checkpoint_dir / "commits").glob("[0-9]*"), key=lambda file: int(file.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_late_line_merges_two_customer_sessions(spark, tmp_path):
    source = MicroBatchSource(spark, tmp_path, "invoice_lines")
    job = totals.CustomerVisits(spark, f"{tmp_path}/job")

    def run_batch(*offsets_seconds):
        source.deliver(
            [
                make_line(invoice_date=time_at(seconds=offset))
                for offset in offsets_seconds
            ]
        )
        job.start(source.stream()).awaitTermination()
        return [row.line_count for row in job.read().orderBy("first_time").collect()]

    assert run_batch(0, 3600, 5401) == [1, 1, 1]
    assert run_batch(1800) == [3, 1]


def test_closed_window_is_written_once_and_late_lines_are_reported(spark, tmp_path):
    source = MicroBatchSource(spark, tmp_path, "invoice_lines")
    job = stateful.ClosedWindowWriter(spark, f"{tmp_path}/job")

    def run_batch(*event_times):
        source.deliver(
            [make_line(invoice_date=event_time) for event_time in event_times]
        )
        query = job.start(source.stream())
        query.awaitTermination()
        return query

    pre_epoch_time = datetime(1969, 12, 31, 23, 59, 40)
    run_batch(pre_epoch_time, START, time_at(hours=2, seconds=19))
    assert collect_rows(job.read().select("start_date_time")) == [(pre_epoch_time,)]
    window_closing_query = run_batch(time_at(seconds=5), time_at(hours=2, seconds=20))
    assert window_closing_query.lastProgress.stateOperators[0].numRowsTotal == 2
    delete_last_commit(tmp_path / "job/checkpoint")

    assert stateful.LateDataMonitor(run_batch(time_at(seconds=6))).check() == 1
    written_df = job.read().select("start_date_time", "line_count")
    assert_same_rows(written_df, [(pre_epoch_time, 1), (START, 2)])


def test_provisional_totals_accumulate_and_replayed_batch_emits_nothing(
    spark, tmp_path
):
    source = MicroBatchSource(spark, tmp_path, "invoice_lines")
    job = totals.ProvisionalTotals(spark, f"{tmp_path}/job")
    source.deliver([make_line()], [make_line(), make_line(country="Sudmark")])
    job.start(source.stream(), AVAILABLE_NOW).awaitTermination()
    delete_last_commit(tmp_path / "job/checkpoint")
    source.deliver([make_line()])
    job.start(source.stream(), AVAILABLE_NOW).awaitTermination()
    assert_same_rows(
        job.read().select("key", "revision", "total_sales", "is_latest"),
        [
            ("Norland", 1, 15.3, False),
            ("Norland", 2, 30.6, False),
            ("Norland", 3, 45.9, True),
            ("Sudmark", 1, 15.3, True),
        ],
    )


def test_provisional_totals_include_arbitrarily_late_lines(spark, tmp_path):
    source = MicroBatchSource(spark, tmp_path, "invoice_lines")
    source.deliver(
        [make_line(), make_line(invoice_date=time_at(days=900))], [], [make_line()]
    )
    job = totals.ProvisionalTotals(spark, f"{tmp_path}/job")
    job.start(source.stream()).awaitTermination()
    latest_df = job.read().filter("is_latest")
    assert_same_rows(latest_df.select("revision", "line_count"), [(2, 2), (1, 1)])


def test_late_line_promotes_product_into_top_n(spark, tmp_path):
    source = MicroBatchSource(spark, tmp_path, "invoice_lines")
    batches = [[("A", 9), ("B", 5), ("C", 4), ("D", 1)], [("C", 2)], [("D", 1)]]
    source.deliver(
        *(
            [
                make_line(stock_code=code, quantity=qty, unit_price=1)
                for code, qty in batch
            ]
            for batch in batches
        )
    )
    job = totals.DailyTopProducts(spark, f"{tmp_path}/job", places=2)
    job.start(source.stream()).awaitTermination()
    assert_same_rows(job.read().drop("sales_day"), [(1, "A", 9.0), (2, "C", 6.0)])


def test_running_keyed_stats_recover_from_crashes(spark, tmp_path):
    source = MicroBatchSource(spark, tmp_path, "keyed_pairs")
    batches = [
        [(None, 1), ("", 2), ("a", None)],
        [(None, 4), ("b", 2**31 - 1)],
        [("b", 2**31 - 1)],
    ]
    source.deliver(
        *([{"k": key, "v": value} for key, value in batch] for batch in batches)
    )
    job = stateful.RunningKeyedStats(spark, f"{tmp_path}/job")
    assert (
        run_with_simulated_crashes(
            lambda: job.start(source.stream()).awaitTermination()
        )
        == 2
    )
    delete_last_commit(tmp_path / "job/checkpoint")
    job.start(source.stream()).awaitTermination()
    assert_same_rows(
        job.table.read(),
        [
            (None, 5, 2, 2.5),
            ("", 2, 1, 2.0),
            ("a", 0, 0, 0.0),
            ("b", 2**32 - 2, 2, 2.0**31 - 1),
        ],
    )


def test_uploads_join_notifications_in_either_arrival_order_and_across_midnight(
    spark, tmp_path
):
    upload_source = MicroBatchSource(spark, tmp_path, "bucket_objects")
    notification_source = MicroBatchSource(spark, tmp_path, "notifications")
    job = NotificationLagTracker(spark, f"{tmp_path}/job")

    def run_job():
        job.start(
            upload_source.stream(), notification_source.stream()
        ).awaitTermination()

    upload_offset = {"hours": 13, "minutes": 55}
    names = ("late.csv", "never.csv")
    upload_source.deliver(
        [make_upload(name, b"", created_at=time_at(**upload_offset)) for name in names]
    )
    notification_source.deliver(
        [
            notice("early.csv", published_at=time_at(**upload_offset, seconds=600)),
            notice("late.csv", published_at=time_at(**upload_offset, seconds=500)),
            notice(
                "never.csv",
                published_at=time_at(**upload_offset, seconds=600, microseconds=1),
            ),
            notice("never.csv", published_at=time_at(**upload_offset, microseconds=-1)),
        ]
    )
    run_job()
    upload_source.deliver(
        [make_upload("early.csv", b"", created_at=time_at(**upload_offset))]
    )
    notification_source.deliver(
        [notice("late.csv", published_at=time_at(**upload_offset, seconds=400))] * 2
    )
    assert run_with_simulated_crashes(run_job) == 1
    assert_same_rows(
        job.read().drop("path"),
        [(1, 5, 400_000_000, False), (2, None, None, True), (3, 1, 600_000_000, False)],
    )


def test_folder_watcher_reads_each_file_once_and_respects_rate_limit(spark, tmp_path):
    folder = tmp_path / "objects/shop/day_wise"
    folder.mkdir(parents=True)
    for name in ("a.csv", "_b.csv", ".c.csv", "c.CSV", "d.csv.tmp", "../e.csv"):
        (folder / name).write_bytes(csv_bytes([make_line()]))
    # This file is intentionally corrupt.
    (folder / "f.csv").write_bytes(b"\xff")
    job = FolderWatcher(FolderStore(spark, f"{tmp_path}/objects"), f"{tmp_path}/job")

    def run_and_get_last_batch_no():
        run_with_simulated_crashes(
            lambda: job.start(pace=RateLimit(2)).awaitTermination(), commits_per_run=4
        )
        return job.batches.files.read().agg({"batch_no": "max"}).first()[0]

    assert run_and_get_last_batch_no() == 2
    (folder / "a.csv").write_bytes(csv_bytes([make_line()] * 50))
    (tmp_path / "objects/new/day_wise/deep").mkdir(parents=True)
    (tmp_path / "objects/new/day_wise/deep/a.csv").write_bytes(csv_bytes([make_line()]))
    assert run_and_get_last_batch_no() == 3
    day = date(2024, 3, 1)
    assert_same_rows(job.read(), [("shop", day, 3, 45.9), ("new", day, 1, 15.3)])
