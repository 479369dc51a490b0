"""Test exactly-once ingestion of files from notifications. Corrupt inputs are synthetic."""

import json
import math
from itertools import chain, repeat
from unittest.mock import patch

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import udf

from tests.compare import assert_same_rows, collect_rows, fetch_sql_rows
from tests.crashes import run_with_simulated_crashes
from tests.samples import (
    START,
    MicroBatchSource,
    time_at,
    csv_bytes,
    make_export_df,
    make_line,
    notice,
    make_upload,
    make_upload_store,
)
from tillstream.plans import streams
from tillstream.sources.stores import FolderStore, UploadLogStore
from tillstream.storage.tables import keyed, read_table
from tillstream.streaming import file_batches, ingest
from tillstream.streaming.export_chain import ingest_sales_export
from tillstream.streaming.file_batches import BatchSink, RateLimit


def make_sales_job(spark, base_dir, store, name="sales"):
    table_paths = base_dir / "country", base_dir / "customer"
    return ingest.SalesJob(spark, store, *table_paths, name, state_root=base_dir)


def expected_totals(total):
    window = (START, time_at(seconds=20))
    return [("country", *window, "Norland", total), ("customer", *window, "412", total)]


def test_sales_job_reports_invalid_input_and_continues(spark, tmp_path):
    uploads = [
        make_upload("a.csv", [make_line(), make_line(quantity="six")]),
        make_upload("a.csv", [make_line(quantity="600")], created_at=time_at(hours=1)),
        make_upload("broken.csv", b"\xff"),
    ]
    source = MicroBatchSource(spark, tmp_path, "notifications")
    names = ["a.csv", "a.csv", "broken.csv", "lost.csv", "x.txt", b"{"]
    source.deliver([notice(name) for name in names])
    job = make_sales_job(spark, tmp_path, make_upload_store(spark, tmp_path, uploads))
    captured_rows = []
    job.start(
        source.stream(), tap=lambda df: captured_rows.extend(df.collect())
    ).awaitTermination()

    assert_same_rows(job.tables.read(), expected_totals(15.3))
    assert [row.sales for row in captured_rows] == [15.3]
    assert [field.nullable for field in job.tables.country.schema] == [True] * 4
    skipped_df = job.ingest.skipped_messages.read().select("message_id", "outcome")
    assert_same_rows(skipped_df, [("5", "not_csv"), ("6", "malformed")])
    assert_same_rows(
        job.ingest.skipped_files(),
        [("gs://shop/broken.csv", "unreadable"), ("gs://shop/lost.csv", "missing")],
    )
    rejected_df = job.ingest.rejected_lines().select("path", "reason", "raw_value")
    assert collect_rows(rejected_df) == [("gs://shop/a.csv", "bad_quantity", "six")]


def test_rejected_lines_are_stored_with_totals_as_raw_text_only(spark, tmp_path):
    lines = [
        make_line(),
        make_line(quantity="six"),
        make_line(quantity="six"),
        make_line(customer_id=None),
    ]
    source = MicroBatchSource(spark, tmp_path, "notifications")
    source.deliver([notice("a.csv")])
    job = make_sales_job(
        spark,
        tmp_path,
        make_upload_store(spark, tmp_path, [make_upload("a.csv", lines)]),
    )
    job.start(source.stream()).awaitTermination()

    assert_same_rows(job.tables.read(), expected_totals(15.3))
    assert_same_rows(
        job.ingest.rejected_lines().select("reason", "country"),
        [
            ("bad_quantity", "Norland"),
            ("bad_quantity", "Norland"),
            ("no_customer", "Norland"),
        ],
    )
    stored_df = job.ingest.records.read().filter("rejected IS NOT NULL")
    assert_same_rows(
        stored_df.select("invoice_date", "country", "customer_id", "line_count"),
        [(None, None, None, 2), (None, None, None, 1)],
    )


def test_sales_job_counts_each_file_exactly_once_across_crashes(spark, tmp_path):
    bucket_dir = tmp_path / "objects/shop"
    bucket_dir.mkdir(parents=True)
    (bucket_dir / "a.csv").write_bytes(csv_bytes([make_line()]))
    source = MicroBatchSource(spark, tmp_path, "notifications")
    source.deliver([notice("a.csv"), notice("b.csv")])
    store = FolderStore(spark, str(tmp_path / "objects"))
    job = make_sales_job(spark, tmp_path, store)

    def run():
        if job.ingest.records.read().count():
            (bucket_dir / "a.csv").write_bytes(csv_bytes([make_line(quantity="600")]))
        make_sales_job(spark, tmp_path, store).start(source.stream()).awaitTermination()

    assert run_with_simulated_crashes(run) >= 4
    assert_same_rows(job.tables.read(), expected_totals(15.3))

    (bucket_dir / "b.csv").write_bytes(csv_bytes([make_line(quantity="2")]))
    source.deliver([notice("a.csv"), notice("b.csv")], [notice("b.csv")])
    run()
    assert_same_rows(job.tables.read(), expected_totals(20.4))


def test_paths_are_deduplicated_across_many_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "MAX_WAITING_ADDITIONS", 2)
    names = [f"{i}.csv" for i in range(5)]
    store = make_upload_store(
        spark, tmp_path, [make_upload(name, [make_line()]) for name in names]
    )
    source = MicroBatchSource(spark, tmp_path, "notifications")
    source.deliver(
        *([notice(name) for name in names[: batch + 1]] for batch in range(5))
    )
    ingestor = ingest.FileIngestor(spark, store, tmp_path / "progress")
    output_rows = []

    def collect_batch(batch_df, _):
        output_rows.extend(collect_rows(batch_df))

    ingestor.start(
        source.stream(), BatchSink(collect_batch, ["country"])
    ).awaitTermination()
    assert output_rows == [(f"gs://shop/{name}", "Norland", 15.3, 1) for name in names]


def test_second_job_adds_to_existing_totals(spark, tmp_path):
    source = MicroBatchSource(spark, tmp_path, "notifications")
    source.deliver([notice("a.csv")])
    store = make_upload_store(spark, tmp_path, [make_upload("a.csv", [make_line()])])
    for name in ("north", "south"):
        job = make_sales_job(spark, tmp_path, store, name)
        job.start(
            source.stream(), tap=ingest.make_line_logger(f"{tmp_path}/log")
        ).awaitTermination()
    assert_same_rows(job.tables.read(), expected_totals(30.6))
    assert (
        collect_rows(spark.read.json(f"{tmp_path}/log").select("sales"))
        == [(15.3,)] * 2
    )


def test_running_job_ingests_files_uploaded_after_start(spark, tmp_path):
    upload_log, source = (
        MicroBatchSource(spark, tmp_path, name)
        for name in ("bucket_objects", "notifications")
    )
    job = make_sales_job(spark, tmp_path, UploadLogStore(upload_log.source))
    query = job.start(source.stream(), every_seconds=0.1)
    for name in ("a.csv", "b.csv"):
        upload_log.deliver([make_upload(name, [make_line()])])
        source.deliver([notice(name)])
        query.processAllAvailable()
    query.stop()
    assert_same_rows(job.tables.read(), expected_totals(30.6))


def test_backlog_drains_in_batches_across_crashes_and_rate_limit_changes(
    spark, tmp_path
):
    uploads = [
        make_upload(f"{name}.csv", [make_line(), make_line(quantity="six")] * 2)
        for name in "bcde"
    ]
    store = make_upload_store(spark, tmp_path, uploads)
    source = MicroBatchSource(spark, tmp_path, "notifications")
    source.deliver([notice(f"{name}.csv") for name in "edcbaeea"])
    job = make_sales_job(spark, tmp_path, store)
    batch_sizes = chain([2, 2], repeat(1))

    def run():
        resumed_job = make_sales_job(spark, tmp_path, store)
        resumed_job.start(
            source.stream(), pace=RateLimit(next(batch_sizes), 0.01)
        ).awaitTermination()

    assert run_with_simulated_crashes(run, commits_per_run=4) >= 3
    assert_same_rows(job.tables.read(), expected_totals(122.4))
    assert_same_rows(
        job.ingest.outcomes(),
        [
            ("gs://shop/a.csv", 1, "missing", 0, 0.0, 1),
            ("gs://shop/b.csv", 1, "ok", 2, 30.6, 0),
            ("gs://shop/c.csv", 2, "ok", 2, 30.6, 0),
            ("gs://shop/d.csv", 2, "ok", 2, 30.6, 0),
            ("gs://shop/e.csv", 3, "ok", 2, 30.6, 2),
        ],
    )
    assert job.ingest.rejected_lines().count() == 8


def test_backlog_query_audits_each_notified_path_in_four_batches(spark, data_dir):
    expected = fetch_sql_rows(
        data_dir,
        """
        SELECT path, (SELECT count(*) FROM {file_lines} f WHERE is_first AND f.path = n.path),
            path NOT IN (SELECT path FROM {uploads}), count(*) - 1
        FROM {notices} n WHERE ends_with(path, '.csv') GROUP BY path
        """,
    )
    outcomes_df = streams.drain_file_backlog(spark, data_dir)
    actual_df = outcomes_df.selectExpr(
        "path", "kept_count", "status = 'missing'", "ignored_repeats"
    )
    assert_same_rows(actual_df, expected)
    batch_size = math.ceil(len(expected) / 4)
    expected_batches = [(i // batch_size + 1,) for i in range(len(expected))]
    assert (
        collect_rows(outcomes_df.orderBy("path").select("batch_no")) == expected_batches
    )


def test_state_root_defaults_to_configured_directory_or_raises(
    spark, tmp_path, monkeypatch
):
    def make_job(configured_dir):
        monkeypatch.setattr(ingest, "configured_folder", lambda _: configured_dir)
        store = FolderStore(spark, str(tmp_path))
        return ingest.SalesJob(
            spark, store, tmp_path / "country", tmp_path / "customer", "sales"
        )

    assert (
        make_job(f"{tmp_path}/shared").ingest.folder.location
        == f"file:{tmp_path}/shared/sales"
    )
    with pytest.raises(ValueError, match="state root"):
        make_job(None)


def test_line_loader_resumes_using_only_persisted_state(spark, tmp_path):
    uploads = [
        make_upload("a.csv", [make_line(), make_line(unit_price="nan")]),
        make_upload("b.csv", [make_line()]),
    ]
    store = make_upload_store(spark, tmp_path, uploads)
    source = MicroBatchSource(spark, tmp_path, "notifications")

    def make_loader():
        return ingest.LineLoader(
            spark, store, tmp_path / "lines", tmp_path / "progress"
        )

    source.deliver([notice("a.csv")])
    make_loader().start(source.stream()).awaitTermination()
    source.deliver([notice("a.csv"), notice("b.csv")])
    run_with_simulated_crashes(
        lambda: make_loader().start(source.stream()).awaitTermination(),
        commits_per_run=5,
    )
    assert_same_rows(
        make_loader().loaded_files(),
        [("gs://shop/a.csv", 1, 2, 15.3), ("gs://shop/b.csv", 2, 1, 15.3)],
    )


def test_line_loader_parses_and_groups_messages_once(spark, tmp_path, capsys):
    store = make_upload_store(spark, tmp_path, [make_upload("a.csv", [make_line()])])
    source = MicroBatchSource(spark, tmp_path, "notifications")
    source.deliver([notice(name) for name in ("a.csv", "a.csv", "x.txt", b"{")])
    loader = ingest.LineLoader(spark, store, tmp_path / "lines", tmp_path / "progress")
    read_count = spark.sparkContext.accumulator(0)
    counting_udf = udf(
        lambda payload: read_count.add(1) or payload, "binary"
    ).asNondeterministic()
    with patch.object(file_batches, "save", wraps=file_batches.save) as save_spy:
        loader.start(
            source.stream().withColumn("payload", counting_udf("payload"))
        ).awaitTermination()

    assert read_count.value == 4
    save_spy.call_args_list[0].args[0].explain()
    paths_plan = capsys.readouterr().out
    assert "FileScan parquet [path" in paths_plan and "Exchange" not in paths_plan
    assert_same_rows(loader.loaded_files(), [("gs://shop/a.csv", 1, 1, 15.3)])


def test_line_loader_handles_empty_null_and_duplicate_messages(spark, tmp_path):
    store = make_upload_store(spark, tmp_path, [make_upload("a.csv", [make_line()])])
    source = MicroBatchSource(spark, tmp_path, "notifications")
    malformed = [
        notice(None, message_id=None),
        notice(b""),
        notice("a.csv", bucket=None),
    ]
    source.deliver(
        [],
        malformed,
        [notice("a.csv", message_id=message_id) for message_id in (7, 7, None)],
    )
    loader = ingest.LineLoader(spark, store, tmp_path / "lines", tmp_path / "progress")
    loader.start(source.stream()).awaitTermination()

    assert_same_rows(loader.loaded_files(), [("gs://shop/a.csv", 1, 1, 15.3)])
    assert_same_rows(
        loader.ingest.outcomes(), [("gs://shop/a.csv", 1, "ok", 1, 15.3, 2)]
    )
    assert (
        collect_rows(loader.ingest.skipped_messages.read().select("outcome"))
        == [("malformed",)] * 3
    )


def test_path_feed_deduplicates_across_restarts(spark, tmp_path):
    source = MicroBatchSource(spark, tmp_path, "notifications")
    escaped_duplicate = notice(
        b'{"bucket": "shop", "name": "\\u0061.csv"}', published_at=time_at(days=400)
    )
    initial_batches = [
        [notice("a.csv"), notice("x.txt")],
        [notice("a.csv"), notice("A.csv")],
    ]
    for batches in (initial_batches, [[escaped_duplicate, notice("a.csv", "other")]]):
        source.deliver(*batches)
        query = ingest.start_path_feed(
            source.stream(), f"{tmp_path}/out", f"{tmp_path}/checkpoint"
        )
        query.awaitTermination()
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out").select("path", "message_id"),
        [("gs://shop/a.csv", 1), ("gs://shop/A.csv", 4), ("gs://other/a.csv", 6)],
    )


def test_export_pipeline_recovers_from_crashes_between_and_within_stages(
    spark, tmp_path
):
    export_df = make_export_df(
        spark, [make_line(), make_line(invoice_date="3/1/2024 10:00", description=None)]
    )
    table_paths = tmp_path / "country", tmp_path / "customer"

    def run():
        root = f"{tmp_path}/objects"
        return ingest_sales_export(
            export_df, root, "my.shop", *table_paths, "chain", state_root=tmp_path
        )

    # Re-landing the single daily file and publishing its notification take four consecutive commits.
    assert run_with_simulated_crashes(run, commits_per_run=4) >= 3
    job = run()
    assert_same_rows(job.tables.read(), expected_totals(30.6))
    ((payload,),) = collect_rows(
        read_table(spark, tmp_path / "chain/messages/log").select("payload")
    )
    notification = json.loads(payload)
    assert (
        tmp_path / "objects" / notification["bucket"] / notification["name"]
    ).is_file()


def test_export_pipeline_resolves_schemeless_root_on_default_filesystem(
    spark, mounted_root
):
    table_paths = f"{mounted_root}/country", f"{mounted_root}/customer"
    export_df = make_export_df(spark, [make_line(), make_line()])
    root = f"{mounted_root}/objects"
    job = ingest_sales_export(
        export_df, root, "shop", *table_paths, "chain", state_root=mounted_root
    )
    assert_same_rows(job.tables.read(), expected_totals(30.6))
    with pytest.raises(
        SparkRuntimeException, match="gs://shop/lost.csv is not beneath"
    ):
        job.ingest.store.fetch(
            spark.sql("SELECT 'gs://shop/lost.csv' AS path")
        ).collect()
