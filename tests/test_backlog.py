"""Tests that backlog processing cost scales linearly with file count. All uploads are synthetic."""

from unittest.mock import patch

import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.samples import MicroBatchSource, time_at, make_line, make_upload
from tillstream.sources import stores
from tillstream.storage.tables import Load
from tillstream.streaming import file_batches
from tillstream.streaming.file_batches import (
    DEFAULT_RATE_LIMIT,
    BatchSink,
    FileBatchProcessor,
    RateLimit,
)


def make_upload_log_store(spark, folder, *upload_batches):
    upload_log = MicroBatchSource(spark, folder, "bucket_objects")
    upload_log.deliver(*upload_batches)
    return stores.UploadLogStore(upload_log.source)


def read_batched_files(spark, store, folder, names, rate_limit=DEFAULT_RATE_LIMIT):
    paths_df = spark.createDataFrame(
        [(f"gs://shop/{name}",) for name in names], "path string"
    )
    processor = FileBatchProcessor(spark, store, folder, path_buckets=2)
    processor.take(paths_df, Load("backlog"), BatchSink(lambda *_: None), rate_limit)
    return processor.files.read()


def count_scanned_uploads(files_df):
    """Execute `files_df` and count the upload log rows output by scans that read `file_bytes`."""
    files_df.collect()
    nodes = [files_df._jdf.queryExecution().executedPlan()]
    scanned_rows = 0
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        elif (
            node.nodeName().startswith("Scan") and "file_bytes" in node.schema().toDDL()
        ):
            scanned_rows += node.metrics().apply("numOutputRows").value()
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return scanned_rows


def test_backlog_batches_scan_upload_log_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(file_batches, "FILES_PER_CORE", 3)
    days = range(3 * spark.sparkContext.defaultParallelism)
    upload_batches = [
        [make_upload(f"{till}/{day}.csv", [make_line()]) for till in "abc"]
        for day in days
    ]
    names = [row["object_name"] for batch in upload_batches for row in batch]
    store = make_upload_log_store(spark, tmp_path, *upload_batches)
    scanned_counts = []
    scan_files = file_batches.scan_files

    def scan_files_spy(files, keep):
        scanned_counts.append(count_scanned_uploads(files))
        return scan_files(files, keep)

    monkeypatch.setattr(file_batches, "scan_files", scan_files_spy)
    with patch.object(
        stores, "upload_order", wraps=stores.upload_order
    ) as upload_order_spy:
        files_df = read_batched_files(spark, store, tmp_path / "progress", names)
    assert scanned_counts == [len(names) // 3] * 3
    assert upload_order_spy.call_count == 1
    assert_same_rows(
        files_df.select("path", "kept_count"), [(f"gs://shop/{x}", 1) for x in names]
    )


@pytest.mark.parametrize("short_bytes", [0, 2**20])
def test_edge_case_uploads_give_same_results_in_one_or_many_batches(
    spark, tmp_path, monkeypatch, short_bytes
):
    duplicate_upload = make_upload("twice.csv", [make_line()], upload_id=-(2**63))
    store = make_upload_log_store(
        spark,
        tmp_path,
        [
            make_upload(
                "a.csv", [make_line(quantity="600")], created_at=time_at(hours=1)
            ),
            duplicate_upload,
        ],
        [
            make_upload(None, [make_line()]),
            make_upload("a.csv", [make_line()] * 5, bucket=None),
        ],
        [
            make_upload("a.csv", [make_line(), make_line(quantity="six")]),
            make_upload("unasked.csv", [make_line()]),
        ],
        [
            make_upload("no_id.csv", [make_line()], upload_id=None),
            make_upload("void.csv", b"", file_bytes=None),
        ],
        [
            make_upload("empty.csv", b""),
            make_upload("timeless.csv", [make_line()], created_at=None),
            duplicate_upload,
        ],
    )
    missing_names = [
        f"lost{index}.csv" for index in range(spark.sparkContext.defaultParallelism)
    ]
    expected = {
        "a.csv": ("ok", 1, 1),
        "twice.csv": ("ok", 2, 0),
        "timeless.csv": ("ok", 1, 0),
        "empty.csv": ("empty", 0, 0),
    } | dict.fromkeys(["no_id.csv", "void.csv", *missing_names], ("missing", 0, 0))

    def verify_and_count_batches(folder):
        files_df = read_batched_files(
            spark, store, tmp_path / folder, [*expected, "a.csv"]
        )
        actual_df = files_df.select("path", "status", "kept_count", "rejected_count")
        assert_same_rows(
            actual_df,
            [(f"gs://shop/{name}", *outcome) for name, outcome in expected.items()],
        )
        return files_df.select("batch_no").distinct().count()

    assert verify_and_count_batches("at-once") == 1
    monkeypatch.setattr(file_batches, "FILES_PER_CORE", 1)
    monkeypatch.setattr(stores, "SHORT_BACKLOG_BYTES", short_bytes, raising=False)
    assert verify_and_count_batches("in-batches") > 1


def test_backlog_records_missing_files_in_path_order(spark, tmp_path):
    store = make_upload_log_store(spark, tmp_path, [])
    files_df = read_batched_files(
        spark, store, tmp_path / "progress", ["b.csv", "a.csv"], RateLimit(1)
    )
    actual_df = files_df.orderBy("path").select("batch_no", "status")
    assert collect_rows(actual_df) == [(1, "missing"), (2, "missing")]
