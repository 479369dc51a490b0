"""Tests that CSV and JSON parsing matches Python's standard library parsers.

The malformed files and payloads are synthetic test data.
"""

import csv
import gzip
import io
import json
import random
import re
import threading

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import (
    count,
    count_distinct,
    current_timestamp,
    spark_partition_id,
)

from tests.compare import assert_same_rows, collect_rows
from tests.samples import (
    HEADER,
    csv_bytes,
    make_export_df,
    make_df,
    make_line,
    notice,
    make_upload,
)
from tillstream.schemas import CSV_NAMES, INVOICE_COLUMNS, SchemaError
from tillstream.sources import csv_ranges
from tillstream.sources.csv_ranges import RANGE_BYTES, read_csv
from tillstream.sources.exports import read_export, infer_export_types
from tillstream.sources.invoice_files import read_records, read_uploads, scan_files
from tillstream.sources.kafka import to_messages
from tillstream.sources.notifications import classify_notifications


def reference_csv_records(content):
    buffer = io.StringIO(content.decode("utf-8-sig"), newline="")
    rows = [
        [re.sub("[\r\n]", "", value) for value in row]
        for row in csv.reader(buffer)
        if row
    ]
    index_by_name = {name: index for index, name in enumerate(rows[0])}
    column_indices = [index_by_name[name] for name in CSV_NAMES.values()]
    return [
        tuple(row[i] if i < len(row) else None for i in column_indices)
        for row in rows[1:]
    ]


def test_read_records_matches_csv_module_on_random_files(spark):
    rng = random.Random(3)
    tokens = [
        "a",
        "é",
        " ",
        "\\",
        ",",
        ",",
        ",",
        ",",
        '"',
        '""',
        "\n",
        "\r\n",
        "\r",
        " ",
        "\0",
    ]
    files = []
    for _ in range(1500):
        columns = [
            *CSV_NAMES.values(),
            *rng.sample(["Date", "Country", '"Quantity"', ""], 2),
        ]
        rng.shuffle(columns)
        header = (
            rng.choice(["", "﻿", "\n\r\n"]) + ",".join(columns) + rng.choice("\r\n")
        )
        files.append(
            (header + "".join(rng.choices(tokens, k=rng.randrange(60)))).encode()
        )
    uploads_df = make_df(
        spark, "bucket_objects", [make_upload("x.csv", content) for content in files]
    )
    expected = [
        (upload_id, *record)
        for upload_id, content in enumerate(files, 1)
        for record in reference_csv_records(content)
    ]
    assert_same_rows(read_records(uploads_df, ["upload_id"]), expected)


def test_read_records_handles_long_fields_and_wide_records_without_truncation(spark):
    description = 'say "x", ' * 200_000
    content = (
        csv_bytes([make_line(description=description)]).rstrip() + b',"z"' * 100_000
    )
    records_df = read_records(
        make_df(spark, "bucket_objects", [make_upload("x.csv", content)])
    )
    assert collect_rows(records_df.select("description")) == [(description,)]


def test_scan_files_assigns_status_to_every_file(spark):
    valid_csv = csv_bytes([make_line()])
    cases = [
        (make_upload("x.CSV", valid_csv), "not_csv", False),
        (make_upload("x.csv", valid_csv, file_bytes=None), "missing", False),
        (make_upload("x.csv", valid_csv + b"\xff"), "unreadable", False),
        (make_upload("x.csv", b"\xef\xbb\xbf\r\n"), "empty", False),
        (
            make_upload("x.csv", valid_csv.replace(b"Country", b"country")),
            "bad_header",
            False,
        ),
        (make_upload("x.csv", HEADER.encode()), "ok", False),
        (make_upload("x.csv", valid_csv), "ok", True),
    ]
    scanned_df = scan_files(
        make_df(spark, "bucket_objects", [row for row, *_ in cases]), ["upload_id"]
    )
    expected = [
        (upload_id, *outcome) for upload_id, (_, *outcome) in enumerate(cases, 1)
    ]
    assert_same_rows(scanned_df.select("upload_id", "status", "is_record"), expected)


def test_read_uploads_logs_skipped_files(spark, caplog):
    files = [
        make_upload("a.csv", b"\xff"),
        make_upload("b.csv", b"\xfe"),
        make_upload("c.csv", [make_line()]),
    ]
    existing_threads = set(threading.enumerate())
    records_df = read_uploads(
        make_df(spark, "bucket_objects", [*files, make_upload("notes", b"")])
    )
    assert collect_rows(records_df.select("upload_id")) == [(3,)]
    for thread in set(threading.enumerate()) - existing_threads:
        thread.join(10)
    assert caplog.text.count("Skipping") == 1
    assert "unreadable: 2 files, such as gs://shop/a.csv" in caplog.text


def reference_object_path(payload):
    try:
        message = json.loads(payload.decode(), parse_constant=int)
    except ValueError:
        return None
    if not isinstance(message, dict):
        return None
    parts = [message.get(name) for name in ("bucket", "name")]
    return (
        "gs://{}/{}".format(*parts)
        if all(isinstance(part, str) for part in parts)
        else None
    )


def test_notification_parsing_matches_json_module(spark):
    payloads = [
        b'{"bucket": "b", "name": "d/x.csv"}',
        b'\n{\n "name": "caf\\u00e9 \\"x\\".csv",\t"b\\u0075cket": ""}\r\n',
        b'{"meta": {"bucket": "no", "name": [1, {}]}, "bucket": "b", "name": "7", "n": 1.5e3}',
        b'{"bucket": "b", "name": "old.csv", "name": "new.csv"}',
        b'{"bucket": "b", "name": "old.csv", "name": null}',
        b'{"bucket": "b", "name": {"a": 1, "a": 2}, "name": "x.csv"}',
        b'{"bucket": "b", "name": 7}',
        b'{"bucket": "b", "name": "x.csv", "seal": {"a": true}}',
        b'{"bucket": "b", "name": "x.csv", "size": NaN}',
        b'{"bucket": "b", "name": "x.csv"} {}',
        b'{"bucket": "b", "name": "x.csv"}, {"seal": ""}] x',
        b'[{"bucket": "b", "name": "x.csv"}]',
        b"{'bucket': 'b', 'name': 'x.csv'}",
        b'{"Bucket": "b", "Name": "x.csv"}',
        b'\xef\xbb\xbf{"bucket": "b", "name": "x.csv"}',
        b'"x.csv"',
        b"null",
        b"",
    ]
    rng = random.Random(4)
    for payload in payloads[:8] * 500:
        offset = rng.randrange(len(payload) + 1)
        noise = bytes(rng.choices(b'{}[]",:\\ \n\0\xffu01e-', k=rng.randrange(3)))
        payloads.append(payload[:offset] + noise + payload[offset + rng.randrange(3) :])

    classified_df = classify_notifications(
        make_df(spark, "notifications", map(notice, payloads))
    )
    for payload, path, outcome in collect_rows(
        classified_df.select("payload", "path", "outcome")
    ):
        assert path == reference_object_path(payload), payload
        if path is None:
            assert outcome == "malformed"
        else:
            assert outcome == ("accepted" if path.endswith(".csv") else "not_csv")


def test_read_export_maps_csv_columns_by_header(spark, tmp_path):
    lines = [
        make_line(description=' two\nlines, "quoted" \\', country="NA"),
        make_line(customer_id=""),
    ]
    file = tmp_path / "export.csv"
    file.write_bytes(
        b"\xef\xbb\xbf" + csv_bytes(lines, ["Till", *INVOICE_COLUMNS[::-1]])
    )
    export_df = (
        read_export(spark, str(file)).orderBy("line_id").select(*INVOICE_COLUMNS)
    )
    assert collect_rows(export_df) == [
        tuple(line[name] for name in INVOICE_COLUMNS) for line in lines
    ]


@pytest.mark.parametrize("range_bytes", [7, 150, RANGE_BYTES])
def test_read_csv_matches_csv_module_regardless_of_split_boundaries(
    spark, tmp_path, range_bytes
):
    rng = random.Random(15)
    tokens = ["a", "bc", " ", '"', '"', '""', ",", ",", "\\", "\n", "\r", "\r\n", "😀"]
    expected = []
    for index in range(12):
        header = (
            rng.choice(["", "\ufeff", "\ufeff\r\n"]) + '"x",y,z' + rng.choice("\r\n")
        )
        text = header + "".join(rng.choices(tokens, k=30 * index))
        file = tmp_path / (f"part {index:02}.csv" + ".gz" * (index == 5))
        file.write_bytes(gzip.compress(text.encode()) if index == 5 else text.encode())
        records = filter(None, csv.reader(io.StringIO(text[len(header) :], newline="")))
        expected += [(*record, "", "")[:3] for record in records]
    actual_df = read_csv(spark, str(tmp_path), range_bytes).orderBy("line_id")
    assert collect_rows(actual_df.drop("line_id")) == expected


def test_read_csv_splits_each_multiline_file_across_partitions(spark, tmp_path):
    for name in "ab":
        lines = [make_line(invoice_no=name, description="two\r\nlines")] * 500
        (tmp_path / f"{name}.csv").write_bytes(csv_bytes(lines))
    records_df = read_csv(spark, f"{tmp_path}/*.csv", 2000).withColumn(
        "task", spark_partition_id()
    )
    spans_partitions = count_distinct("task") > 1
    summary_df = records_df.groupBy("InvoiceNo", "Description").agg(
        count("*"), spans_partitions
    )
    assert_same_rows(summary_df, [(name, "two\r\nlines", 500, True) for name in "ab"])


def test_read_csv_enforces_record_size_limit_on_unterminated_quote(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_ranges, "RANGE_BYTES", 100)
    monkeypatch.setattr(csv_ranges, "MAX_RECORD_BYTES", 1000)
    (tmp_path / "export.csv").write_text('x\n"' + "line\n" * 1000)
    with pytest.raises(PythonException, match="never closes"):
        read_csv(spark, str(tmp_path), 500).collect()


def test_read_csv_rejects_mismatched_headers(spark, tmp_path):
    for header in ("x,y", "y,x"):
        (tmp_path / f"{header[0]}.csv").write_text(f"{header}\n1,2\n")
    with pytest.raises(SchemaError, match="differ"):
        read_csv(spark, str(tmp_path))


def test_inferred_export_types_fit_all_column_values(spark, tmp_path):
    lines = [
        make_line(quantity=" +0006"),
        make_line(quantity=2**63 - 1, customer_id="", country="NA"),
    ]
    lines.append(make_line(invoice_no="C1", unit_price="inf"))
    (tmp_path / "export.csv").write_bytes(csv_bytes(lines))
    typed_df = infer_export_types(read_export(spark, f"{tmp_path}/export.csv"))
    assert_same_rows(
        typed_df.select(
            "invoice_no", "quantity", "unit_price", "customer_id", "country"
        ),
        [
            ("5001", 6, 2.55, 412.0, "Norland"),
            ("5001", 2**63 - 1, 2.55, None, None),
            ("C1", 6, float("inf"), 412.0, "Norland"),
        ],
    )


def test_converts_kafka_records_to_messages(spark):
    values = [(notice("a.csv")["payload"], 1, 23), (None, 12, 3)]
    records_df = spark.createDataFrame(
        values, "value binary, partition int, offset bigint"
    )
    messages_df = to_messages(records_df.withColumn("timestamp", current_timestamp()))
    outcomes_df = classify_notifications(messages_df).select("message_id", "outcome")
    assert_same_rows(outcomes_df, [("1-23", "accepted"), ("12-3", "malformed")])


def test_read_export_supports_table_source(spark):
    make_export_df(spark, [make_line()]).createOrReplaceTempView("todays_export")
    assert read_export(spark, "todays_export", "table").count() == 1


def test_read_export_rejects_missing_column(spark, tmp_path):
    file = tmp_path / "export.csv"
    file.write_bytes(csv_bytes([make_line()], INVOICE_COLUMNS[:-1]))
    with pytest.raises(SchemaError, match="country"):
        read_export(spark, str(file))
