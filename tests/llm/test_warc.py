"""Tests that WARC records round-trip unchanged regardless of split size."""

import base64
import gzip
import hashlib

import pytest

from tests.llm.support import PAGE_SCHEMA, collect_by_id, make_df
from tillstream.llm import queries
from tillstream.llm.warc import find_candidate_records, read_warc, write_warc


def record(block, length=None):
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: {length or len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


# Adversarial payloads: embedded archives, including one whose last record shares the outer record's terminator.
EMBEDDED_RECORDS = b"\r\n\r\n" + record(b"inner") * 9
BLOCKS = [
    b"first",
    EMBEDDED_RECORDS,
    b"",
    EMBEDDED_RECORDS[:-4],
    record(b"x", 10**15),
    gzip.compress(record(b"z")) * 5,
]


@pytest.mark.parametrize("split_bytes", [53, 2**20])
def test_embedded_records_are_candidates_but_excluded_from_output(
    spark, tmp_path, split_bytes
):
    records = [*map(record, BLOCKS)]
    (tmp_path / "a b%20.warc").write_bytes(b"".join(records))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(gzip.compress(x, 0) for x in records))
    rows = (
        read_warc(spark, str(tmp_path), split_bytes).orderBy("file", "offset").collect()
    )
    assert [(row.record_type, row.payload) for row in rows] == [
        ("resource", x) for x in BLOCKS * 2
    ]
    assert (
        find_candidate_records(spark, str(tmp_path), split_bytes).count()
        == len(rows) + 18 + 5
    )


def test_reports_corruption_once_per_file(spark, tmp_path):
    # These files are intentionally corrupt.
    (tmp_path / "cut.warc").write_bytes(
        record(b"whole") + record(EMBEDDED_RECORDS)[:-9]
    )
    (tmp_path / "junk.warc").write_bytes(b"junk" + EMBEDDED_RECORDS)
    (tmp_path / "solid.warc.gz").write_bytes(gzip.compress(record(b"a") + record(b"b")))
    rows = read_warc(spark, str(tmp_path), 200).orderBy("file", "offset").collect()
    assert [(row.file, row.record_type) for row in rows] == [
        ("cut.warc", "resource"),
        ("cut.warc", "damaged"),
        ("junk.warc", "damaged"),
        ("solid.warc.gz", "damaged"),
    ]


def make_edge_case_pages():
    html = [
        "<p>é</p>",
        None,
        EMBEDDED_RECORDS.decode(),
        "",
        "<p>é</p>",
        "long " * 10**6,
        "<p>é</p>",
        "\r\n",
    ]
    urls = [None, "", "http://x/a b\r\nWARC-Type: forged", *["http://x/"] * 5]
    return list(zip(range(9, 1, -1), urls, html))


def test_write_warc_omits_revisit_payloads_and_prevents_header_injection(
    spark, tmp_path
):
    write_warc(
        make_df(spark, make_edge_case_pages(), PAGE_SCHEMA), str(tmp_path / "out")
    )
    rows_by_id = {
        int(x.fields["page-id"]): x
        for x in read_warc(spark, str(tmp_path / "out")).collect()
    }
    for page_id, _, html in make_edge_case_pages():
        assert rows_by_id[page_id].payload == (
            b"" if page_id in (9, 8, 5) else html.encode()
        )
    assert (
        rows_by_id[7].fields["warc-target-uri"]
        == "http://x/a%20b%0D%0AWARC-Type:%20forged"
    )
    assert (
        rows_by_id[9].fields["warc-refers-to"] == rows_by_id[3].fields["warc-record-id"]
    )


@pytest.mark.parametrize("pages", [make_edge_case_pages(), []])
def test_warc_round_trip_reports_payload_digest_and_first_page(spark, tmp_path, pages):
    rows = [*pages, *pages[:2], (None, "http://x/", "")]
    make_df(spark, rows, PAGE_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    expected, first_id_by_payload = {}, {}
    for page_id, _, html in sorted(pages):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        first_id = first_id_by_payload.setdefault(payload, page_id)
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected[page_id] = (len(payload), digest, *type_and_ref)
    assert collect_by_id(queries.warc_round_trip(spark, str(tmp_path))) == expected
