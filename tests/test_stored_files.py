"""Tests for rerunning the batch jobs that process stored files."""

from datetime import date

import pytest

from tests.compare import assert_same_rows
from tests.samples import START, time_at, make_df, make_line, make_upload
from tillstream.jobs import stored_files
from tillstream.jobs.sales_tables import SalesTables
from tillstream.storage.tables import Load


def test_hourly_totals_are_appended_to_existing_rows(spark, tmp_path):
    lines = [
        make_line(),
        make_line(invoice_date=time_at(minutes=90)),
        make_line(quantity="-1"),
    ]
    files = [make_upload("in/a.csv", lines), make_upload("out/a.csv", lines)]
    uploads_df = make_df(spark, "bucket_objects", files)
    for load in (Load("monday"), Load("monday"), None):
        table = stored_files.append_country_sales(
            uploads_df, tmp_path, "in", 7200, load
        )
    assert_same_rows(table.read(), [(START, time_at(hours=2), "Norland", 30.6)] * 2)
    assert not any(field.nullable for field in table.schema)


@pytest.mark.parametrize("period", ["day", "month"])
def test_backfill_overwrites_only_days_present_in_input(spark, tmp_path, period):
    tables = SalesTables(
        spark, tmp_path / "country", tmp_path / "customer", period=period
    )
    old_lines = [
        make_line(invoice_date=time_at(hours=5), country="Gone"),
        make_line(invoice_date=time_at(days=1)),
    ]
    stored_files.backfill(
        make_df(spark, "bucket_objects", [make_upload("day_wise/a.csv", old_lines)]),
        tables,
    )

    # The second file is intentionally corrupt.
    new_uploads = [
        make_upload("day_wise/a.csv", [make_line(quantity=2)]),
        make_upload("day_wise/b.csv", b"\xff"),
    ]
    for _ in range(2):
        skipped_files = stored_files.backfill(
            make_df(spark, "bucket_objects", new_uploads), tables
        )
    assert_same_rows(skipped_files, [("gs://shop/day_wise/b.csv", "unreadable")])
    assert_same_rows(
        tables.read().select("start_date_time", "key", "total_sales"),
        [
            (window_start, key, total)
            for window_start, total in [(START, 5.1), (time_at(days=1), 15.3)]
            for key in ("Norland", "412")
        ],
    )


def test_backfill_rejects_windows_that_cross_day_boundaries(spark, tmp_path):
    tables = SalesTables(
        spark, tmp_path / "country", tmp_path / "customer", width_seconds=7
    )
    with pytest.raises(ValueError, match="across days"):
        stored_files.backfill(make_df(spark, "bucket_objects", []), tables)


def test_file_rewrite_corrections_are_order_independent_and_idempotent(spark, tmp_path):
    def make_version(upload_id, name, lines):
        return make_upload(
            f"day_wise/{name}.csv",
            lines,
            upload_id=upload_id,
            created_at=time_at(hours=upload_id),
        )

    versions = [
        make_version(1, "a", [make_line()]),
        make_version(2, "a", [make_line(country="Passing")]),
        make_version(3, "a", [make_line(quantity=2), make_line(country="Sudmark")]),
        make_version(4, "b", [make_line(country="Emptied")]),
        make_version(5, "b", b""),
    ]
    contributions = stored_files.FileContributions(spark, tmp_path, buckets=2)
    for batch in ([1, 4], [2, 3], [0], [1, 2, 4]):
        contributions.apply(
            make_df(spark, "bucket_objects", [versions[index] for index in batch])
        )
    day = date(2024, 3, 1)
    assert_same_rows(
        contributions.corrections(),
        [
            (day, "Norland", 15.3, 5.1, -10.2),
            (day, "Sudmark", 0.0, 15.3, 15.3),
            (day, "Emptied", 15.3, 0.0, -15.3),
        ],
    )
