"""Tests for the split job's output files, as read by a standard CSV reader."""

import csv
import random
import re
from datetime import date
from unittest.mock import patch

import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.samples import HEADER, time_at, csv_bytes, make_export_df, make_line
from tillstream.jobs import split
from tillstream.jobs.split import SplitTarget, extract_subsets
from tillstream.schemas import INVOICE_COLUMNS
from tillstream.sources.exports import read_export
from tillstream.storage import csv_files


def read_csv_files(folder):
    """Yield the header and records of each CSV file under `folder`, recursively."""
    for path in sorted(folder.rglob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            header, *records = csv.reader(file)
        yield ",".join(header), [tuple(record) for record in records]


def read_all_records(folder):
    return [record for _, records in read_csv_files(folder) for record in records]


def test_split_preserves_arbitrary_text_and_partitions_by_country(spark, tmp_path):
    rng = random.Random(5)
    tokens = ["a", " ", '"', ",", "\\", "\n", "\r", "\r\n", "#", "\t", "😀", "﻿", "\0"]
    countries = [
        None,
        "",
        "NA",
        "a",
        "A",
        "a ",
        "../../up",
        "a/b",
        "\xe9",
        "é",
        "x" * 500,
    ]
    lines = [
        {
            name: "".join(rng.choices(tokens, k=rng.randrange(5)))
            for name in INVOICE_COLUMNS
        }
        | {"country": rng.choice(countries), rng.choice(INVOICE_COLUMNS[:-1]): None}
        for _ in range(3000)
    ]
    target = SplitTarget(spark, tmp_path)
    target.split_by_country(make_export_df(spark, lines))

    expected = [tuple(line[name] or "" for name in INVOICE_COLUMNS) for line in lines]
    assert_same_rows(read_all_records(tmp_path / "region_wise"), expected)
    assert_same_rows(target.country_lines(), expected)
    for header, records in read_csv_files(tmp_path):
        assert header == HEADER and len({record[-1] for record in records}) == 1
    listed_files = {
        name for (name,) in collect_rows(target.files("region_wise").select("name"))
    }
    assert listed_files == {
        str(file.relative_to(tmp_path)) for file in tmp_path.rglob("*.csv")
    }


def test_split_by_country_respects_max_records_per_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "MAX_RECORDS_PER_FILE", 40)
    SplitTarget(spark, tmp_path).split_by_country(
        make_export_df(spark, [make_line()] * 100)
    )
    assert sorted(len(records) for _, records in read_csv_files(tmp_path)) == [
        20,
        40,
        40,
    ]


def test_split_by_day_normalizes_dates_and_quarantines_invalid_dates(spark, tmp_path):
    dates = ["3/1/2024 9:05", "2024-03-02", "2024-02-30 10:00:00", None]
    target = SplitTarget(spark, tmp_path, "countries, days")
    target.split_by_day(
        make_export_df(spark, [make_line(invoice_date=text) for text in dates])
    )

    files = list(read_csv_files(tmp_path / "days"))
    assert [header for header, _ in files] == [f"{HEADER},Date"] * 2
    assert [(record[4], record[8]) for _, (record,) in files] == [
        ("2024-03-01 09:05:00", "2024-03-01"),
        ("2024-03-02 00:00:00", "2024-03-02"),
    ]
    assert_same_rows(
        target.quarantined_lines().select("invoice_date"), [(dates[2],), ("",)]
    )
    assert (tmp_path / "countries").is_dir()


def test_parseable_dates_are_not_shuffled_or_sorted_as_strings(spark, tmp_path, capsys):
    make_export_df(spark, [make_line(), make_line(invoice_date="NaT")]).write.parquet(
        f"{tmp_path}/in.parquet"
    )
    with patch.object(split, "csv_writer", wraps=split.csv_writer) as writer_spy:
        SplitTarget(spark, tmp_path / "out").split_by_day(
            read_export(spark, f"{tmp_path}/in.parquet")
        )
    writer_spy.call_args.args[0].explain()
    post_shuffle_plan, pre_shuffle_plan = capsys.readouterr().out.split("Exchange")
    assert re.search(
        r"WHEN isnull\(invoice_time#\d+\) THEN invoice_date#\d+ END", pre_shuffle_plan
    )
    assert re.search(r"AS InvoiceDate#.*\n.*Sort \[day#", post_shuffle_plan)


def test_split_by_day_preserves_edge_case_and_duplicate_lines(spark, tmp_path):
    null_line = dict.fromkeys(INVOICE_COLUMNS) | {"line_id": 1}
    days = ["0001-01-01", "1582-10-10", "1969-12-31", "9999-12-31"]
    invalid_dates = [None, "", " ", "undated"]
    target = SplitTarget(spark, tmp_path)
    for dates in (days + invalid_dates, invalid_dates):
        target.split_by_day(
            make_export_df(spark, [null_line | {"invoice_date": x} for x in dates * 2])
        )

    def make_record(date_text, day=""):
        return "", "", "", "", date_text or "", "", "", "", day

    for day in days:
        assert (
            read_all_records(tmp_path / f"day_wise/day={day}")
            == [make_record(f"{day} 00:00:00", day)] * 2
        )
    for date_range in (f"{days[0]}_to_{days[-1]}", "undated"):
        assert_same_rows(
            read_all_records(tmp_path / "quarantine" / date_range),
            [*map(make_record, invalid_dates * 2)],
        )


def test_rerun_overwrites_only_affected_partitions(spark, tmp_path):
    def build_export(invoice_no, *days):
        lines = [
            make_line(
                invoice_no=invoice_no, invoice_date=time_at(days=day), country=day
            )
            for day in days
        ]
        return make_export_df(spark, lines)

    for invoice_no, days in [("old", (0, 0, 1)), ("new", (0, 2))]:
        target = SplitTarget(spark, tmp_path)
        target.split_by_country(build_export(invoice_no, *days))
        target.split_by_day(build_export(invoice_no, *days))
    for folder in ("region_wise", "day_wise"):
        actual = [
            (record[0], record[7]) for record in read_all_records(tmp_path / folder)
        ]
        assert_same_rows(actual, [("new", "0"), ("old", "1"), ("new", "2")])
    assert [record[0] for record in read_all_records(tmp_path / "_replaced")] == [
        "old"
    ] * 4


def test_rerun_does_not_duplicate_quarantined_lines(spark, tmp_path):
    target = SplitTarget(spark, tmp_path)
    for day in (0, 1, 1):
        lines = [
            make_line(invoice_date=time_at(days=day)),
            make_line(invoice_no=day, invoice_date="NaT"),
        ]
        target.split_by_day(make_export_df(spark, lines))
    assert_same_rows(target.quarantined_lines().select("invoice_no"), [("0",), ("1",)])


def test_max_days_selects_first_days_in_input_order(spark, tmp_path):
    dates = [
        "NaT",
        time_at(days=5),
        time_at(days=3),
        time_at(days=1),
        time_at(days=5, hours=1),
    ]
    export_df = make_export_df(
        spark, [make_line(invoice_date=value) for value in dates]
    )
    SplitTarget(spark, tmp_path).split_by_day(export_df, max_days=2)
    assert [record[8] for record in read_all_records(tmp_path)] == [
        "2024-03-04",
        *["2024-03-06"] * 2,
    ]


@pytest.mark.parametrize(
    "folders", ["one", "a,a", "a,", "a,../b", "a,_b", "a,b,c", "a,quarantine"]
)
def test_split_target_rejects_invalid_folder_lists(spark, tmp_path, folders):
    with pytest.raises(ValueError, match="two folder names"):
        SplitTarget(spark, tmp_path, folders)


def test_subsets_are_written_with_a_header_even_if_empty(spark, tmp_path):
    export_df = make_export_df(spark, [make_line(), make_line(country="norland")])
    subsets_df = extract_subsets(export_df, "Norland", date(2020, 1, 1), str(tmp_path))
    assert collect_rows(subsets_df.select("subset", "line_id")) == [("region", 1)]
    assert len(read_all_records(tmp_path / "region")) == 1
    assert list(read_csv_files(tmp_path / "day")) == [(HEADER, [])]


def test_country_and_day_splits_preserve_quoted_newlines(spark, tmp_path):
    descriptions = ["a\r\nb", "a\nb", "a\rb"]
    (tmp_path / "export.csv").write_bytes(
        csv_bytes([make_line(description=text) for text in descriptions])
    )
    export_df = read_export(spark, f"{tmp_path}/export.csv")
    target = SplitTarget(spark, tmp_path / "out")
    target.split_by_country(export_df)
    target.split_by_day(export_df)
    for lines_df in (target.country_lines(), target.day_lines()):
        assert_same_rows(
            lines_df.select("description"), [(text,) for text in descriptions]
        )


def test_max_days_follows_file_order_for_multi_file_export(spark, tmp_path):
    (tmp_path / "part-0.csv").write_bytes(
        csv_bytes([make_line(invoice_date="2024-04-09 08:00:00")])
    )
    (tmp_path / "part-1.csv").write_bytes(csv_bytes([make_line()] * 100))
    target = SplitTarget(spark, tmp_path / "out")
    target.split_by_day(read_export(spark, f"{tmp_path}/part-*.csv"), max_days=1)
    assert collect_rows(target.day_lines().select("day_text")) == [("2024-04-09",)]
