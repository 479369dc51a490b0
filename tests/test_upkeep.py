"""Warehouse appends, archiving and consolidation must not lose or duplicate data."""

from datetime import date, datetime

import pytest

from tests.compare import assert_same_rows
from tests.crashes import SimulatedCrash, crash_after, run_with_simulated_crashes
from tests.samples import (
    START,
    MicroBatchSource,
    time_at,
    make_export_df,
    make_df,
    make_line,
    make_upload,
)
from tillstream.jobs.archive import SalesArchive
from tillstream.jobs.consolidation import ConsolidatedLines
from tillstream.jobs.sales_tables import SalesTables
from tillstream.jobs.warehouse import WarehouseTables
from tillstream.operators.cleaning import clean_lines
from tillstream.schemas import SchemaError
from tillstream.storage.folders import generate_unique_name
from tillstream.storage.tables import Load
from tillstream.streaming.stateful import start_warehouse_feed

WINDOW = (START, time_at(seconds=20))
SCHEMA = (
    "total_sales double, End_Date_Time timestamp, start_date_time timestamp, key string"
)


@pytest.fixture
def names():
    return f"country_{generate_unique_name()}", f"customer_{generate_unique_name()}"


def make_clean_lines(spark, *lines):
    return clean_lines(make_export_df(spark, lines))


def test_appends_to_existing_table_exactly_once_despite_crashes(spark, tmp_path, names):
    spark.sql(f"CREATE TABLE {names[0]} ({SCHEMA}) USING orc PARTITIONED BY (key)")
    bounds = ", ".join(f"TIMESTAMP '{time}Z'" for time in reversed(WINDOW))
    spark.sql(f"INSERT INTO {names[0]} VALUES (15.3, {bounds}, 'Norland')")

    def run_job():
        WarehouseTables(spark, *names, tmp_path).append_lines(
            make_clean_lines(spark, make_line()), Load("march")
        )

    assert run_with_simulated_crashes(run_job) == 5
    run_job()
    assert_same_rows(spark.table(names[0]), [(15.3, *reversed(WINDOW), "Norland")] * 2)
    assert all(file.endswith(".orc") for file in spark.table(names[0]).inputFiles())
    assert_same_rows(spark.table(names[1]), [(*WINDOW, "412", 15.3)])


def test_schema_mismatch_raises_before_either_table_is_modified(spark, tmp_path, names):
    spark.sql(
        f"CREATE TABLE {names[1]} ({SCHEMA.replace('double', 'float')}) USING parquet"
    )
    with pytest.raises(SchemaError, match="float"):
        WarehouseTables(spark, *names, tmp_path)
    assert not spark.catalog.tableExists(names[0])


def test_stream_appends_each_window_after_it_closes(spark, tmp_path, names):
    source = MicroBatchSource(spark, tmp_path, "invoice_lines")
    source.deliver(
        [make_line()], [make_line(), make_line(invoice_date=time_at(hours=3))]
    )
    tables = WarehouseTables(spark, *names, tmp_path / "journal")
    start_warehouse_feed(
        source.stream(), tables, f"{tmp_path}/checkpoint"
    ).awaitTermination()
    for table_name, key in zip(names, ("Norland", "412")):
        assert_same_rows(spark.table(table_name), [(*WINDOW, key, 30.6)])


@pytest.mark.parametrize("commits", [0, 1])
def test_archiving_recovers_from_crash_with_late_data_before_restart(
    spark, tmp_path, commits
):
    tables = SalesTables(spark, tmp_path / "country", tmp_path / "customer")
    tables.country.retention_seconds = 0
    midnight = datetime(2024, 3, 1)
    next_midnight = datetime(2024, 3, 2)
    times = START, time_at(hours=14, seconds=-1), next_midnight
    tables.add(
        make_clean_lines(spark, *(make_line(invoice_date=time) for time in times)), None
    )
    archive = SalesArchive(spark, tmp_path / "archive", tables)
    with crash_after(commits), pytest.raises(SimulatedCrash):
        archive.take_before(date(2024, 3, 2))
    tables.add(make_clean_lines(spark, make_line(invoice_date=midnight)), None)
    archive.take_before(date(2024, 3, 2))

    expected = [("day", midnight, 45.9, 3), ("window", next_midnight, 15.3, 1)]
    assert_same_rows(
        archive.read().drop("summary", "end_date_time", "key"), expected * 2
    )
    assert tables.country.unused_folders() == []


def test_consolidation_rerun_overwrites_only_its_input_buckets(spark, tmp_path):
    consolidated = ConsolidatedLines(spark, tmp_path, buckets=2)
    line_counts = {"day_wise/1.csv": 2, "region_wise/n.csv": 3, "other/1.csv": 9}
    initial_uploads = [
        make_upload(name, [make_line()] * n, bucket)
        for name, n in line_counts.items()
        for bucket in "abc"
    ]
    consolidated.apply(make_df(spark, "bucket_objects", initial_uploads))
    # The file in bucket c is intentionally corrupt.
    rerun_uploads = [
        make_upload("day_wise/1.csv", [make_line()], "b"),
        make_upload("day_wise/1.csv", b"\xff", "c"),
    ]
    consolidated.apply(make_df(spark, "bucket_objects", rerun_uploads))
    summary_df = consolidated.summary().drop("sales_day", "country")
    assert_same_rows(summary_df, [("a", 3, 45.9, 2), ("b", 1, 15.3, 0)])
