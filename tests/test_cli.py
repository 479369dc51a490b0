"""End-to-end tests that chain CLI commands into typical user workflows."""

import json

import pytest

from tests.compare import assert_same_rows
from tests.samples import (
    START,
    MicroBatchSource,
    time_at,
    csv_bytes,
    make_line,
    notice,
    make_upload,
)
from tillstream.cli import get_commands, main
from tillstream.storage.tables import read_table

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def run(tmp_path, capsys):
    """Provide a CLI runner that expands `~` to a temporary directory and returns captured stdout."""
    lines = [make_line(), make_line(invoice_date=time_at(days=1), country="Sudmark")]
    (tmp_path / "export.csv").write_bytes(csv_bytes(lines))

    def run_command(command, *literal_args):
        main([*command.replace("~", str(tmp_path)).split(), *literal_args])
        return capsys.readouterr().out

    return run_command


def read_output_lines(folder):
    return sorted(
        line for file in folder.glob("part-*") for line in file.read_text().splitlines()
    )


def test_split_publish_and_stream(spark, tmp_path, run):
    listing = run("split --input ~/export.csv --target ~/objects/shop")
    (file,) = (tmp_path / "objects/shop").rglob("*.csv")
    object_name = str(file.relative_to(tmp_path / "objects/shop"))
    assert object_name in listing

    message = json.dumps({"bucket": "shop", "name": object_name})
    assert "published" in run(
        "publish --messages ~/topics --topic files --message", message
    )
    run(
        "sales --messages ~/topics --topic files --objects ~/objects --job-name sales "
        "--country-table ~/country --customer-table ~/customer --state-root ~/state"
    )
    country_totals_df = read_table(spark, tmp_path / "country")
    assert_same_rows(country_totals_df, [(START, time_at(seconds=20), "Norland", 15.3)])
    assert "412" in run("show ~/customer")

    assert message in run(
        "listen --messages ~/topics --topic files --subscription ~/listener"
    )
    pull_command = "pull --messages ~/topics --topic files --subscription ~/puller"
    assert message in run(pull_command)
    assert message not in run(pull_command)


def test_jobs_over_landed_files(spark, tmp_path, run):
    run("split --input ~/export.csv --target ~/objects/shop --by region")
    run("split --input ~/export.csv --target ~/objects/shop --days all")
    run("hourly --objects ~/objects --table ~/hourly --load first")
    run(
        "backfill --objects ~/objects --country-table ~/country --customer-table ~/customer"
    )
    run("watch --objects ~/objects --state ~/watch --max-files 5")
    for table in ("hourly", "country", "customer", "watch/totals"):
        assert_same_rows(
            read_table(spark, tmp_path / table).select("total_sales"), [(15.3,)] * 2
        )
    assert run("list --target ~/objects").count(".csv") == 4


def test_maintenance_commands(spark, tmp_path, run):
    assert "412.0" in run("typed --input ~/export.csv")
    catalog_table_args = "--country-table cli_country --customer-table cli_customer"
    run(
        f"append --input ~/export.csv {catalog_table_args} --journal ~/journal --load first"
    )
    assert spark.table("cli_country").count() == 2

    table_args = "--country-table ~/country --customer-table ~/customer"
    run(f"totals --input ~/export.csv {table_args}")
    run(f"archive {table_args} --archive-table ~/archive --before 2024-03-02")
    assert [
        read_table(spark, tmp_path / name).count() for name in ("country", "archive")
    ] == [1, 2]
    assert run("unused ~/country").endswith("/part=2024-03-01\n")

    run("split --input ~/export.csv --target ~/objects/shop --by region")
    assert "Sudmark" in run(
        "consolidate --objects ~/objects --table ~/lines --bucket shop"
    )


def test_export_to_sales(spark, tmp_path, run):
    run(
        "export-to-sales --input ~/export.csv --objects ~/objects --bucket shop --job-name chain "
        "--country-table ~/country --customer-table ~/customer --state-root ~/state"
    )
    assert read_table(spark, tmp_path / "customer").count() == 2


def test_jobs_over_parquet_inputs(spark, tmp_path, run):
    MicroBatchSource(spark, tmp_path, "invoice_lines").deliver([make_line()])
    MicroBatchSource(spark, tmp_path, "bucket_objects").deliver(
        [make_upload("a.txt", b"hello")]
    )
    assert "LAMP" in run("stream top-products --input ~/invoice_lines --state ~/top")
    assert "TIN LAMP" in run("load products --input ~/invoice_lines --table ~/products")
    run("land --upload-log ~/bucket_objects --target ~/landed")
    assert (tmp_path / "landed/shop/a.txt").read_bytes() == b"hello"


def test_missed_files_are_announced_once_and_then_loaded(run):
    run("split --input ~/export.csv --target ~/objects/shop --days all")
    run("split --input ~/export.csv --target ~/objects/shop --by region")
    topic_args = "--messages ~/topics --topic files"
    assert run(f"announce --objects ~/objects {topic_args}").count(".csv") == 2
    assert run(f"announce --objects ~/objects {topic_args}").count(".csv") == 0
    assert run(f"paths {topic_args} --state ~/paths").count(".csv") == 2
    load_output = run(
        f"load-lines {topic_args} --objects ~/objects --table ~/lines --state ~/loader"
    )
    assert load_output.count("15.3") == 2


def test_batch_and_stream_add_to_the_same_catalog_tables(spark, tmp_path, run):
    table_args = "--country-table sales.by_country --customer-table sales.by_customer"
    for _ in range(2):
        run(f"totals --input ~/export.csv {table_args} --load history")
    MicroBatchSource(spark, tmp_path, "invoice_lines").deliver([make_line()])
    run(f"fanout --input ~/invoice_lines {table_args} --state ~/fanout")
    totals_df = spark.sql("SELECT key, total_sales FROM sales.by_country")
    assert_same_rows(totals_df, [("Norland", 30.6), ("Sudmark", 15.3)])


def test_quarantine_repair_dedup_and_extract(spark, tmp_path, run):
    MicroBatchSource(spark, tmp_path, "invoice_lines").deliver(
        [make_line(), make_line(), make_line(quantity="2.0")]
    )
    assert "bad_quantity" in run(
        "quarantine --input ~/invoice_lines --table ~/quarantine"
    )
    assert "5.1" in run("repair ~/quarantine")
    run("dedup --input ~/invoice_lines --table ~/distinct")
    assert read_table(spark, tmp_path / "distinct").count() == 2
    run(
        "extract --input ~/export.csv --country Sudmark --day 2024-03-01 --target ~/subsets"
    )
    assert len(read_output_lines(tmp_path / "subsets/region")) == 2


def test_jobs_over_upload_log(spark, tmp_path, run):
    updated_upload = make_upload(
        "day_wise/a.csv", [make_line(quantity="2")], created_at=time_at(hours=1)
    )
    MicroBatchSource(spark, tmp_path, "bucket_objects").deliver(
        [make_upload("day_wise/a.csv", [make_line()]), updated_upload]
    )
    MicroBatchSource(spark, tmp_path, "notifications").deliver(
        [notice("day_wise/a.csv")]
    )
    assert "-10.2" in run(
        "rewrites --upload-log ~/bucket_objects --table ~/contributions"
    )
    lag_command = "notice-lag --upload-log ~/bucket_objects --messages ~/notifications --state ~/lag"
    assert run(lag_command).count("a.csv") == 1


def test_running_stats(spark, tmp_path, run):
    MicroBatchSource(spark, tmp_path, "keyed_pairs").deliver(
        [{"k": "a", "v": 1}, {"k": "a", "v": 4}]
    )
    assert "2.5" in run("running-stats --input ~/keyed_pairs --state ~/stats")


def test_every_command_prints_help(capsys):
    for name, *_ in get_commands():
        with pytest.raises(SystemExit, match="0"):
            main([name, "--help"])
        assert f"tillstream {name}" in capsys.readouterr().out


def test_keyed_stats_of_literal_pairs(tmp_path, run):
    run("keyed-stats --pairs a=1 b=2 a=3 b=4 a=5 b=6 --report ~/report")
    assert read_output_lines(tmp_path / "report") == [
        "Key: a, Sum: 9, Count: 3, Average: 3.00",
        "Key: b, Sum: 12, Count: 3, Average: 4.00",
    ]


def test_word_count(tmp_path, run):
    (tmp_path / "text").write_text("it's a lamp,\na lamp")
    run("word-count --input ~/text --report ~/counts")
    assert read_output_lines(tmp_path / "counts") == ["a: 2", "it's: 1", "lamp: 2"]


def test_writes_named_query_result_to_parquet(spark, tmp_path, awkward, run):
    run("query lateness_profile --output ~/result --data", awkward)
    assert spark.read.parquet(f"{tmp_path}/result").count() == 6
