"""Tests for idempotent, atomic table loads and scratch space cleanup."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, repeat, timestamp_seconds

from tests.compare import assert_same_rows
from tests.crashes import SimulatedCrash, crash_after
from tillstream.schemas import SchemaError
from tillstream.storage import scratch, tables
from tillstream.storage.folders import Folder
from tillstream.storage.tables import (
    AppendTable,
    ByHash,
    ByPeriod,
    KeyedTable,
    Load,
    read_table,
)

SCHEMA = "time timestamp, key string, amount bigint"


def rows(spark, *values):
    """Build a DataFrame matching SCHEMA from (days since epoch, key, amount) tuples."""
    df = spark.createDataFrame(values, "day int, key string, amount bigint")
    return df.select(
        timestamp_seconds(col("day") * 86_400).alias("time"), "key", "amount"
    )


def make_keyed_table(spark, location, partitioning=ByPeriod("time")):
    return KeyedTable(spark, location, SCHEMA, {"amount": tables.SUM}, partitioning)


def merge(table, load, *values):
    return table.merge(rows(table.spark, *values), load)


def test_append_is_idempotent_per_load(spark, tmp_path):
    first_row, second_row = (1, "a", 1), (1, "a", 2)
    table = AppendTable(spark, tmp_path, SCHEMA)
    assert table.read().count() == 0
    assert table.append(rows(spark, first_row), Load("one"))
    assert not AppendTable(spark, tmp_path, SCHEMA).append(
        rows(spark, first_row), Load("one")
    )
    assert table.append(rows(spark, second_row).select("key", "amount", "time"))
    assert_same_rows(read_table(spark, tmp_path), rows(spark, first_row, second_row))
    assert_same_rows(
        spark.read.parquet(str(tmp_path)).drop("load"),
        rows(spark, first_row, second_row),
    )


def test_interrupted_append_leaves_no_rows(spark, tmp_path):
    table = AppendTable(spark, tmp_path, SCHEMA)
    with crash_after(0), pytest.raises(SimulatedCrash):
        table.append(rows(spark, (1, "a", 1)), Load("one"))
    assert not table.has(Load("one"))
    assert table.read().count() == 0


def test_rejects_schema_mismatch(spark, tmp_path):
    table = AppendTable(spark, tmp_path, SCHEMA)
    valid_df = rows(spark, (1, "a", 1))
    for invalid_df in (
        valid_df.drop("key"),
        valid_df.withColumn("x", lit(1)),
        valid_df.withColumn("key", lit(1)),
    ):
        with pytest.raises(SchemaError):
            table.append(invalid_df)
    with pytest.raises(SchemaError, match="is defined as"):
        make_keyed_table(spark, tmp_path)


def test_non_nullable_column_rejects_null(spark, tmp_path):
    table = AppendTable(spark, tmp_path, SCHEMA.replace("string", "string NOT NULL"))
    with pytest.raises(Exception, match="key is required"):
        table.append(rows(spark, (1, "a", 1), (1, None, 1)))
    assert read_table(spark, tmp_path).count() == 0


def test_rejects_path_traversal_in_load_name(spark, tmp_path):
    with pytest.raises(ValueError, match="name a load"):
        AppendTable(spark, tmp_path, SCHEMA).append(rows(spark), Load("x/../../y"))


def test_table_name_resolves_to_warehouse_directory(spark):
    table = AppendTable(spark, "shop.amounts", SCHEMA)
    assert (
        table.folder.location
        == f"{spark.conf.get('spark.sql.warehouse.dir')}/shop.amounts"
    )
    with pytest.raises(FileNotFoundError):
        read_table(spark, "shop.nothing")
    with pytest.raises(ValueError, match="neither a location nor a name"):
        AppendTable(spark, "shop; amounts", SCHEMA)


def test_catalog_query_returns_appended_rows(spark):
    table = AppendTable(spark, "shop.log", SCHEMA)
    assert spark.table("shop.log").dtypes == table.read().dtypes
    for values in ([], [(1, "a", 1)], [(2, "b", 2)]):
        table.append(rows(spark, *values))
        assert_same_rows(spark.sql("SELECT * FROM shop.log"), table.read())


@pytest.mark.parametrize(
    ("name", "partitioning"), [("daily", ByPeriod("time")), ("whole", None)]
)
def test_catalog_query_returns_latest_version(spark, name, partitioning):
    table = make_keyed_table(spark, name, partitioning)
    assert spark.table(name).count() == 0
    merge(table, None, (1, "a", 1), (2, "a", 1))
    merge(table, None, (2, "a", 1))
    assert_same_rows(spark.table(name), rows(spark, (1, "a", 1), (2, "a", 2)))
    table.add(rows(spark, (1, "a", 4)))
    assert_same_rows(spark.table(name), rows(spark, (1, "a", 5), (2, "a", 2)))


def test_rejects_catalog_name_conflict(spark):
    spark.sql("CREATE VIEW taken AS SELECT 1 AS one")
    with pytest.raises(SchemaError, match="something else"):
        make_keyed_table(spark, "taken")
    assert spark.table("taken").columns == ["one"]


@pytest.mark.parametrize("partitioning", [ByPeriod("time"), ByHash(["key"], 3), None])
def test_merge_upserts_once_per_load(spark, tmp_path, partitioning):
    initial_rows = (1, "a", 1), (1, None, 2), (2, "a", 4)
    assert merge(
        make_keyed_table(spark, tmp_path, partitioning), Load("s", 0), *initial_rows
    )
    table = make_keyed_table(spark, tmp_path, partitioning)
    assert merge(table, Load("s", 1), (1, None, 10), (3, "b", 20))
    assert not merge(table, Load("s", 0), (1, "a", 1))
    assert merge(table, Load("nothing"))
    expected_df = rows(spark, (1, "a", 1), (1, None, 12), (2, "a", 4), (3, "b", 20))
    assert_same_rows(read_table(spark, tmp_path), expected_df)


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    table = make_keyed_table(spark, tmp_path)
    merge(table, None, (1, "a", 1), (2, "a", 1))
    snapshot_df = table.read()
    merge(table, None, (2, "a", 1))
    (unchanged_file,) = set(snapshot_df.inputFiles()) & set(table.read().inputFiles())
    assert "1970-01-02" in unchanged_file
    assert_same_rows(snapshot_df, rows(spark, (1, "a", 1), (2, "a", 1)))


@pytest.mark.parametrize("partitioning", [ByPeriod("time"), None])
def test_additions_are_visible_immediately_and_compacted_together(
    spark, tmp_path, monkeypatch, partitioning
):
    monkeypatch.setattr(tables.keyed, "MAX_WAITING_ADDITIONS", 2)
    table = make_keyed_table(spark, tmp_path, partitioning)
    table.add(rows(spark, (1, None, 1), (2, "a", 1)), Load("s", 0))
    initial_files = set(table.read().inputFiles())
    assert table.add(rows(spark, (1, None, 2)), Load("s", 1))
    assert table.add(rows(spark, (3, "a", 4)), Load("s", 2))
    assert not table.add(rows(spark, (3, "a", 4)), Load("s", 2))
    assert initial_files < set(table.read().inputFiles())
    accumulated_rows = [(1, None, 3), (2, "a", 1), (3, "a", 4)]
    assert_same_rows(read_table(spark, tmp_path), rows(spark, *accumulated_rows))

    table.add(rows(spark, (4, "a", 8)), Load("s", 3))
    compacted_df = spark.read.parquet(*table.read().inputFiles())
    assert_same_rows(compacted_df, rows(spark, *accumulated_rows, (4, "a", 8)))


def test_partition_reads_and_overwrites_include_pending_additions(spark, tmp_path):
    table = make_keyed_table(spark, tmp_path)
    for _ in range(2):
        table.add(rows(spark, (1, "a", 1), (2, "a", 1)))
    assert_same_rows(table.read(["1970-01-02"]), rows(spark, (1, "a", 2)))
    table.replace(rows(spark, (1, "b", 7)), scope=col("time"))
    assert_same_rows(table.read(), rows(spark, (1, "b", 7), (2, "a", 2)))


def test_merge_with_incomplete_partition_list_fails_without_changes(spark, tmp_path):
    table = make_keyed_table(spark, tmp_path)
    two_days_df = rows(spark, (1, "a", 1), (2, "a", 1))
    table.merge(two_days_df)
    with pytest.raises(ValueError, match="1970-01-03"):
        table.merge(two_days_df, partitions=["1970-01-02"])
    assert_same_rows(table.read(), two_days_df)


def test_interrupted_merge_preserves_last_committed_version(spark, tmp_path):
    table = make_keyed_table(spark, tmp_path)
    merge(table, Load("one"), (1, "a", 1))
    with crash_after(0), pytest.raises(SimulatedCrash):
        merge(table, Load("two"), (1, "a", 5), (2, "a", 5))
    assert_same_rows(read_table(spark, tmp_path), rows(spark, (1, "a", 1)))
    merge(make_keyed_table(spark, tmp_path), Load("two"), (1, "a", 5), (2, "a", 5))
    assert_same_rows(table.read(), rows(spark, (1, "a", 6), (2, "a", 5)))


def test_writer_expires_only_its_own_superseded_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables.keyed, "RETENTION_SECONDS", 0)
    merge(make_keyed_table(spark, tmp_path), None, (1, "a", 1))
    table = make_keyed_table(spark, tmp_path)
    merge(table, None, (1, "a", 1), (2, "a", 1))
    merge(table, None, (1, "a", 1))
    partition_dirs = tmp_path.glob("_data/*/part=*")
    remaining_partitions = {
        (int(path.parent.name[:12]), path.name[-2:]) for path in partition_dirs
    }
    assert remaining_partitions == {(1, "02"), (2, "03"), (3, "02")}
    (first_run_dir,) = tmp_path.glob("_data/000000000001-*/part=*")
    assert table.unused_folders() == [f"file:{first_run_dir}"]
    assert_same_rows(table.read(), rows(spark, (1, "a", 3), (2, "a", 1)))


def test_saved_rows_are_broadcast_only_within_size_limit(spark, monkeypatch):
    monkeypatch.setattr(scratch, "BROADCAST_LIMIT_BYTES", 100_000)
    small_result = scratch.save(spark.range(100), top=F.max("id"))
    large_result = scratch.save(
        spark.range(100).withColumn("text", repeat(lit("x"), 2000))
    )
    assert (small_result.count, small_result.figures, small_result.is_small) == (
        100,
        {"top": 99},
        True,
    )
    assert not large_result.is_small


def test_scratch_folders_are_created_in_shared_folder_and_deleted_on_scope_exit(spark):
    outer_dir = scratch.create_scratch_folder(spark, "outer")
    with scratch.scratch_scope():
        inner_dir = scratch.create_scratch_folder(spark, "inner")
    assert Folder(spark, outer_dir).exists() and not Folder(spark, inner_dir).exists()
    assert Folder(spark, scratch.get_shared_folder(spark)).exists(Path(outer_dir).name)
