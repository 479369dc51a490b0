"""Task count scales with input size while task size stays bounded. All test data is synthetic."""

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    input_file_name,
    lit,
    repeat,
    spark_partition_id,
    timestamp_seconds,
    unhex,
    when,
)

from tests.compare import assert_same_rows, collect_rows
from tests.samples import make_edge_case_lines, make_export_df
from tillstream.analytics.files import count_typed_values
from tillstream.jobs.line_tables import deduplicate
from tillstream.models import recommendations
from tillstream.operators.baskets import Baskets
from tillstream.operators.cleaning import clean_lines
from tillstream.plans import inputs
from tillstream.schemas import CSV_NAMES
from tillstream.session import tuned
from tillstream.storage.scratch import save

SMALL_ROW_LIMIT = 200


@pytest.fixture
def small_tasks(spark, monkeypatch):
    """Yield a session that targets `SMALL_ROW_LIMIT` rows per task, without AQE coalescing."""
    monkeypatch.setattr(
        "tillstream.session.ROWS_PER_TASK", SMALL_ROW_LIMIT, raising=False
    )
    settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    }
    with tuned(spark, settings):
        yield spark


def max_group_size(df, group_key):
    return df.groupBy(group_key).count().agg(F.max("count")).first()[0]


def make_csv_uploads(spark, num_files, records):
    header = lit(",".join(CSV_NAMES.values()) + "\n")
    return spark.range(num_files).select(
        col("id").alias("upload_id"),
        lit("shop").alias("bucket_name"),
        concat(col("id").cast("string"), lit(".csv")).alias("object_name"),
        concat(header, records).cast("binary").alias("file_bytes"),
    )


def test_count_typed_values_bounds_files_per_task(spark):
    record = concat(
        lit("1,A,"), repeat(lit("x"), 2**16), lit(",+6,today,2.5,7,Norway\n")
    )
    values_df = count_typed_values(make_csv_uploads(spark, 256, repeat(record, 8)))
    with_task_df = values_df.withColumn("task", spark_partition_id())
    quantity_df = with_task_df.filter(
        "column_name = 'Quantity' AND bigint_value = 6 AND record_count = 8"
    )
    files_per_task = [
        count for _, count in quantity_df.groupBy("task").count().collect()
    ]
    assert sum(files_per_task) == 256
    assert max(files_per_task) <= 20


def test_large_file_values_are_distributed_across_tasks(spark):
    records = "".join(f"{i},A,{'x' * 1000},6,today,2.5,7,Norway\n" for i in range(5000))
    values_df = count_typed_values(make_csv_uploads(spark, 1, lit(records)))
    assert values_df.count() == 5000 + 7
    assert max_group_size(values_df, spark_partition_id()) < 1000


@pytest.mark.parametrize("csv_bytes", [1, 2000])
def test_large_and_small_file_strategies_give_same_result(
    spark, awkward, monkeypatch, csv_bytes
):
    uploads = inputs.uploads(spark, awkward)
    expected = collect_rows(count_typed_values(uploads))
    monkeypatch.setattr("tillstream.analytics.files.CSV_BYTES_PER_TASK", csv_bytes)
    monkeypatch.setattr("tillstream.analytics.files.task_count", lambda *_: 5)
    assert_same_rows(count_typed_values(uploads), expected)


def test_unreadable_large_file_does_not_affect_other_files(spark):
    uploads = make_csv_uploads(spark, 2, lit("1,A,Mug,6,today,2.5,7,Norway"))
    invalid_utf8 = unhex(repeat(lit("ff"), (col("upload_id") * 5 * 2**20).cast("int")))
    content = when(col("upload_id") == 1, invalid_utf8).otherwise(col("file_bytes"))
    values_df = count_typed_values(uploads.withColumn("file_bytes", content))
    assert collect_rows(values_df.groupBy("upload_id").count()) == [(0, 8)]


def make_disjoint_pair_purchases(spark, num_lines):
    """Build invoice lines where each customer buys two products that no other customer buys."""
    return spark.range(num_lines).selectExpr(
        "string(id div 2) AS customer_id",
        "string(id div 2) AS invoice_no",
        "string(id) AS stock_code",
        "timestamp_seconds(0) AS invoice_date",
    )


def test_basket_and_pair_counting_has_bounded_task_size(small_tasks):
    baskets = Baskets(make_disjoint_pair_purchases(small_tasks, 8000))
    pairs_df = baskets.item_pairs(1)
    assert (baskets.members.count(), pairs_df.count()) == (8000, 4000)
    assert max_group_size(baskets.members, input_file_name()) < 2 * SMALL_ROW_LIMIT
    assert max_group_size(pairs_df, input_file_name()) < 2 * SMALL_ROW_LIMIT


def test_recommendation_scoring_has_bounded_task_size(small_tasks):
    with patch.object(
        recommendations, "_first", wraps=recommendations._first
    ) as first_spy:
        lines = make_disjoint_pair_purchases(small_tasks, 800)
        result = recommendations.recommend_products(
            lines, holdout_days=0, min_shared_baskets=1
        )
    assert result.picks.count() == 400 * 10
    assert (
        max_group_size(first_spy.call_args.args[0], input_file_name())
        < 2 * SMALL_ROW_LIMIT
    )


def test_recommendations_are_unchanged_when_rules_exceed_broadcast_limit(
    spark, monkeypatch
):
    lines = clean_lines(make_export_df(spark, make_edge_case_lines(300, seed=3)))
    original_conf = spark.conf.getAll
    expected = collect_rows(
        recommendations.recommend_products(lines, min_shared_baskets=1).picks
    )
    monkeypatch.setattr("tillstream.storage.scratch.BROADCAST_LIMIT_BYTES", -1)
    actual_df = recommendations.recommend_products(lines, min_shared_baskets=1).picks
    assert expected and spark.conf.getAll == original_conf
    assert_same_rows(actual_df, expected, 1e-9)


@pytest.mark.parametrize("broadcast_limit", [-1, 2**20])
def test_rule_matches_are_partitioned_by_customer(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(
        "tillstream.storage.scratch.BROADCAST_LIMIT_BYTES", broadcast_limit
    )
    pairs_df = spark.range(4000).selectExpr(
        "string(id div 10)", "string(id % 10)", "1.0D"
    )
    purchases_df = pairs_df.toDF("customer_id", "stock_code", "lines")
    rules = save(pairs_df.toDF("bought", "stock_code", "confidence"))
    with tuned(spark, recommendations._COPARTITIONED_JOIN_SETTINGS):
        with_task_df = recommendations._apply_association_rules(
            purchases_df, rules
        ).withColumn("task", spark_partition_id())
        counts = collect_rows(with_task_df.groupBy("customer_id", "task").count())
    assert [count for *_, count in counts] == [10 * 10] * 400


def test_deduplication_has_bounded_task_size(small_tasks, tmp_path):
    duplicated_df = small_tasks.range(8000).select(
        col("id").alias("line_id"),
        *((col("id") % 4000).cast("string").alias(name) for name in CSV_NAMES),
        timestamp_seconds("id").alias("received_at"),
    )
    deduplicated_df = deduplicate(duplicated_df, f"{tmp_path}/lines").read()
    assert_same_rows(
        deduplicated_df.select("line_id", "copies"), [(i, 2) for i in range(4000)]
    )
    assert max_group_size(deduplicated_df, input_file_name()) < SMALL_ROW_LIMIT
