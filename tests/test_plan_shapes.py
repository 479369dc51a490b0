"""Test the physical plan properties that keep queries fast at scale."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.samples import MicroBatchSource, make_line, make_upload, make_upload_store
from tillstream.operators.tiles import tiled_join
from tillstream.plans.catalog import discover_queries
from tillstream.session import tuned
from tillstream.sources import stores
from tillstream.streaming import totals

# Expected shuffle count for each query that runs as a single plan.
EXPECTED_SHUFFLES = {
    "clean_invoice_lines": 0,
    "parse_invoice_dates": 0,
    "country_window_sales": 1,
    "customer_window_sales": 1,
    "lateness_profile": 1,
    "net_sales_after_returns": 1,
    "guest_sales": 1,
    "price_elasticity": 1,
    "parse_notifications": 1,
    "list_bucket_objects": 1,
    "header_drift": 1,
    "file_ingest_audit": 1,
    "infer_column_types": 1,
    "daily_country_trend": 2,
    "invoice_totals": 2,
    "column_profile": 2,
}
# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def explained(spark, awkward, capsys):
    """Return a function that captures the explain output of a named query."""

    def explain(name, mode="simple"):
        with tuned(spark, {"spark.sql.adaptive.enabled": "false"}):
            discover_queries()[name](spark, awkward).explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_report_uses_single_scan_and_jit_compilable_codegen(explained, name):
    plan = explained(name)
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange") == EXPECTED_SHUFFLES[name]
    assert not re.search("Python|Arrow|Join", plan)
    method_sizes = re.findall(r"maxMethodCodeSize:(-?\d+)", explained(name, "codegen"))
    assert method_sizes and all(
        0 < int(size) <= MAX_COMPILED_METHOD_BYTES for size in method_sizes
    )


def test_window_totals_prune_columns_push_down_filters_and_parse_once(explained):
    plan = explained("country_window_sales", "formatted")
    (schema,) = re.findall("ReadSchema: .*", plan)
    assert not re.search("line_id|invoice_no|stock_code|received_at", schema)
    assert "IsNotNull(customer_id)" in plan and "partial_sum" in plan
    assert plan.count("as timestamp_ntz") == 1


def test_reconcile_notifications_prunes_file_bytes_column(explained):
    assert "file_bytes" not in explained("reconcile_notifications", "formatted")


@pytest.mark.parametrize(
    "of", ["distinct_customers", "rolling_active_customers", "sales_quantiles"]
)
def test_sketches_use_two_level_merge_without_coalescing_scan(explained, of):
    plan = explained(f"approx_{of}")
    assert "Coalesce" not in plan and plan.count("FileScan") == 1
    assert re.search(r"Exchange hashpartitioning\(.*merger", plan)


def test_join_key_skewed_on_both_sides_is_spread_across_tasks(spark):
    skewed_df = spark.range(450).selectExpr("if(id < 400, 0, id) AS key", "id")
    joined_df = tiled_join(
        skewed_df.toDF("key", "a"), skewed_df.toDF("key", "b"), ["key"], block_size=50
    )
    partition_sizes = [
        count for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == joined_df.distinct().count() == 400 * 400 + 50
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_landed_files_are_read_and_reported_in_one_pass(spark, explained):
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    initial_job_ids = set(get_job_ids())
    assert explained("read_landed_files").count("FileScan") == 1
    assert set(get_job_ids()) <= initial_job_ids


def test_upload_log_is_filtered_before_shuffle(spark, tmp_path, capsys):
    store = make_upload_store(spark, tmp_path, [make_upload("a.csv", [make_line()])])
    with patch.object(stores, "save", wraps=stores.save) as save_spy:
        store.fetch(spark.sql("SELECT 'gs://shop/a.csv' AS path"))
    save_spy.call_args.args[0].explain()
    pre_shuffle_plan = capsys.readouterr().out.rpartition("Exchange hashpartitioning")[
        2
    ]
    assert re.search(
        "(?s)BroadcastHashJoin.*LeftSemi.*FileScan parquet .upload_id", pre_shuffle_plan
    )


def test_totals_are_read_only_for_products_in_batch(spark, tmp_path):
    source = MicroBatchSource(spark, tmp_path, "invoice_lines")
    source.deliver(
        [make_line(stock_code=code) for code in range(50)], [make_line(stock_code=7)]
    )
    job = totals.DailyTopProducts(spark, f"{tmp_path}/job")
    original_read, row_counts = job.totals.read, []

    def read_and_record_count(*args, **kwargs):
        row_counts.append(original_read(*args, **kwargs).count())
        return original_read(*args, **kwargs)

    with patch.object(job.totals, "read", read_and_record_count):
        job.start(source.stream()).awaitTermination()
    assert row_counts[-2:] == [50, 1]
