"""Tests for scoped Spark configuration and concurrent actions, including error propagation."""

import threading

import pytest

from tillstream.session import run_concurrently, tuned

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
OPEN_COST_KEY = "spark.sql.files.openCostInBytes"


def test_tuned_preserves_explicit_session_config_and_resets_on_exit(spark):
    with tuned(spark, {SHUFFLE_PARTITIONS_KEY: "3", OPEN_COST_KEY: "1"}):
        assert (
            spark.conf.get(SHUFFLE_PARTITIONS_KEY),
            spark.conf.get(OPEN_COST_KEY),
        ) == ("8", "1")
    assert (
        spark.conf.get(SHUFFLE_PARTITIONS_KEY),
        spark.conf.get(OPEN_COST_KEY, None),
    ) == ("8", None)


def test_actions_run_concurrently_and_inherit_local_properties(spark):
    barrier = threading.Barrier(2, timeout=30)

    def get_owner():
        barrier.wait()
        return spark.sparkContext.getLocalProperty("owner")

    spark.sparkContext.setLocalProperty("owner", "test")
    assert run_concurrently(spark, get_owner, get_owner) == ["test", "test"]


def test_error_propagates_only_after_other_actions_complete(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
