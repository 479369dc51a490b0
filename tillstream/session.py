"""Helpers for creating and tuning Spark sessions and running actions concurrently."""

import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording a Python call site for each expression makes planning a micro-batch much slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With only 100 codegen cache entries, a stream would recompile the same code for every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Applied only when neither the cluster nor the caller sets a value. They don't affect results.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# A task can sort or aggregate this many invoice lines in a few hundred MB of memory.
ROWS_PER_TASK = 1_000_000
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    """Apply the settings that are not already set on the session and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


def build_session(
    app_name: str = "tillstream", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and resources come from `spark-submit`."""
    config = STARTUP_SETTINGS | dict(settings or {})
    spark = SparkSession.builder.appName(app_name).config(map=config).getOrCreate()
    apply_default_settings(spark, SQL_DEFAULTS)
    return spark


@contextmanager
def tuned(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply settings without overriding values already set on the session."""
    applied_keys = apply_default_settings(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, with a minimum of one per core."""
    default_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    initial_partitions = int(
        spark.conf.get(_INITIAL_PARTITIONS, None) or default_partitions
    )
    return max(initial_partitions, spark.sparkContext.defaultParallelism)


def task_count(spark: SparkSession, total: int, per_task: int) -> int:
    """Return `total / per_task` rounded up, or the shuffle partition count if that is larger."""
    return max(get_shuffle_partitions(spark), math.ceil(total / per_task))


def scale_partitions_for_rows(
    spark: SparkSession, row_count: int
) -> AbstractContextManager[None]:
    """Return a context manager that sizes scan and shuffle partitions for `row_count` rows.

    Adaptive query execution coalesces aggregation partitions but never splits them. Like a scan,
    it also sizes partitions by compressed bytes, a small fraction of the rows' in-memory size.
    """
    num_partitions = str(task_count(spark, row_count, ROWS_PER_TASK))
    settings = {
        "spark.sql.files.minPartitionNum": num_partitions,
        _INITIAL_PARTITIONS: num_partitions,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    }
    return tuned(spark, settings)


def get_listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings to list paths with one task per core. Spark defaults to one task per path."""
    cores = spark.sparkContext.defaultParallelism
    return {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores)}


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently to make use of idle cores.

    Returns their results in order. If one fails, its exception is raised after all have finished.
    """
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_job_group(action))
            for action in actions
        ]
    return [future.result() for future in futures]
