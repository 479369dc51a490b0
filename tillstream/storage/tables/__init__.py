"""Parquet tables with atomic writes that are safe to retry.

Spark's own Parquet writer duplicates rows on a retried append and exposes partial overwrites. Here
each change is written to a new folder and then committed with a single rename. A table supports
one writer at a time.

A table is identified by its location or by a catalog name such as `sales.by_country`. The latter is
stored in the session's warehouse folder, and a view of that name exposes its current rows to SQL.
"""

from pyspark.sql import DataFrame, SparkSession

from tillstream.storage.tables.append import AppendTable
from tillstream.storage.tables.base import Load, read_table_definition, get_table_folder
from tillstream.storage.tables.catalog import CatalogTable
from tillstream.storage.tables.keyed import (
    GREATEST,
    LEAST,
    MONEY_SUM,
    SUM,
    ByHash,
    ByPeriod,
    KeyedTable,
)

__all__ = [
    "GREATEST",
    "LEAST",
    "MONEY_SUM",
    "SUM",
    "AppendTable",
    "ByHash",
    "ByPeriod",
    "CatalogTable",
    "KeyedTable",
    "Load",
    "open_table",
    "read_table",
]


def open_table(spark: SparkSession, name: str) -> AppendTable | KeyedTable:
    """Open an existing table with the type and partitioning from its stored definition."""
    folder = get_table_folder(spark, str(name))
    definition = read_table_definition(folder)
    if definition is None:
        raise FileNotFoundError(f"there is no table at {folder.location}")
    if "combine" not in definition:
        return AppendTable(spark, folder.location, **definition)
    if partition_spec := definition["partitioning"]:
        definition["partitioning"] = (
            ByPeriod if "period" in partition_spec else ByHash
        )(**partition_spec)
    return KeyedTable(spark, folder.location, **definition)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read the current rows of an existing append-only or keyed table."""
    return open_table(spark, name).read()
