"""Name, location and schema handling shared by append-only and keyed tables."""

import json
import re
from collections.abc import Collection
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, isnotnull
from pyspark.sql.types import StructType

from tillstream.schemas import SchemaError
from tillstream.storage.folders import Folder, read_files_recursive

PARTITION_COLUMN = "part"

_DEFINITION_FILE = "_table.json"
_CATALOG_NAME_PATTERN = re.compile(r"(?:\w+\.)?\w+", re.ASCII)


class Load(NamedTuple):
    """Identifier for a batch of rows, used by tables to detect retries.

    A stream is a single source whose micro-batches have increasing numbers.
    """

    source: str
    number: int = 0

    def __str__(self) -> str:
        if not self.source.replace("-", "").replace("_", "").isalnum():
            raise ValueError(
                f"name a load with letters, digits, - and _ only: {self.source!r}"
            )
        return f"{self.source}.{self.number}"


def get_table_folder(spark: SparkSession, name: str) -> Folder:
    """Return a table's folder, given its catalog name or location."""
    if _CATALOG_NAME_PATTERN.fullmatch(name):
        return Folder(
            spark, f"{spark.conf.get('spark.sql.warehouse.dir')}/{name.lower()}"
        )
    if "/" not in name:
        raise ValueError(
            f"{name!r} is neither a location nor a name like sales.by_country"
        )
    return Folder(spark, name)


def read_table_definition(folder: Folder) -> dict[str, Any] | None:
    """Return a table's stored schema and layout, or None if the folder has no table."""
    return (
        json.loads(folder.read_text(_DEFINITION_FILE))
        if folder.exists(_DEFINITION_FILE)
        else None
    )


class Table:
    """A folder with a declared schema. Opening a table creates it if it is missing."""

    def __init__(self, spark: SparkSession, name: str, schema: str, **layout: object):
        self.spark = spark
        self.name = str(name)
        self.schema: StructType = StructType.fromDDL(schema)
        self.folder = get_table_folder(spark, self.name)
        self._has_view = bool(_CATALOG_NAME_PATTERN.fullmatch(self.name))

        definition = json.dumps({"schema": self.schema.toDDL(), **layout})
        stored_definition = read_table_definition(self.folder)
        if stored_definition is None:
            if self._has_view and spark.catalog.tableExists(self.name):
                raise SchemaError(
                    f"the catalog has something else under the name {self.name}"
                )
            self.folder.create_text(_DEFINITION_FILE, definition)
        elif stored_definition != json.loads(definition):
            raise SchemaError(
                f"{self.folder.location} is defined as {stored_definition}, not {definition}"
            )

    def _point_view(self, folders: Collection[str], query: str | None = None) -> None:
        """Create or replace the table's view, if any. `{files}` in `query` refers to `folders`."""
        if not self._has_view:
            return
        if database := self.name.rpartition(".")[0]:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        path_glob = self.folder / ("{" + ",".join(folders) + "}")
        query = query or f"SELECT {', '.join(self.schema.names)} FROM {{files}}"
        query = (
            query.format(files=f"parquet.`{path_glob}`") if folders else self._no_rows()
        )
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} AS {query}")

    def _no_rows(self) -> str:
        null_columns = (
            f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
            for f in self.schema
        )
        return f"SELECT {', '.join(null_columns)} LIMIT 0"

    def _checked(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Validate the schema and reorder columns. A null in a required column fails the write."""
        actual_types = {
            name: dtype for name, dtype in df.dtypes if name not in extra_columns
        }
        expected_types = {
            field.name: field.dataType.simpleString() for field in self.schema
        }
        if actual_types != expected_types:
            raise SchemaError(
                f"{self.folder.location} has the columns {expected_types}, not {actual_types}"
            )
        for field in self.schema:
            if not field.nullable:
                not_null_check = assert_true(
                    isnotnull(field.name), f"{field.name} is required"
                )
                df = df.filter(not_null_check.isNull())
        ordered_columns = [*self.schema.names, *extra_columns]
        return df if df.columns == ordered_columns else df.select(*ordered_columns)

    def _scan(self, folders: Collection[str]) -> DataFrame:
        if not folders:
            return self.spark.sql(self._no_rows())
        locations = [self.folder / name for name in sorted(folders)]
        return read_files_recursive(self.spark, locations, "parquet", self.schema)

    @staticmethod
    def _write(df: DataFrame, location: str) -> None:
        """Write to a new folder. Rebalancing splits large partitions and coalesces small ones."""
        writer = df.write
        if PARTITION_COLUMN in df.columns:
            writer = df.hint("rebalance", PARTITION_COLUMN).write.partitionBy(
                PARTITION_COLUMN
            )
        writer.mode("append").parquet(location)
