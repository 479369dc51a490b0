"""Append-only tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillstream.storage.folders import generate_unique_name
from tillstream.storage.tables.base import PARTITION_COLUMN, Load, Table


class AppendTable(Table):
    """An append-only table with one folder per load, readable by any Parquet reader."""

    def __init__(self, spark: SparkSession, name: str, schema: str):
        super().__init__(spark, name, schema)
        if self._has_view:
            self._point_view(["load=*"] if self.sources() else [])

    def has(self, load: Load) -> bool:
        """Return whether the load has been committed to the table."""
        return self.folder.exists(f"load={load}")

    def sources(self) -> list[str]:
        """Return the distinct sources of the committed loads, sorted."""
        return sorted(
            {name.removeprefix("load=").split(".")[0] for name in self.folder.names()}
        )

    def append(
        self, df: DataFrame, load: Load | None = None, subfolder: str | None = None
    ) -> bool:
        """Append rows unless the load is already committed; return whether they were appended.

        `subfolder` names an extra column of plain folder names. The load is partitioned by it, so
        one partition can be read or streamed without scanning the others.
        """
        load = load or Load(generate_unique_name())
        if subfolder is None:
            df = self._checked(df)
        else:
            df = self._checked(df, subfolder).withColumnRenamed(
                subfolder, PARTITION_COLUMN
            )
        if self.has(load):
            return False
        staging_path = f"_drafts/{generate_unique_name()}"
        self._write(df, self.folder / staging_path)
        self.folder.move(staging_path, f"load={load}")
        self._point_view(["load=*"])
        return True

    def unused_folders(self) -> list[str]:
        """Return the staging folders left behind by interrupted writes."""
        return [
            self.folder / f"_drafts/{name}" for name in self.folder.names("_drafts")
        ]

    def read(self, load: Load | None = None) -> DataFrame:
        """Read the table's current rows, or only those of the given load."""
        return self._scan(["" if load is None else f"load={load}"])

    def read_subfolder(self, name: str) -> DataFrame:
        """Read one partition across all committed loads."""
        candidates = (
            f"{load}/{PARTITION_COLUMN}={name}" for load in self.folder.names()
        )
        return self._scan(
            [candidate for candidate in candidates if self.folder.exists(candidate)]
        )

    def stream_subfolder(self, name: str, options: Mapping[str, object]) -> DataFrame:
        """Stream one partition across all existing and future loads."""
        reader = self.spark.readStream.schema(self.schema).options(**options)
        return reader.parquet(self.folder / f"load=*/{PARTITION_COLUMN}={name}")
