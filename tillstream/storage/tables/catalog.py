"""Idempotent appends to a regular catalog table, regardless of its format or owner."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import StructType

from tillstream.schemas import SchemaError
from tillstream.storage.folders import Folder
from tillstream.storage.scratch import save
from tillstream.storage.tables.append import AppendTable
from tillstream.storage.tables.base import Load


class CatalogTable:
    """A catalog table whose definition is left unchanged. Appends are tracked in a `journal` folder.

    Before a load is inserted, the journal records the expected post-insert count of each distinct
    row. A retry inserts only the missing rows, so it also recovers from a partial insert.
    `time_column` limits the range of the table that is scanned for these counts.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        schema: str,
        time_column: str,
        journal: str,
    ):
        self.spark = spark
        self.name = name
        self._time_column = time_column
        self.schema: StructType = StructType.fromDDL(schema)
        if spark.catalog.tableExists(name):
            actual_types = {
                column.lower(): dtype for column, dtype in spark.table(name).dtypes
            }
            expected_types = {
                field.name: field.dataType.simpleString() for field in self.schema
            }
            if actual_types != expected_types:
                raise SchemaError(
                    f"{name} has the columns {actual_types}, not {expected_types}"
                )
        self._journal = Folder(spark, f"{journal}/{name.lower()}")
        self._targets = AppendTable(
            spark, self._journal / "targets", f"{schema}, copies bigint"
        )

    def _tally(self, df: DataFrame) -> DataFrame:
        """Return each distinct row with its total `copies` and its count in the table as `stored`."""
        self.spark.catalog.refreshTable(self.name)
        timestamp = col(self._time_column)
        time_range = df.agg(
            unix_micros(F.min(timestamp)), unix_micros(F.max(timestamp))
        ).first()
        in_range = (
            timestamp.between(*(timestamp_micros(lit(bound)) for bound in time_range))
            | timestamp.isNull()
        )
        return (
            df.unionByName(
                self.spark.table(self.name).filter(in_range), allowMissingColumns=True
            )
            .groupBy(*self.schema.names)
            .agg(
                F.sum("copies").alias("copies"),
                count_if(isnull("copies")).alias("stored"),
            )
            .filter(isnotnull("copies"))
        )

    def append(self, df: DataFrame, load: Load) -> None:
        """Append rows by column name unless the load is committed. Creates the table if missing."""
        if self._journal.exists(f"done/{load}"):
            return
        if not self.spark.catalog.tableExists(self.name):
            self.spark.catalog.createTable(
                self.name, source="parquet", schema=self.schema
            )
        if self._targets.has(load):
            missing_df = self._tally(self._targets.read(load)).filter("copies > stored")
            df = save(
                missing_df.selectExpr("*", "explode(sequence(stored + 1, copies))")
            ).rows
        else:
            df = save(df).rows
            counts_df = self._tally(df.withColumn("copies", lit(1)))
            target_counts_df = counts_df.selectExpr(
                *self.schema.names, "copies + stored AS copies"
            )
            self._targets.append(target_counts_df, load)
        df.select(*self.spark.table(self.name).columns).write.insertInto(self.name)
        # A streaming micro-batch has its own session, which refreshes only its own file listing.
        self.spark.catalog.refreshTable(self.name)
        self._journal.create_text(f"done/{load}", "")
