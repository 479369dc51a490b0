"""Roll up old windows into daily totals to keep the sales tables small."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillstream.functions.money import sum_money
from tillstream.functions.times import DAY, utc_day, window_end, window_start
from tillstream.jobs.sales_tables import SUMMARY_SCHEMA, SalesTables
from tillstream.storage.folders import OwnedFolder
from tillstream.storage.tables import MONEY_SUM, SUM, ByPeriod, KeyedTable, Load

_ARCHIVE_WRITER = "archive"
_PENDING_FOLDER = "_pending"


class SalesArchive:
    """Daily totals per `summary` and key, with the number of rolled-up rows in `window_count`.

    Each move is staged first. One commit then deletes its windows from the sales table and records
    its sequence number there, and a second merges it into the archive. Each run first recovers any
    move interrupted between the two commits, so no data is lost or duplicated even if late lines
    arrived in the meantime.
    """

    def __init__(self, spark: SparkSession, name: str, tables: SalesTables):
        self._sources = {"country": tables.country, "customer": tables.customer}
        self.table = KeyedTable(
            spark,
            name,
            f"summary string, {SUMMARY_SCHEMA}, window_count bigint",
            {"total_sales": MONEY_SUM, "window_count": SUM},
            ByPeriod("start_date_time", "month"),
        )

    def take_before(self, cutoff: date) -> None:
        """Archive both tables' windows before a UTC date. Not safe with concurrent writers."""
        for summary, source in self._sources.items():
            self._finish_move(summary, source)
            if old_partitions := [
                start for start in source.partitions() if start < cutoff.isoformat()
            ]:
                self._move(summary, source, old_partitions, cutoff)

    def _pending(self, summary: str) -> dict[int, str]:
        folder = f"{_PENDING_FOLDER}/{summary}"
        return {
            int(x.split("-")[0]): f"{folder}/{x}"
            for x in self.table.folder.names(folder)
        }

    def _move(
        self, summary: str, source: KeyedTable, partitions: list[str], cutoff: date
    ) -> None:
        is_before_cutoff = utc_day("start_date_time") < lit(cutoff)
        daily_totals = (
            source.read(partitions)
            .filter(is_before_cutoff)
            .groupBy(
                lit(summary).alias("summary"),
                window_start("start_date_time", DAY).alias("start_date_time"),
                window_end("start_date_time", DAY).alias("end_date_time"),
                "key",
            )
            .agg(
                sum_money("total_sales").alias("total_sales"),
                count("*").alias("window_count"),
            )
        )
        load_number = (
            max([source.last_number(_ARCHIVE_WRITER), *self._pending(summary)]) + 1
        )
        staging = OwnedFolder(
            source.spark,
            self.table.folder / f"{_PENDING_FOLDER}/{summary}",
            str(load_number),
        )
        daily_totals.write.mode("append").parquet(staging.location)
        source.delete(is_before_cutoff, partitions, Load(_ARCHIVE_WRITER, load_number))
        self._finish_move(summary, source)
        staging.discard()

    def _finish_move(self, summary: str, source: KeyedTable) -> None:
        load = Load(summary, source.last_number(_ARCHIVE_WRITER))
        if not self.table.has(load):
            location = self.table.folder / self._pending(summary)[load.number]
            self.table.merge(
                source.spark.read.schema(self.table.schema).parquet(location), load
            )

    def read(self) -> DataFrame:
        """Return the union of archived rows (`grain` "day") and live rows (`grain` "window")."""
        rows = self.table.read().withColumn("grain", lit("day"))
        for summary, source in self._sources.items():
            literals = {
                "summary": lit(summary),
                "grain": lit("window"),
                "window_count": lit(1),
            }
            rows = rows.unionByName(source.read().withColumns(literals))
        return rows.select("summary", "grain", *self.table.schema.names[1:])
