"""Append sales totals to externally owned country and customer tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstream.jobs.sales_tables import (
    SUMMARY_SCHEMA,
    SUMMARY_KEYS,
    preaggregate_sales,
)
from tillstream.operators.windows import WINDOW_SECONDS, window_sales
from tillstream.storage.scratch import cached
from tillstream.storage.tables import CatalogTable, Load


class WarehouseTables:
    """Two standard, append-only catalog tables that any reader can query.

    Both are validated before either is written. Retry a failed load before submitting the next.
    """

    def __init__(
        self, spark: SparkSession, country_table: str, customer_table: str, journal: str
    ):
        if country_table.lower() == customer_table.lower():
            raise ValueError("the country table and the customer table must differ")
        self._tables = {
            summary: CatalogTable(
                spark, name, SUMMARY_SCHEMA, "start_date_time", journal
            )
            for summary, name in zip(SUMMARY_KEYS, (country_table, customer_table))
        }

    def append_totals(self, totals: DataFrame, load: Load) -> None:
        """Append totals per window and key, routing each row to a table by its `summary`."""
        for summary, table in self._tables.items():
            table.append(totals.filter(col("summary") == summary).drop("summary"), load)

    def append_lines(
        self, lines: DataFrame, load: Load, width_seconds: int = WINDOW_SECONDS
    ) -> None:
        """Aggregate cleaned lines and append the totals. Existing windows get an additional row."""
        with cached(preaggregate_sales(lines, width_seconds)) as preaggregated:
            for summary, table in self._tables.items():
                table.append(
                    window_sales(preaggregated, SUMMARY_KEYS[summary], width_seconds),
                    load,
                )
