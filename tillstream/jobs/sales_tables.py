"""The two summary tables: sales per window and country, and per window and customer."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillstream.functions.money import sum_money
from tillstream.functions.times import DAY, utc_day, window_start
from tillstream.operators.windows import WINDOW_SECONDS, window_sales
from tillstream.session import run_concurrently
from tillstream.storage.scratch import cached
from tillstream.storage.tables import MONEY_SUM, ByPeriod, KeyedTable, Load

WINDOW_KEY = ("start_date_time", "end_date_time", "key")
SUMMARY_KEYS = {"country": "country", "customer": "customer_id"}
SUMMARY_SCHEMA = (
    "start_date_time timestamp, end_date_time timestamp, key string, total_sales double"
)


def open_summary_table(spark: SparkSession, name: str, period: str) -> KeyedTable:
    """Open or create a table of totals per window and key, partitioned by `period`."""
    partitioning = ByPeriod("start_date_time", period)
    return KeyedTable(
        spark, name, SUMMARY_SCHEMA, {"total_sales": MONEY_SUM}, partitioning
    )


def preaggregate_sales(
    lines: DataFrame, width_seconds: int, *extra_keys: str
) -> DataFrame:
    """Pre-aggregate to the coarsest grain that serves both tables, so the input is read once."""
    start = window_start("invoice_date", width_seconds).alias("invoice_date")
    groups = lines.groupBy(start, *SUMMARY_KEYS.values(), *extra_keys)
    return groups.agg(sum_money("sales").alias("sales"))


class SalesTables:
    """Keeps the country and customer tables in sync, creating them if they don't exist."""

    LINE_COLUMNS = ("invoice_date", "country", "customer_id", "sales")

    def __init__(
        self,
        spark: SparkSession,
        country_table: str,
        customer_table: str,
        width_seconds: int = WINDOW_SECONDS,
        period: str = "day",
    ):
        self.width_seconds = width_seconds
        self.country = open_summary_table(spark, country_table, period)
        self.customer = open_summary_table(spark, customer_table, period)
        if self.country.folder.location == self.customer.folder.location:
            raise ValueError("the country table and the customer table must differ")
        self._by_key = {"country": self.country, "customer_id": self.customer}

    def add(self, lines: DataFrame, load: Load | None) -> None:
        """Add cleaned lines to the existing totals.

        Each table records the load independently, so a retry after a partial failure writes only
        to the table that has not committed it.
        """
        with cached(preaggregate_sales(lines, self.width_seconds)) as preaggregated:
            self.add_condensed(preaggregated, load)

    def add_condensed(self, lines: DataFrame, load: Load | None) -> None:
        """Like `add`, but without pre-aggregation, for lines that are cheap to read twice."""
        self._write(lines, lambda table, totals: table.add(totals, load))

    def replace_days(self, lines: DataFrame) -> None:
        """Overwrite the days covered by `lines` with their totals. Reads `lines` twice."""
        if DAY % self.width_seconds:
            raise ValueError(
                f"windows of {self.width_seconds} seconds reach across days"
            )
        self._write(
            lines,
            lambda table, totals: table.replace(
                totals, scope=utc_day("start_date_time")
            ),
        )

    def _write(
        self, lines: DataFrame, write_fn: Callable[[KeyedTable, DataFrame], object]
    ) -> None:
        writes = (
            partial(write_fn, table, window_sales(lines, key, self.width_seconds))
            for key, table in self._by_key.items()
        )
        run_concurrently(lines.sparkSession, *writes)

    def read(self) -> DataFrame:
        """Return the union of both tables, with `summary` identifying the source table."""
        country = self.country.read().select(lit("country").alias("summary"), "*")
        customer = self.customer.read().select(lit("customer").alias("summary"), "*")
        return country.unionByName(customer)
