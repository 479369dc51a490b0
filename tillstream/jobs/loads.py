"""Incrementally loaded tables, with one load per calendar month of arrival.

`apply` takes cleaned lines for one or more months, aggregates them in a single pass, and applies
the loads in chronological order. Loads already applied to a table are skipped. A load resubmitted
with different lines is rejected, so submit a month only once it is complete.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    expr,
    lit,
    struct,
    substring,
)

from tillstream.functions.money import sum_money
from tillstream.functions.times import utc_month, window_end, window_start
from tillstream.jobs.sales_tables import SUMMARY_SCHEMA
from tillstream.operators.cleaning import filter_finite_sales, is_known
from tillstream.operators.windows import WINDOW_SECONDS
from tillstream.schemas import INVOICE_COLUMNS
from tillstream.storage.folders import Folder
from tillstream.storage.scratch import save
from tillstream.storage.tables import (
    GREATEST,
    LEAST,
    MONEY_SUM,
    SUM,
    AppendTable,
    ByPeriod,
    KeyedTable,
    Load,
)


def load_month() -> Column:
    """Return a line's load name: its arrival month as `YYYY-MM`."""
    return _format_month(utc_month("received_at"))


def _format_month(month_start: Column) -> Column:
    return substring(month_start.cast("string"), 1, 7)


class _MonthlyLoad(NamedTuple):
    """A load's name, its rows, and the table partitions they affect."""

    name: str
    rows: DataFrame
    partitions: list[str]


class ChangedLoadError(ValueError):
    """Raised when a load is resubmitted under the same name with different lines."""


def _verify_load_checksums(aggregated: DataFrame, folder: Folder) -> None:
    """Record each new load's line count and checksum, and validate retries against them."""
    fingerprint = expr(
        "format_string('%d lines with checksum %d', sum(_lines), sum(_checksum))"
    )
    fingerprints = {
        f"_receipts/{month}": value
        for month, value in aggregated.groupBy("arrival").agg(fingerprint).collect()
    }
    for path in sorted(filter(folder.exists, fingerprints)):
        if (expected := folder.read_text(path)) != (actual := fingerprints.pop(path)):
            raise ChangedLoadError(
                f"the load {path.split('/')[1]} had {expected}, and now has {actual}"
            )
    for path in sorted(fingerprints):
        folder.create_text(path, fingerprints[path])


def _stage_monthly_loads(
    lines: DataFrame,
    keys: Sequence[Column | str],
    measures: Mapping[str, Column],
    table: AppendTable | KeyedTable | None = None,
    partitioning: ByPeriod | None = None,
) -> Iterator[_MonthlyLoad]:
    """Stage per-key aggregates partitioned by load, and yield loads not yet applied to `table`."""
    audit_measures = (
        {"_lines": count("*"), "_checksum": F.sum(F.hash(*INVOICE_COLUMNS))}
        if table
        else {}
    )
    aggregated = (
        lines.groupBy(utc_month("received_at").alias("arrival"), *keys)
        .agg(
            *(
                measure.alias(name)
                for name, measure in {**measures, **audit_measures}.items()
            )
        )
        .withColumn("arrival", _format_month(col("arrival")))
    )
    partition = lit("") if partitioning is None else partitioning.value()
    staged = save(
        aggregated, ["arrival"], touched=collect_set(array("arrival", partition))
    )
    if table:
        _verify_load_checksums(staged.rows, table.folder)
    applied_months = table.sources() if table else ()
    for month, month_partitions in groupby(
        sorted(staged.figures["touched"]), key=itemgetter(0)
    ):
        if month not in applied_months:
            rows = staged.rows.filter(col("arrival") == month).drop(
                "arrival", *audit_measures
            )
            yield _MonthlyLoad(month, rows, [name for _, name in month_partitions])


def _window_key_columns(key: str, width_seconds: int) -> list[Column]:
    return [
        window_start("invoice_date", width_seconds).alias("start_date_time"),
        window_end("invoice_date", width_seconds).alias("end_date_time"),
        col(key).alias("key"),
    ]


class CountrySalesLog:
    """Append-only log of each load's totals per window and country."""

    def __init__(
        self, spark: SparkSession, name: str, width_seconds: int = WINDOW_SECONDS
    ):
        self.table = AppendTable(spark, name, f"load_month string, {SUMMARY_SCHEMA}")
        self._keys = _window_key_columns("country", width_seconds)

    def apply(self, lines: DataFrame) -> list[str]:
        """Append the loads in `lines` and return the names of the newly applied ones."""
        appended_months = []
        measures = {"total_sales": sum_money("sales")}
        for month, totals, _ in _stage_monthly_loads(
            lines, self._keys, measures, self.table
        ):
            if self.table.append(
                totals.withColumn("load_month", lit(month)), Load(month)
            ):
                appended_months.append(month)
        return appended_months

    def read(self) -> DataFrame:
        """Return one row per load, window and country."""
        return self.table.read()


class CustomerWindowSales:
    """Sales with one row per window and customer. Late-arriving lines update the existing row."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        width_seconds: int = WINDOW_SECONDS,
        period: str = "month",
    ):
        schema = (
            f"{SUMMARY_SCHEMA}, line_count bigint, first_load string, last_load string"
        )
        merge_rules = {
            "total_sales": MONEY_SUM,
            "line_count": SUM,
            "first_load": LEAST,
            "last_load": GREATEST,
        }
        self.table = KeyedTable(
            spark, name, schema, merge_rules, ByPeriod("start_date_time", period)
        )
        self._keys = _window_key_columns("customer_id", width_seconds)

    def apply(self, lines: DataFrame) -> None:
        """Merge the loads in `lines`."""
        measures = {"total_sales": sum_money("sales"), "line_count": count("*")}
        table_args = self.table, self.table.partitioning
        loads = _stage_monthly_loads(
            filter_finite_sales(lines), self._keys, measures, *table_args
        )
        for month, totals, partitions in loads:
            updates = totals.withColumns(
                dict.fromkeys(["first_load", "last_load"], lit(month))
            )
            self.table.merge(updates, Load(month), partitions)

    def read(self) -> DataFrame:
        """Return the totals, with the first and last load that contributed to each."""
        return self.table.read()


class CustomerStats:
    """Running sales total and line count per customer, with a snapshot after every load.

    Snapshots are stored in a second table, `<name>_history`. A monthly load updates most
    customers, so the totals aren't partitioned.
    """

    _FIELDS = (
        "customer_id string, load_month string, total_sales double, line_count bigint"
    )

    def __init__(self, spark: SparkSession, name: str):
        merge_rules = {
            "load_month": GREATEST,
            "total_sales": MONEY_SUM,
            "line_count": SUM,
        }
        self.totals = KeyedTable(spark, name, self._FIELDS, merge_rules)
        self._history = AppendTable(spark, f"{name}_history", self._FIELDS)

    def apply(self, lines: DataFrame) -> None:
        """Merge the loads in `lines`. Loads must arrive in order, as the history is cumulative."""
        measures = {"total_sales": sum_money("sales"), "line_count": count("*")}
        loads = _stage_monthly_loads(
            filter_finite_sales(lines), ["customer_id"], measures, self._history
        )
        for month, monthly_totals, _ in loads:
            load = Load(month)
            latest_month = max(self.totals.sources(), default=month)
            if month < latest_month and not self.totals.has(load):
                raise ValueError(f"the load {month} can't follow {latest_month}")
            self.totals.merge(monthly_totals.withColumn("load_month", lit(month)), load)
            self._history.append(
                self.totals.read().filter(col("load_month") == month), load
            )

    def read(self) -> DataFrame:
        """Return each customer's running sum, count and average after every load they appear in."""
        average = col("total_sales") / col("line_count")
        return self._history.read().withColumn("average_sales", average)


class ProductCatalog:
    """Each product's latest description and price, by invoice date rather than arrival time.

    The merge uses only min and max aggregates, so loads are idempotent and order-independent.
    """

    _FIELDS = (
        "stock_code string, description string, unit_price double, first_sold timestamp, "
        "last_sold timestamp, last_line_id bigint"
    )
    _OF_LATEST_LINE = "max_by({}, struct(last_sold, last_line_id))"

    def __init__(self, spark: SparkSession, name: str):
        merge_rules = dict.fromkeys(
            ["description", "unit_price", "last_line_id"], self._OF_LATEST_LINE
        )
        merge_rules |= {"first_sold": LEAST, "last_sold": GREATEST}
        self.table = KeyedTable(spark, name, self._FIELDS, merge_rules)

    def apply(self, lines: DataFrame) -> None:
        """Merge the loads in `lines`."""
        latest = F.max(struct("invoice_date", "line_id", "description", "unit_price"))
        measures = {
            "description": latest["description"],
            "unit_price": latest["unit_price"],
            "first_sold": F.min("invoice_date"),
            "last_sold": latest["invoice_date"],
            "last_line_id": latest["line_id"],
        }
        product_lines = filter_finite_sales(lines).filter(is_known("stock_code"))
        for load in _stage_monthly_loads(product_lines, ["stock_code"], measures):
            self.table.merge(load.rows)

    def read(self) -> DataFrame:
        """Return one row per product."""
        return self.table.read().drop("last_line_id")
