"""Streaming aggregations that include every line, however late it arrives.

A watermark would drop late lines, and without one Spark's state would grow unbounded. These
queries are therefore stateless: each micro-batch is aggregated and merged into a stored table.
`period` is that table's partition granularity.
"""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    current_timestamp,
    desc,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    unix_seconds,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.money import sum_money
from tillstream.functions.times import DAY, HOUR, MINUTE, utc_day, window_start
from tillstream.jobs.sales_tables import (
    SUMMARY_SCHEMA,
    WINDOW_KEY,
    SalesTables,
    open_summary_table,
)
from tillstream.operators.cleaning import clean_lines, filter_finite_sales, is_known
from tillstream.operators.windows import (
    WINDOW_SECONDS,
    aggregate_by_window,
    lateness_seconds,
    window_sales,
)
from tillstream.schemas import CLEAN_FIELDS
from tillstream.session import run_concurrently
from tillstream.storage.scratch import cached, save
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
from tillstream.streaming.runner import AVAILABLE_NOW, RunConfig, start_foreach_batch

_TOTAL_FIELDS = "line_count bigint, total_sales double"
_TOTAL_MERGE_RULES = {"line_count": SUM, "total_sales": MONEY_SUM}


def _line_total_aggregates() -> list[Column]:
    return [count("*").alias("line_count"), sum_money("sales").alias("total_sales")]


def _merge_and_read_totals(
    table: KeyedTable, batch_totals_df: DataFrame, load: Load
) -> tuple[DataFrame, list[str]]:
    """Merge a batch's totals; return the updated rows for its keys and the affected partitions."""
    saved = save(batch_totals_df, touched=collect_set(table.partitioning.value()))
    table.add(saved.rows, load)
    affected_partitions = saved.figures["touched"]
    return (
        table.read(affected_partitions, among=saved.for_join().select(*table.keys)),
        affected_partitions,
    )


class MergingStream(ABC):
    """Base class for streams that merge micro-batches into tables and checkpoint under `folder`."""

    def __init__(self, folder: str):
        self.folder = folder

    @abstractmethod
    def prepare(self, source_df: DataFrame) -> DataFrame:
        """Select the source rows and columns that `apply` needs."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, load: Load) -> None:
        """Merge prepared rows into the tables, unless this load has already been applied."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result."""

    def start(
        self, source_df: DataFrame, run: RunConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start the query, or resume it from its checkpoint."""
        return start_foreach_batch(
            self.prepare(source_df), f"{self.folder}/checkpoint", self.apply, run
        )


class SalesFanout(MergingStream):
    """Writes to both the country and customer tables from one stream of raw lines."""

    def __init__(self, tables: SalesTables, folder: str):
        super().__init__(folder)
        self.tables = tables

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return clean_lines(source_df).select(*SalesTables.LINE_COLUMNS)

    def apply(self, batch_df: DataFrame, load: Load) -> None:
        self.tables.add(batch_df, load)

    def read(self) -> DataFrame:
        return self.tables.read()


class LateLineRouter(MergingStream):
    """Aggregates on-time raw lines by window and country and routes late ones to a separate table.

    Lateness is based on each line's `received_at`, so results don't depend on batch boundaries.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        allowed_lateness_seconds: int = 2 * HOUR,
        width_seconds: int = WINDOW_SECONDS,
        period: str = "day",
    ):
        super().__init__(folder)
        self.allowed_seconds = allowed_lateness_seconds
        self.width_seconds = width_seconds
        self.on_time = open_summary_table(spark, f"{folder}/on_time", period)
        late_schema = f"line_id bigint, {CLEAN_FIELDS}, received_at timestamp"
        self.late = AppendTable(spark, f"{folder}/late", late_schema)

    def prepare(self, source_df: DataFrame) -> DataFrame:
        is_late = lateness_seconds(self.width_seconds) >= self.allowed_seconds
        late_line = when(is_late, struct(*self.late.schema.names)).alias("late_line")
        lines_df = filter_finite_sales(clean_lines(source_df))
        return lines_df.select("invoice_date", "country", "sales", late_line)

    def apply(self, batch_df: DataFrame, load: Load) -> None:
        with cached(batch_df):
            late_df = batch_df.filter(isnotnull("late_line")).select("late_line.*")
            totals_df = window_sales(
                batch_df.filter(isnull("late_line")), "country", self.width_seconds
            )
            run_concurrently(
                batch_df.sparkSession,
                lambda: self.late.append(late_df, load),
                lambda: self.on_time.add(totals_df, load),
            )

    def read(self) -> DataFrame:
        aggregates = {"late_sales": sum_money("sales"), "late_lines": count("*")}
        late_totals_df = aggregate_by_window(
            self.late.read(), "country", self.width_seconds, **aggregates
        )
        return (
            self.on_time.read()
            .unionByName(late_totals_df, allowMissingColumns=True)
            .groupBy(*WINDOW_KEY)
            .agg(
                sum_money("total_sales").alias("on_time_sales"),
                sum_money("late_sales").alias("late_sales"),
                zeroifnull(F.sum("late_lines")).alias("late_lines"),
            )
        )


class SlidingCountrySales(MergingStream):
    """Aggregates a stream of raw lines into line counts and sales by country and sliding window."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        width_seconds: int = HOUR,
        slide_seconds: int = 15 * MINUTE,
        period: str = "day",
    ):
        super().__init__(folder)
        self.width_seconds = width_seconds
        self.slide_seconds = slide_seconds
        schema = f"window_start timestamp, window_end timestamp, country string, {_TOTAL_FIELDS}"
        partitioning = ByPeriod("window_start", period)
        self.table = KeyedTable(
            spark, f"{folder}/totals", schema, _TOTAL_MERGE_RULES, partitioning
        )

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return filter_finite_sales(clean_lines(source_df)).select(
            "invoice_date", "country", "sales"
        )

    def apply(self, batch_df: DataFrame, load: Load) -> None:
        window = F.window(
            "invoice_date",
            f"{self.width_seconds} seconds",
            f"{self.slide_seconds} seconds",
        )
        totals_df = batch_df.groupBy(window, "country").agg(*_line_total_aggregates())
        bounds = {"window_start": col("window.start"), "window_end": col("window.end")}
        self.table.add(totals_df.withColumns(bounds).drop("window"), load)

    def read(self) -> DataFrame:
        return self.table.read()


class CustomerVisits(MergingStream):
    """Sessionizes each customer's raw lines into visits that end after `gap_seconds` of inactivity.

    Lines are bucketed into tumbling windows (slots) as long as the gap. Lines in one slot always
    share a visit, so only one row per slot is stored and a late line updates only its own slot.
    Slots are merged into visits on read, where skew is bounded to one row per customer and slot.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_seconds: int = 30 * MINUTE,
        period: str = "day",
    ):
        super().__init__(folder)
        self.gap_seconds = gap_seconds
        schema = (
            "customer_id string, slot timestamp, first_time timestamp, last_time timestamp, "
            + _TOTAL_FIELDS
        )
        merge_rules = {"first_time": LEAST, "last_time": GREATEST} | _TOTAL_MERGE_RULES
        self.slots = KeyedTable(
            spark, f"{folder}/slots", schema, merge_rules, ByPeriod("slot", period)
        )

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return filter_finite_sales(clean_lines(source_df)).select(
            "customer_id", "invoice_date", "sales"
        )

    def apply(self, batch_df: DataFrame, load: Load) -> None:
        slot = window_start("invoice_date", self.gap_seconds).alias("slot")
        slots_df = batch_df.groupBy("customer_id", slot).agg(
            F.min("invoice_date").alias("first_time"),
            F.max("invoice_date").alias("last_time"),
            *_line_total_aggregates(),
        )
        self.slots.add(slots_df, load)

    def read(self) -> DataFrame:
        customer_window = Window.partitionBy("customer_id").orderBy("slot")
        inactive_seconds = unix_seconds("first_time") - unix_seconds(
            lag("last_time").over(customer_window)
        )
        return (
            self.slots.read()
            .withColumn("starts_visit", inactive_seconds > self.gap_seconds)
            .withColumn("visit", count_if("starts_visit").over(customer_window))
            .groupBy("customer_id", "visit")
            .agg(
                F.min("first_time").alias("first_time"),
                F.max("last_time").alias("last_time"),
                F.sum("line_count").alias("line_count"),
                sum_money("total_sales").alias("total_sales"),
            )
            .drop("visit")
        )


class DailyTopProducts(MergingStream):
    """Maintains a table of each day's top N (`places`) products by sales from a stream of raw lines.

    Totals are stored for all products, since a late line can move any of them into the top N.
    Totals never decrease, so a batch ranks only the products it updates and the current top N.
    """

    def __init__(
        self, spark: SparkSession, folder: str, places: int = 5, period: str = "day"
    ):
        super().__init__(folder)
        self.places = places
        schema = "day timestamp, stock_code string, total_sales double"
        table_args = {"total_sales": MONEY_SUM}, ByPeriod("day", period)
        self.totals = KeyedTable(spark, f"{folder}/totals", schema, *table_args)
        self.top = KeyedTable(
            spark, f"{folder}/top", f"sales_rank int, {schema}", *table_args
        )

    def prepare(self, source_df: DataFrame) -> DataFrame:
        lines_df = filter_finite_sales(clean_lines(source_df)).filter(
            is_known("stock_code")
        )
        return lines_df.select(
            window_start("invoice_date", DAY).alias("day"), "stock_code", "sales"
        )

    def apply(self, batch_df: DataFrame, load: Load) -> None:
        batch_totals_df = batch_df.groupBy("day", "stock_code").agg(
            sum_money("sales").alias("total_sales")
        )
        updated_df, affected_partitions = _merge_and_read_totals(
            self.totals, batch_totals_df, load
        )
        rank_window = Window.partitionBy("day").orderBy(
            desc("total_sales"), "stock_code"
        )
        ranked_df = (
            updated_df.unionByName(
                self.top.read(affected_partitions).drop("sales_rank")
            )
            .groupBy("day", "stock_code")
            .agg(F.max("total_sales").alias("total_sales"))
            .withColumn("sales_rank", row_number().over(rank_window))
        )
        self.top.replace(
            ranked_df.filter(col("sales_rank") <= self.places),
            col("day"),
            affected_partitions,
        )

    def read(self) -> DataFrame:
        day = utc_day("day").alias("sales_day")
        return self.top.read().select(day, "sales_rank", "stock_code", "total_sales")


class ProvisionalTotals(MergingStream):
    """Appends the updated provisional totals per country on every trigger.

    Windows default to one day and never close, so the latest totals include every line.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        width_seconds: int = DAY,
        period: str = "month",
    ):
        super().__init__(folder)
        self.width_seconds = width_seconds
        schema = f"{SUMMARY_SCHEMA}, line_count bigint"
        partitioning = ByPeriod("start_date_time", period)
        self.totals = KeyedTable(
            spark, f"{folder}/totals", schema, _TOTAL_MERGE_RULES, partitioning
        )
        emissions_schema = f"{schema}, emission bigint, emitted_at timestamp"
        self.emissions = AppendTable(spark, f"{folder}/emissions", emissions_schema)

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return filter_finite_sales(clean_lines(source_df)).select(
            "invoice_date", "country", "sales"
        )

    def apply(self, batch_df: DataFrame, load: Load) -> None:
        aggregates = {"total_sales": sum_money("sales"), "line_count": count("*")}
        batch_totals_df = aggregate_by_window(
            batch_df, "country", self.width_seconds, **aggregates
        )
        updated_df, _ = _merge_and_read_totals(self.totals, batch_totals_df, load)
        emission_columns = {
            "emission": lit(load.number).cast("bigint"),
            "emitted_at": current_timestamp(),
        }
        self.emissions.append(updated_df.withColumns(emission_columns), load)

    def read(self) -> DataFrame:
        """Return each window's history of totals, with a 1-based `revision` and `is_latest` flag."""
        revision_window = Window.partitionBy(*WINDOW_KEY).orderBy("line_count")
        return self.emissions.read().select(
            *WINDOW_KEY,
            row_number().over(revision_window).alias("revision"),
            "total_sales",
            "line_count",
            lead("emission").over(revision_window).isNull().alias("is_latest"),
        )
