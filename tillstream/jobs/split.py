"""Partition the invoice export by country or by day and write it as CSV."""

import logging
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    substr,
    when,
)

from tillstream.functions.text import folder_name
from tillstream.functions.times import parse_mixed_time, utc_day, utc_text
from tillstream.operators.columns import with_computed
from tillstream.operators.running import with_running_totals
from tillstream.schemas import CSV_NAMES, INVOICE_COLUMNS
from tillstream.sources.exports import normalize_export
from tillstream.sources.uploads import DAY_FOLDER, REGION_FOLDER
from tillstream.storage.csv_files import csv_writer, list_files, read_written_csv
from tillstream.storage.folders import Folder, generate_unique_name
from tillstream.storage.scratch import materialize_for_join, save

log = logging.getLogger(__name__)

DEFAULT_FOLDERS = f"{REGION_FOLDER},{DAY_FOLDER}"
QUARANTINE_FOLDER = "quarantine"

_DAY_CSV_NAMES = CSV_NAMES | {"day_text": "Date"}
_UNDATED = "undated"
# Spark's directory name for null partition values.
_NULL_DAY_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Object stores implement rename as a copy, so moves are I/O-bound.
_MAX_CONCURRENT_MOVES = 16


def _with_invoice_time(export: DataFrame) -> DataFrame:
    return with_computed(export, invoice_time=parse_mixed_time(col("invoice_date")))


def _cluster_by_day(lines: DataFrame) -> DataFrame:
    """Cluster lines by day, keeping the raw date string only where `invoice_time` is null.

    Invoice-level columns come first and free text last, which compresses better.
    """
    unparsed_date = when(isnull("invoice_time"), col("invoice_date")).alias(
        "invoice_date"
    )
    invoice_level_columns = (
        "day",
        "invoice_time",
        unparsed_date,
        "invoice_no",
        "customer_id",
        "country",
    )
    projected = lines.select(
        *invoice_level_columns, "stock_code", "quantity", "unit_price", "description"
    )
    # Sort here: the writer's own sort would buffer wider rows, with dates formatted as strings.
    return projected.hint("rebalance", "day").sortWithinPartitions("day")


def _alias_to_headers(headers: dict[str, str]) -> list[Column]:
    return [col(name).alias(header) for name, header in headers.items()]


class SplitTarget:
    """An output location with one folder partitioned by country and one partitioned by day.

    `folders` names the two, comma-separated and in that order. A split creates both if they are
    missing. Each country or day gets a partition subfolder. A rerun overwrites only the partitions
    it writes, and moves their previous contents to `_replaced`, where readers don't see them.
    """

    def __init__(
        self, spark: SparkSession, target: str, folders: str = DEFAULT_FOLDERS
    ):
        names = [name.strip() for name in folders.split(",")]
        all_valid = all(
            name and "/" not in name and name[0] not in "._" for name in names
        )
        if len(names) != 2 or len({*names, QUARANTINE_FOLDER}) != 3 or not all_valid:
            raise ValueError(
                f"expected two folder names like {DEFAULT_FOLDERS!r}: {folders!r}"
            )
        self.spark = spark
        self.target = Folder(spark, target)
        self.region_folder, self.day_folder = names

    def split_by_country(self, export: DataFrame) -> None:
        """Write all lines unchanged, by country. Lines without a country share one partition."""
        lines = (
            normalize_export(export)
            .fillna("", ["country"])
            .hint("rebalance", "country")
        )
        region = folder_name(col("country")).alias("region")
        staging_dir = self._write(
            lines.select(*_alias_to_headers(CSV_NAMES), region), "region"
        )
        self._publish(staging_dir, self.region_folder)

    def split_by_day(self, export: DataFrame, max_days: int | None = None) -> None:
        """Write lines partitioned by day, with normalized dates and a trailing `Date` column.

        Lines with unparseable dates go to the quarantine folder. With `max_days`, only the lines
        of the first days seen in the export are written, and nothing is quarantined.
        """
        lines = _with_invoice_time(normalize_export(export)).withColumn(
            "day", utc_day("invoice_time")
        )
        if max_days is not None:
            days = (
                lines.dropna(subset="day")
                .groupBy("day")
                .agg(F.min("line_id").alias("seen"))
            )
            lines = lines.join(
                materialize_for_join(days.orderBy("seen").limit(max_days)),
                "day",
                "left_semi",
            )

        formatted = _cluster_by_day(lines).withColumns(
            {
                "invoice_date": coalesce(utc_text("invoice_time"), "invoice_date"),
                "day_text": col("day").cast("string"),
            }
        )
        staging_dir = self._write(
            formatted.select(*_alias_to_headers(_DAY_CSV_NAMES), "day"), "day"
        )
        self._quarantine_undated(staging_dir)
        self._publish(staging_dir, self.day_folder)

    def _write(self, rows: DataFrame, partition_column: str) -> str:
        staging_dir = f"_drafts/{generate_unique_name()}"
        csv_writer(rows).partitionBy(partition_column).save(self.target / staging_dir)
        return staging_dir

    def _put(self, source: str, destination: str) -> None:
        if self.target.exists(destination):
            self.target.move(
                destination, f"_replaced/{destination}/{generate_unique_name()}"
            )
        self.target.move(source, destination)

    def _quarantine_undated(self, staging_dir: str) -> None:
        """Quarantine undated lines under the batch's date range, so a rerun overwrites them."""
        days = [
            partition.removeprefix("day=")
            for partition in self.target.names(staging_dir)
        ]
        if _NULL_DAY_PARTITION in days:
            days.remove(_NULL_DAY_PARTITION)
            date_range = f"{days[0]}_to_{days[-1]}" if days else _UNDATED
            self._put(
                f"{staging_dir}/day={_NULL_DAY_PARTITION}",
                quarantine_dir := f"{QUARANTINE_FOLDER}/{date_range}",
            )
            log.warning(
                "Lines without a readable date are in %s", self.target / quarantine_dir
            )

    def _publish(self, staging_dir: str, folder: str) -> None:
        if self.target.exists(folder):
            with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
                partitions = self.target.names(staging_dir)
                futures = [
                    pool.submit(self._put, f"{staging_dir}/{x}", f"{folder}/{x}")
                    for x in partitions
                ]
            for future in futures:
                future.result()
        else:
            self.target.move(staging_dir, folder)
        for name in (self.region_folder, self.day_folder):
            self.target.make(name)
        log.info("Landed the files in %s", self.target / folder)

    def _location(self, folder: str) -> str:
        self.target.make(folder)
        return self.target / folder

    def _read(self, folder: str, headers: dict[str, str]) -> DataFrame:
        header_row = list(headers.values())
        return read_written_csv(self.spark, self._location(folder), header_row).toDF(
            *headers
        )

    def country_lines(self) -> DataFrame:
        """Read back the lines partitioned by country."""
        return self._read(self.region_folder, CSV_NAMES)

    def day_lines(self) -> DataFrame:
        """Read back the lines partitioned by day, including `day_text`."""
        return self._read(self.day_folder, _DAY_CSV_NAMES)

    def quarantined_lines(self) -> DataFrame:
        """Read the lines quarantined by runs of `split_by_day`."""
        return self._read(QUARANTINE_FOLDER, _DAY_CSV_NAMES).drop("day_text")

    def files(self, folder: str) -> DataFrame:
        """List a folder's output files, with `name` as the path relative to the target."""
        relative_path = substr("path", lit(len(self.target.location) + 2))
        return list_files(self.spark, self._location(folder)).withColumn(
            "name", relative_path
        )


def list_split_partitions(export: DataFrame) -> DataFrame:
    """List the countries and days a split would write, with first-seen order and line counts."""
    day = utc_day(parse_mixed_time(col("invoice_date")))
    region_day_stats = (
        normalize_export(export)
        .groupBy(col("country").alias("region"), day.alias("day"))
        .agg(F.min("line_id").alias("first_line_id"), count("*").alias("line_count"))
    )
    partition_stats = (
        region_day_stats.withColumn("day", col("day").cast("string"))
        .fillna("", ["region", "day"])
        .unpivot(
            ["first_line_id", "line_count"],
            ["region", "day"],
            "split_by",
            "split_value",
        )
        .groupBy("split_by", "split_value")
        .agg(
            F.min("first_line_id").alias("first_line_id"),
            F.sum("line_count").alias("line_count"),
        )
    )
    ranked = with_running_totals(
        partition_stats, ["split_by"], ["first_line_id"], seen_order=lit(1)
    )
    return ranked.select(
        "split_by", "split_value", "first_line_id", "seen_order", "line_count"
    )


def extract_subsets(
    export: DataFrame, country: str, day: date, target: str
) -> DataFrame:
    """Write one country's and one day's raw lines to the new folders `region` and `day`.

    Returns the lines with their `subset`; a line that matches both appears twice.
    """
    predicates = {
        "region": col("country") == country,
        "day": utc_day(parse_mixed_time(col("invoice_date"))) == lit(day),
    }
    subsets = array(
        *(when(predicate, subset) for subset, predicate in predicates.items())
    )
    lines = normalize_export(export).select(
        explode(subsets).alias("subset"), "line_id", *INVOICE_COLUMNS
    )
    matched_lines = save(lines.filter(isnotnull("subset"))).rows
    for subset in predicates:
        rows = matched_lines.filter(col("subset") == subset).select(
            *_alias_to_headers(CSV_NAMES)
        )
        csv_writer(rows).save(f"{target}/{subset}")
    return matched_lines
