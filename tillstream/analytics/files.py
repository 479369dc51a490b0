"""Audits of stored files. Throughout this module, `uploads` is an upload log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    octet_length,
    sha2,
    stack,
    struct,
    when,
    zeroifnull,
)

from tillstream.functions import csv_text
from tillstream.functions.money import sum_money
from tillstream.functions.numbers import is_finite
from tillstream.functions.text import is_csv_name, object_path
from tillstream.functions.times import utc_day
from tillstream.operators.cleaning import clean_lines, filter_finite_sales, cast_lines
from tillstream.operators.column_types import (
    TYPES,
    cast_text,
    is_missing,
    type_name,
    type_rank,
)
from tillstream.operators.columns import with_computed
from tillstream.schemas import CSV_NAMES
from tillstream.session import task_count
from tillstream.sources.invoice_files import read_records, read_uploads, scan_files
from tillstream.sources.uploads import (
    DAY_FOLDER,
    OBJECT_KEY_COLUMNS,
    REGION_FOLDER,
    is_csv_in,
    get_latest_uploads,
)
from tillstream.storage.scratch import materialize_for_join, save

# Counting and sorting a CSV file's values takes roughly 20x the file size in memory.
CSV_BYTES_PER_TASK = 4 * 2**20

_FILE_COLUMN_KEY = ["upload_id", "column_name"]


def _filter_csv_uploads(uploads: DataFrame) -> DataFrame:
    return uploads.filter(is_csv_name(col("object_name")))


def get_latest_objects(uploads: DataFrame) -> DataFrame:
    """Return the latest metadata for each object in each bucket, including folder placeholders."""
    size = octet_length("file_bytes").cast("bigint").alias("size_bytes")
    upload = struct("created_at", "upload_id", size, "content_type")
    objects_df = (
        uploads.select(*OBJECT_KEY_COLUMNS, upload.alias("upload"))
        .groupBy(*OBJECT_KEY_COLUMNS)
        .agg(F.max("upload").alias("newest"), count("*").alias("upload_count"))
    )
    return objects_df.select(
        *OBJECT_KEY_COLUMNS,
        "newest.size_bytes",
        col("newest.created_at").alias("updated_at"),
        "newest.content_type",
        "upload_count",
        col("object_name").endswith("/").alias("is_folder"),
    )


def ingest_audit(uploads: DataFrame) -> DataFrame:
    """Report the read status, record counts and total finite sales for each upload."""
    sales = col("sales")
    return (
        cast_lines(scan_files(uploads, ["upload_id"]))
        .groupBy("upload_id", "status")
        .agg(
            count_if("is_record").alias("record_count"),
            count(sales).alias("kept_count"),
            count_if(col("is_record") & sales.isNull()).alias("rejected_count"),
            sum_money(when(is_finite(sales), sales)).alias("total_sales"),
        )
    )


def _infer_column_type(column: str) -> Column:
    """Aggregate an invoice column to its narrowest fitting type and present/missing counts."""
    missing = is_missing(col(column))
    return struct(
        lit(CSV_NAMES[column]).alias("column_name"),
        type_name(F.max(type_rank(col(column)))).alias("inferred_type"),
        (count("*") - count_if(missing)).alias("value_count"),
        count_if(missing).alias("missing_count"),
    )


def _infer_types_per_upload(records_df: DataFrame) -> DataFrame:
    column_stats = array(*map(_infer_column_type, CSV_NAMES)).alias("columns")
    return (
        records_df.groupBy("upload_id")
        .agg(column_stats)
        .select("upload_id", inline("columns"))
    )


def inferred_types(uploads: DataFrame) -> DataFrame:
    """Return the type a dataframe library would infer for each invoice column of each file.

    Such a library has no nullable integers, so one missing value turns `70411` into `70411.0`.
    """
    return _infer_types_per_upload(read_records(uploads, ["upload_id"]))


def _unpivot_records(records_df: DataFrame) -> DataFrame:
    stack_args = (
        arg for name, header in CSV_NAMES.items() for arg in (lit(header), name)
    )
    stacked = stack(lit(len(CSV_NAMES)), *stack_args).alias("column_name", "text")
    return records_df.select("upload_id", stacked)


def _typed_columns() -> list[Column]:
    type_col = col("inferred_type")
    value_cols = (
        when(type_col == dtype, cast_text(col("text"), dtype)).alias(f"{dtype}_value")
        for dtype in TYPES
    )
    return [type_col, *value_cols]


def _count_values_in_small_files(files_df: DataFrame, num_partitions: int) -> DataFrame:
    """Infer types and count values for each file within one task, shuffling records only once."""
    max_type_rank = F.max(type_rank(col("text"))).over(
        Window.partitionBy(*_FILE_COLUMN_KEY)
    )
    return (
        _unpivot_records(
            read_uploads(files_df).repartition(num_partitions, "upload_id")
        )
        .groupBy(*_FILE_COLUMN_KEY, "text")
        .count()
        .withColumn("inferred_type", type_name(max_type_rank))
        .groupBy(*_FILE_COLUMN_KEY, *_typed_columns())
        .agg(F.sum("count").alias("record_count"))
    )


def _count_values_in_large_files(files_df: DataFrame, num_partitions: int) -> DataFrame:
    """Infer types before counting, so one file's values can be distributed across all tasks."""
    records_df = save(read_uploads(files_df).repartition(num_partitions)).rows
    types_df = materialize_for_join(_infer_types_per_upload(records_df))
    values_df = (
        _unpivot_records(records_df)
        .join(types_df, _FILE_COLUMN_KEY)
        .select(*_FILE_COLUMN_KEY, *_typed_columns())
    )
    grouped = values_df.repartition(num_partitions, *values_df.columns).groupBy(
        *values_df.columns
    )
    return grouped.agg(count("*").alias("record_count"))


def count_typed_values(uploads: DataFrame) -> DataFrame:
    """Count records per file, column and value after casting to the file's `inferred_types`.

    Each value is stored in `bigint_value`, `double_value` or `string_value`, depending on its type.
    File sizes are measured first so that task count scales with input and task size stays bounded.
    """
    spark = uploads.sparkSession
    files_df = _filter_csv_uploads(uploads)
    size = zeroifnull(octet_length("file_bytes"))
    is_large = size > CSV_BYTES_PER_TASK
    size_totals = (F.sum(when(condition, size)) for condition in (~is_large, is_large))
    small_bytes, large_bytes = files_df.agg(*size_totals).first()

    small_file_partitions = task_count(spark, small_bytes or 0, CSV_BYTES_PER_TASK)
    if large_bytes is None:
        return _count_values_in_small_files(files_df, small_file_partitions)
    large_file_partitions = task_count(spark, large_bytes, CSV_BYTES_PER_TASK)
    large_file_counts_df = _count_values_in_large_files(
        files_df.filter(is_large), large_file_partitions
    )
    if small_bytes is None:
        return large_file_counts_df
    return _count_values_in_small_files(
        files_df.filter(~is_large), small_file_partitions
    ).unionByName(large_file_counts_df)


def header_drift(uploads: DataFrame) -> DataFrame:
    """Return the distinct headers of readable CSV files, with their missing and extra columns."""
    header = csv_text.first_line(csv_text.decode_file_text(col("file_bytes")))
    headers_df = (
        with_computed(_filter_csv_uploads(uploads), header_line=header)
        .filter(col("header_line") != "")
        .groupBy("header_line")
        .agg(count("*").alias("upload_count"), F.min("created_at").alias("first_seen"))
    )
    expected_names = lit(list(CSV_NAMES.values()))
    actual_names = csv_text.parse_header(col("header_line"))
    extra_names = F.filter(
        actual_names, lambda name: ~array_contains(expected_names, name)
    )
    return headers_df.withColumns(
        {
            "missing_names": array_join(
                array_except(expected_names, actual_names), "|"
            ),
            "extra_names": array_join(extra_names, "|"),
        }
    )


def find_duplicate_files(uploads: DataFrame) -> DataFrame:
    """Find CSV files with duplicate current content, treating the oldest as the original.

    Files are compared by SHA-256 digest, computed at read time before the shuffle.
    """
    size = octet_length("file_bytes").cast("bigint").alias("size_bytes")
    upload = struct(
        "created_at", "upload_id", sha2("file_bytes", 256).alias("digest"), size
    )
    files_df = save(
        _filter_csv_uploads(uploads)
        .select(*OBJECT_KEY_COLUMNS, upload.alias("upload"))
        .groupBy(*OBJECT_KEY_COLUMNS)
        .agg(F.max("upload").alias("newest"))
        .select(object_path(*OBJECT_KEY_COLUMNS).alias("path"), "newest.*")
        .filter(col("size_bytes") > 0)
    ).rows
    groups_df = files_df.groupBy("digest").agg(
        F.min(struct("created_at", "upload_id", "path")).alias("original"),
        count("*").alias("group_size"),
    )
    return (
        files_df.join(
            materialize_for_join(groups_df.filter(col("group_size") > 1)), "digest"
        )
        .filter(col("upload_id") != col("original.upload_id"))
        .select(
            "path",
            col("original.path").alias("original_path"),
            "size_bytes",
            "group_size",
        )
    )


def reconcile_splits(
    uploads: DataFrame, day_folder: str = DAY_FOLDER, region_folder: str = REGION_FOLDER
) -> DataFrame:
    """Reconcile line counts and sales between day and region files, per bucket, day and country.

    Only buckets that have files in both folders are compared.
    """
    is_day_file = is_csv_in(day_folder)
    is_region_file = is_csv_in(region_folder)
    files_df = uploads.filter(is_day_file | is_region_file).withColumn(
        "by_day", is_day_file
    )
    buckets_df = files_df.groupBy("bucket_name").agg(
        (F.min("by_day") != F.max("by_day")).alias("both")
    )
    comparable_df = files_df.join(
        materialize_for_join(buckets_df.filter("both")), "bucket_name", "left_semi"
    )
    records_df = read_records(
        get_latest_uploads(comparable_df), ["bucket_name", "by_day"]
    )

    split_filters = {"day": col("by_day"), "region": ~col("by_day")}
    totals_df = (
        filter_finite_sales(clean_lines(records_df))
        .groupBy("bucket_name", utc_day("invoice_date").alias("sales_day"), "country")
        .agg(
            *(
                count_if(condition).alias(f"{name}_lines")
                for name, condition in split_filters.items()
            ),
            *(
                sum_money(when(condition, col("sales"))).alias(f"{name}_sales")
                for name, condition in split_filters.items()
            ),
        )
    )
    totals_match = expr("day_lines = region_lines AND day_sales = region_sales")
    return totals_df.withColumn("agrees", totals_match)
