"""Parquet inputs with declared schemas, read as a batch or as a stream."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillstream.schemas import DATASET_SCHEMAS

# Approximate micro-batch input size per core when processing a backlog.
BATCH_BYTES_PER_CORE = 512 * 2**20


def file_stream_options(
    spark: SparkSession, max_files: int | None
) -> dict[str, int | str]:
    """Return options that cap a micro-batch by file count if given, otherwise by bytes per core.

    Also increases `maxFileAge`: by default Spark skips files a week older than the newest one seen.
    """
    options: dict[str, int | str] = {"maxFileAge": "36500d"}
    if max_files is not None:
        return options | {"maxFilesPerTrigger": max_files}
    cores = spark.sparkContext.defaultParallelism
    return options | {"maxBytesPerTrigger": cores * BATCH_BYTES_PER_CORE}


@dataclass(frozen=True)
class ParquetSource:
    """A Parquet file, or a directory to which Parquet files are added."""

    spark: SparkSession
    path: str
    schema: str

    def read(self) -> DataFrame:
        """Read the current data as a batch DataFrame."""
        return self.spark.read.schema(self.schema).parquet(self.path)

    def read_on_all_cores(self) -> DataFrame:
        """Like `read`, for rows that are expensive to process, such as whole files or documents.

        Spark partitions a scan by compressed size. If that would leave at least half the cores
        idle, repartition by the first column. Large inputs never incur this shuffle.
        """
        df = self.read()
        cores = self.spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() * 2 > cores:
            return df
        return df.repartition(cores, df.columns[0])

    def stream(self, max_files_per_batch: int | None = None) -> DataFrame:
        """Stream rows from existing and new files, oldest file first."""
        options = file_stream_options(self.spark, max_files_per_batch)
        reader = self.spark.readStream.schema(self.schema).options(**options)
        # The file source treats a plain path as a directory, whereas a glob also matches a file.
        parent, separator, name = self.path.rstrip("/").rpartition("/")
        return reader.parquet(f"{parent}{separator}{{{name}}}")


def get_dataset(spark: SparkSession, data_dir: str, name: str) -> ParquetSource:
    """Return the dataset at `<data_dir>/<name>.parquet`; see `DATASET_SCHEMAS` for valid names."""
    return ParquetSource(spark, f"{data_dir}/{name}.parquet", DATASET_SCHEMAS[name])
