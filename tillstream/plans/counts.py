"""Named queries that aggregate key-value pairs and count words."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.jobs.keyed_stats import write_report
from tillstream.jobs.word_count import count_words, read_counts, write_counts
from tillstream.operators.combine import Combiner, combine_per_key, exact_moments
from tillstream.sources.datasets import get_dataset
from tillstream.storage.scratch import create_scratch_folder


def keyed_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each key's sum, count and average to a report; return the stats and report lines."""
    pairs = get_dataset(spark, data_dir, "keyed_pairs").read()
    return write_report(pairs, f"{create_scratch_folder(spark, 'keyed-stats')}/report")


def user_combiner_per_key(
    spark: SparkSession, data_dir: str, combiner: Combiner | None = None
) -> DataFrame:
    """Aggregate by key with a combiner. The default computes sum, count, average and variance."""
    pairs = get_dataset(spark, data_dir, "keyed_pairs").read()
    return combine_per_key(pairs, "k", "v", combiner or exact_moments())


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents' word counts as text, then read them back."""
    output_path = f"{create_scratch_folder(spark, 'word-count')}/counts"
    write_counts(
        count_words(get_dataset(spark, data_dir, "documents").read_on_all_cores()),
        output_path,
    )
    return read_counts(spark, output_path)
