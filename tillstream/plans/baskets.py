"""Named queries for market basket analysis."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.analytics import affinity
from tillstream.operators.baskets import Baskets
from tillstream.operators.similarity import find_similar_baskets
from tillstream.plans.inputs import load_valid_lines


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least five invoices, with confidence and lift."""
    return affinity.pair_affinity(load_valid_lines(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all frequent itemsets, as candidates for product bundles."""
    return affinity.frequent_itemsets(load_valid_lines(spark, data_dir))


def product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product families, the connected components of the co-purchase graph."""
    return affinity.product_families(load_valid_lines(spark, data_dir))


def product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's centrality in the co-purchase graph."""
    return affinity.product_centrality(load_valid_lines(spark, data_dir))


def approx_similar_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of invoices with nearly identical products, such as an order entered twice."""
    return find_similar_baskets(Baskets(load_valid_lines(spark, data_dir)))
