"""Market basket analysis on cleaned lines: pairs, frequent itemsets, families and centrality."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, coalesce, col, count, lit, size

from tillstream.operators.baskets import Baskets
from tillstream.operators.graphs import connected_components, page_rank
from tillstream.operators.itemsets import find_frequent_itemsets
from tillstream.storage.scratch import materialize_for_join, save


def pair_affinity(lines: DataFrame, min_shared: int = 5) -> DataFrame:
    """Compute lift and both confidences for product pairs in at least `min_shared` baskets."""
    baskets = Baskets(lines)
    pair_count, count_a, count_b = (
        col(name).cast("double") for name in ("pair_baskets", "baskets_a", "baskets_b")
    )
    return baskets.pair_counts(min_shared).select(
        "product_a",
        "product_b",
        "pair_baskets",
        (pair_count / count_a).alias("confidence_ab"),
        (pair_count / count_b).alias("confidence_ba"),
        (pair_count * baskets.count / (count_a * count_b)).alias("lift"),
    )


def frequent_itemsets(
    lines: DataFrame, min_baskets: int = 10, min_support: Fraction = Fraction(1, 200)
) -> DataFrame:
    """Return all itemsets that meet both the `min_baskets` and `min_support` thresholds."""
    baskets = Baskets(lines)
    min_count = max(min_baskets, math.ceil(baskets.count * min_support))
    return find_frequent_itemsets(baskets, min_count).select(
        array_join("stock_codes", "|").alias("products"),
        size("stock_codes").alias("set_size"),
        "basket_count",
        (col("basket_count") / baskets.count).alias("support"),
    )


def product_families(
    lines: DataFrame, min_shared: int = 3, min_jaccard: Fraction = Fraction(1, 5)
) -> DataFrame:
    """Assign each product to a family: its connected component in the co-purchase graph.

    Two products are connected if they share at least `min_shared` baskets and their Jaccard
    similarity is at least `min_jaccard`. A family is identified by its lowest stock code.
    """
    baskets = Baskets(lines)
    pair_count = col("pair_baskets")
    union_count = col("baskets_a") + col("baskets_b") - pair_count
    is_similar = (
        pair_count * min_jaccard.denominator >= union_count * min_jaccard.numerator
    )
    pairs_df = baskets.pair_counts(min_shared).filter(is_similar)
    edges_df = pairs_df.select("product_a", "product_b").toDF("a", "b")

    components_df = save(
        connected_components(edges_df).withColumnRenamed("node", "stock_code")
    ).rows
    families_df = components_df.groupBy("component").agg(
        F.min("stock_code").alias("group_code"), count("*").alias("group_size")
    )
    members_df = components_df.join(materialize_for_join(families_df), "component")
    return baskets.products.rows.join(members_df, "stock_code", "left").select(
        "stock_code",
        coalesce("group_code", "stock_code").alias("group_code"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def product_centrality(lines: DataFrame, min_shared: int = 3) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph, weighted by shared baskets."""
    baskets = Baskets(lines)
    ranks_df = page_rank(baskets.item_pairs(min_shared).toDF("a", "b", "weight"))
    product_ranks_df = ranks_df.withColumnRenamed("node", "item").join(
        baskets.products.for_join(), "item"
    )
    return product_ranks_df.select("stock_code", "link_count", "score")
