"""Level-wise frequent itemset mining, extending itemsets one product at a time.

MLlib's FP-growth builds the tree of all baskets containing a given product in a single task. Here
every step is a count and a join, so it scales even if one product is in a third of all baskets.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    col,
    collect_list,
    explode,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)

from tillstream.operators.baskets import Baskets
from tillstream.operators.tiles import repartition_for_fanout
from tillstream.storage.scratch import MaterializedRows, save


def _checkpoint_level(counts: DataFrame) -> MaterializedRows:
    """Materialize frequent itemsets grouped by prefix (`stem`, all products but the last)."""
    extensions = collect_list(struct("ending", "basket_count")).alias("endings")
    return save(counts.groupBy("stem").agg(extensions), widest=F.max(size("endings")))


def _prune_branches(branches: DataFrame, level: MaterializedRows) -> DataFrame:
    """Keep only the products that extend each branch's prefix to a frequent itemset."""
    extensions = level.for_join().select(
        "stem", col("endings.ending").alias("frequent")
    )
    pruned_suffix = sort_array(array_intersect("rest", "frequent")).alias("rest")
    return branches.join(extensions, "stem").select("stem", pruned_suffix, "weight")


def _extend_branches(branches: DataFrame) -> DataFrame:
    """Extend each prefix by each candidate product, keeping only later products as candidates."""
    exploded = branches.select("*", posexplode("rest").alias("place", "next"))
    return exploded.filter(col("place") + 1 < size("rest")).select(
        array_append("stem", col("next")).alias("stem"),
        F.slice("rest", col("place") + 2, size("rest")).alias("rest"),
        "weight",
    )


def find_frequent_itemsets(baskets: Baskets, min_baskets: int) -> DataFrame:
    """Find all itemsets of two or more products that occur in at least `min_baskets` baskets.

    Returns each itemset's `stock_codes` in ascending order and its exact `basket_count`.
    """
    pairs = baskets.pair_counts(min_baskets).select(
        array("product_a").alias("stem"),
        col("product_b").alias("ending"),
        col("pair_baskets").alias("basket_count"),
    )
    levels = [_checkpoint_level(pairs)]

    # A branch represents `weight` baskets with the prefix `stem` and candidate extensions `rest`.
    # Only frequent products are collected, which bounds each array at (rows / min_baskets) items.
    frequent_products = baskets.products.for_join().filter(
        col("baskets") >= min_baskets
    )
    branches = _extend_branches(
        repartition_for_fanout(
            baskets.members.join(frequent_products, "stock_code", "left_semi"),
            "invoice_no",
        )
        .groupBy("invoice_no")
        .agg(sort_array(collect_list("stock_code")).alias("rest"))
        .select(
            array().cast("array<string>").alias("stem"), "rest", lit(1).alias("weight")
        )
    )
    while (levels[-1].figures["widest"] or 0) > 1:
        grouped = (
            _prune_branches(branches, levels[-1])
            .filter(size("rest") > 1)
            .groupBy("stem", "rest")
        )
        merged = save(grouped.agg(F.sum("weight").alias("weight"))).rows
        branches = _extend_branches(repartition_for_fanout(merged, "stem", "rest"))
        counts = (
            branches.select("stem", explode("rest").alias("ending"), "weight")
            .groupBy("stem", "ending")
            .agg(F.sum("weight").alias("basket_count"))
        )
        levels.append(
            _checkpoint_level(counts.filter(col("basket_count") >= min_baskets))
        )

    itemsets = reduce(DataFrame.unionByName, (level.rows for level in levels))
    return itemsets.select("stem", inline("endings")).select(
        array_append("stem", col("ending")).alias("stock_codes"), "basket_count"
    )
