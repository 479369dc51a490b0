"""Skew-resistant pair generation and joins, using tiles of bounded size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from tillstream.session import get_shuffle_partitions
from tillstream.storage.scratch import materialize_for_join

BLOCK_SIZE = 1024


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` into a fixed number of partitions before a step that fans out rows.

    Adaptive query execution sizes partitions by their input and would coalesce these into too few.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def _generate_pairs_within_blocks(blocks: DataFrame) -> DataFrame:
    exploded = blocks.select(
        "group", "items", posexplode("items").alias("place", "low")
    )
    later_items = F.slice("items", col("place") + 2, size("items"))
    return exploded.select("group", "low", explode(later_items).alias("high"))


def tiled_pairs(
    members: DataFrame, large_groups: DataFrame | None, block_size: int
) -> DataFrame:
    """Generate all item pairs (`group`, `low`, `high`) from distinct (`group`, `item`) rows.

    `large_groups` is a join-ready DataFrame with the `group` and `size` of groups larger than
    `block_size`, or None if there are none. These groups are hashed into blocks of about that size,
    and each pair of blocks forms one tile, so no task holds or iterates over a whole large group.
    Callers should aggregate or filter the pairs in the task that generates them.
    """
    items = sort_array(collect_list("item")).alias("items")
    if large_groups is None:
        return _generate_pairs_within_blocks(
            repartition_for_fanout(members, "group").groupBy("group").agg(items)
        )

    salted = (
        members.join(large_groups, "group", "left")
        .withColumn("blocks", coalesce(ceil(col("size") / block_size), lit(1)))
        .withColumn("block", pmod(xxhash64("item"), "blocks"))
    )
    blocks = (
        repartition_for_fanout(salted, "group", "block")
        .groupBy("group", "block")
        .agg(items)
    )
    replicated_blocks = blocks.filter(col("block") > 0).select(
        "group",
        explode(sequence(lit(0), col("block") - 1)).alias("block"),
        col("items").alias("visitors"),
    )
    cross_block_pairs = (
        repartition_for_fanout(replicated_blocks, "group", "block")
        .join(blocks.hint("merge"), ["group", "block"])
        .select("group", "visitors", explode("items").alias("item"))
        .select("group", "item", explode("visitors").alias("visitor"))
        .select(
            "group",
            least("item", "visitor").alias("low"),
            greatest("item", "visitor").alias("high"),
        )
    )
    return _generate_pairs_within_blocks(blocks).unionByName(cross_block_pairs)


def tiled_join(
    left: DataFrame, right: DataFrame, keys: list[str], block_size: int
) -> DataFrame:
    """Join on keys that may be skewed on both sides. Reads both sides twice.

    A key with more than `block_size` rows on either side is salted into blocks of about that size.
    Each pair of left and right blocks forms a tile that can be joined independently.
    """
    all_keys = left.select(*keys, lit(0).alias("side")).union(
        right.select(*keys, lit(1))
    )
    block_count = ceil(F.max("count") / block_size).alias("blocks")
    hot_keys = all_keys.groupBy(*keys, "side").count().filter(col("count") > block_size)
    hot_keys = materialize_for_join(hot_keys.groupBy(*keys).agg(block_count))
    tile_keys = [*keys, "left_block", "right_block"]

    def salt_and_replicate(
        df: DataFrame, salt_column: str, replica_column: str
    ) -> DataFrame:
        with_block_counts = df.join(hot_keys, keys, "left").fillna({"blocks": 1})
        salt = pmod(xxhash64(*df.columns), "blocks").alias(salt_column)
        replicas = expr(f"explode(sequence(0, blocks - 1)) AS {replica_column}")
        return repartition_for_fanout(
            with_block_counts.select(*df.columns, salt, replicas), *tile_keys
        )

    return (
        salt_and_replicate(left, "left_block", "right_block")
        .join(
            salt_and_replicate(right, "right_block", "left_block").hint("merge"),
            tile_keys,
        )
        .drop("left_block", "right_block")
    )
