"""Market baskets (the distinct products on each invoice) and product co-occurrence counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    size,
    struct,
)

from tillstream.operators.cleaning import is_known
from tillstream.operators.tiles import BLOCK_SIZE, tiled_pairs
from tillstream.session import run_concurrently, scale_partitions_for_rows
from tillstream.storage.scratch import materialize_for_join, save

# Maximum number of baskets per product to skip during pair generation and probe afterwards.
MAX_DEFERRED_BASKETS = 16


class Baskets:
    """Baskets built from cleaned lines, excluding lines without an invoice number or stock code.

    Attributes:
        members: one row per `invoice_no` and `stock_code`, so there is no limit on basket size.
        sizes: the number of products (`size`) per `invoice_no`.
        products: the number of `baskets` and an integer `item` ID per `stock_code`.
        count: the number of baskets.
        largest: the maximum basket size.
    """

    def __init__(self, lines: DataFrame):
        spark = lines.sparkSession
        valid_lines = lines.filter(is_known("invoice_no") & is_known("stock_code"))
        invoice_items = save(valid_lines.select("invoice_no", "stock_code"))
        # Large baskets are mostly deferred, so cap each item's estimated pairs at the block size.
        estimated_pairs = F.sum(col("size") * least("size", lit(BLOCK_SIZE)) / 2).cast(
            "bigint"
        )
        with scale_partitions_for_rows(spark, invoice_items.count):
            self.members = save(invoice_items.rows.distinct()).rows
            sizes = self.members.groupBy("invoice_no").agg(count("*").alias("size"))
            products = self.members.groupBy("stock_code").agg(
                count("*").alias("baskets")
            )
            self.sizes, self.products = run_concurrently(
                spark,
                lambda: save(sizes, largest=F.max("size"), pairings=estimated_pairs),
                lambda: save(
                    products.withColumn("item", monotonically_increasing_id())
                ),
            )
        self.count: int = self.sizes.count
        self.largest: int = self.sizes.figures["largest"] or 0

    def item_pairs(self, min_support: int, block_size: int = BLOCK_SIZE) -> DataFrame:
        """Return item pairs (`low`, `high`) that co-occur in at least `min_support` baskets.

        The `pair_baskets` counts are exact. Infrequent products are pruned before pair generation.
        """
        frequent_items = self.products.for_join().filter(col("baskets") >= min_support)
        members = self.members.join(frequent_items, "stock_code").selectExpr(
            "invoice_no AS group", "item"
        )
        with scale_partitions_for_rows(
            members.sparkSession, self.sizes.figures["pairings"] or 0
        ):
            if self.largest <= block_size or frequent_items.count() <= block_size:
                counts = _count_pairs(members, None, block_size)
            else:
                large_baskets = self.sizes.rows.filter(col("size") > block_size).toDF(
                    "group", "size"
                )
                counts = _count_pairs_with_skew(
                    members,
                    materialize_for_join(large_baskets),
                    min_support,
                    block_size,
                )
            return save(counts.filter(col("pair_baskets") >= min_support)).rows

    def pair_counts(self, min_support: int, block_size: int = BLOCK_SIZE) -> DataFrame:
        """Return `item_pairs` with item IDs mapped to stock codes.

        Each row has `product_a` < `product_b`, their co-occurrence count `pair_baskets`, and their
        individual basket counts `baskets_a` and `baskets_b`.
        """
        pairs = self.item_pairs(min_support, block_size)
        products = self.products.for_join().select(
            "item", struct("stock_code", "baskets")
        )
        for side in ("low", "high"):
            pairs = pairs.join(products.toDF(side, f"{side}_product"), side)
        product_a, product_b = (
            func("low_product", "high_product") for func in (least, greatest)
        )
        return pairs.select(
            product_a["stock_code"].alias("product_a"),
            product_b["stock_code"].alias("product_b"),
            "pair_baskets",
            product_a["baskets"].alias("baskets_a"),
            product_b["baskets"].alias("baskets_b"),
        )


def _count_pairs(
    members: DataFrame, large_baskets: DataFrame | None, block_size: int
) -> DataFrame:
    pairs = tiled_pairs(members, large_baskets, block_size)
    return pairs.groupBy("low", "high").agg(count("*").alias("pair_baskets"))


def _count_pairs_with_skew(
    members: DataFrame, large_baskets: DataFrame, min_support: int, block_size: int
) -> DataFrame:
    """Count pairs while avoiding quadratic pair generation for very large baskets.

    Each product defers its largest oversized baskets, up to `min_support` - 1 of them. Every
    frequent pair is still generated, since neither product defers the smallest basket they share.
    Deferred baskets are then probed only for these candidate pairs. Counts are exact for pairs
    that reach `min_support`.
    """
    members_with_size = members.join(large_baskets, "group", "left")
    size_window = Window.partitionBy("item").orderBy(desc("size"), "group")
    large_basket_members = save(members_with_size.filter(isnotnull("size")))
    deferred = save(
        large_basket_members.rows.withColumn("place", row_number().over(size_window))
        .filter(col("place") <= min(min_support - 1, MAX_DEFERRED_BASKETS))
        .groupBy("item")
        .agg(collect_list("group").alias("held"))
    ).for_join()

    is_deferred = coalesce(array_contains("held", col("group")), lit(False))
    members_to_pair = (
        members.join(deferred, "item", "left").filter(~is_deferred).drop("held")
    )
    candidate_counts = save(
        _count_pairs(members_to_pair, large_baskets, block_size)
    ).rows

    probes = (
        candidate_counts.join(deferred.toDF("low", "held_by_low"), "low")
        .join(deferred.toDF("high", "held_by_high"), "high")
        .withColumn("held", array_union("held_by_low", "held_by_high"))
        .filter(col("pair_baskets") + size("held") >= min_support)
        .select("low", "high", explode("held").alias("group"))
    )
    for side in ("low", "high"):
        membership = large_basket_members.for_join().select(
            "group", col("item").alias(side)
        )
        probes = probes.join(membership, ["group", side], "left_semi")
    deferred_counts = probes.select("low", "high", lit(1).alias("pair_baskets"))
    grouped = candidate_counts.unionByName(deferred_counts).groupBy("low", "high")
    return grouped.agg(F.sum("pair_baskets").alias("pair_baskets"))
