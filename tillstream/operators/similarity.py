"""Near-duplicate basket detection using MinHash LSH banding and exact verification."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tillstream.operators.baskets import Baskets
from tillstream.operators.running import with_running_totals
from tillstream.operators.tiles import (
    BLOCK_SIZE,
    repartition_for_fanout,
    tiled_join,
    tiled_pairs,
)
from tillstream.storage.scratch import materialize_for_join, save

# A pair at a similarity of 0.8 shares a band with probability 1 - (1 - 0.8**6)**15, above 98.9%.
BANDS = 15
HASHES_PER_BAND = 6
HOT_BUCKET_SIZE = 64

_MAX_TRACKED_PRODUCTS = 16


def _aggregate_minhashes(members: DataFrame) -> DataFrame:
    """Compute each invoice's `products` count, 128-bit `content` digest and LSH `bands`."""
    minhashes = [
        f"min(xxhash64({seed}, code))" for seed in range(BANDS * HASHES_PER_BAND)
    ]
    bands = (
        f"xxhash64({band}, {', '.join(minhashes[band::BANDS])})"
        for band in range(BANDS)
    )
    digests = (bit_xor(xxhash64(lit(salt), "stock_code")).alias(salt) for salt in "ab")
    return (
        members.withColumn("code", xxhash64("stock_code"))
        .groupBy("invoice_no")
        .agg(
            count("*").alias("products"),
            struct(*digests).alias("content"),
            array(*map(expr, bands)).alias("bands"),
        )
    )


def _compute_signatures(
    baskets: Baskets, min_products: int, block_size: int
) -> DataFrame:
    """Compute MinHash signatures for baskets with at least `min_products` products.

    A typical basket is smaller than its signature, so its rows are shuffled before aggregation.
    Large baskets are partially aggregated map-side instead.
    """
    members = baskets.members.join(baskets.sizes.for_join(), "invoice_no")
    members = members.filter(col("size") >= min_products)
    signatures = _aggregate_minhashes(
        repartition_for_fanout(members.filter(col("size") <= block_size), "invoice_no")
    )
    if baskets.largest <= block_size:
        return signatures
    return signatures.unionByName(
        _aggregate_minhashes(members.filter(col("size") > block_size))
    )


def _find_pairs_in_hot_buckets(
    baskets: Baskets, hot_members: DataFrame, threshold: Fraction, block_size: int
) -> DataFrame:
    """Find candidate pairs in hot LSH buckets without enumerating every pair.

    Hot buckets occur when many baskets share the same popular products. With products ordered
    rarest first, two similar baskets must have overlapping prefixes (the prefix filter of Xiao et
    al., 2008), which rules out baskets that share only the popular products.
    """
    invoices = materialize_for_join(hot_members.select("item.*").distinct())
    items = baskets.members.join(invoices, "invoice_no")
    items = items.join(baskets.products.for_join(), "stock_code")
    ranked = with_running_totals(
        items, ["invoice_no"], ["baskets", "stock_code"], place=lit(1)
    )

    # To avoid duplicates, a pair is skipped if it also shares an earlier band or product.
    def collect_preceding(column: str, order_by: str, max_rows: int) -> Column:
        window = (
            Window.partitionBy("invoice_no")
            .orderBy(order_by)
            .rowsBetween(-max_rows, -1)
        )
        return collect_list(column).over(window)

    def build_prefix_index(overlap: Fraction, side: str) -> DataFrame:
        suffix_length = col("products") - col("place") + 1
        in_prefix = (
            suffix_length * overlap.denominator >= col("products") * overlap.numerator
        )
        rarer_codes = collect_preceding(
            "stock_code", "place", _MAX_TRACKED_PRODUCTS
        ).alias(f"{side}_codes")
        prefix_codes = ranked.filter(in_prefix).select(
            "invoice_no", "stock_code", rarer_codes
        )
        bands = hot_members.select("item.invoice_no", "group", col("item").alias(side))
        bands = bands.withColumn(
            f"{side}_bands", collect_preceding("group", "group", BANDS)
        )
        return save(bands.join(prefix_codes, "invoice_no").drop("invoice_no")).rows

    low_index = build_prefix_index(2 * threshold / (1 + threshold), "low")
    high_index = build_prefix_index(threshold, "high")
    return (
        tiled_join(low_index, high_index, ["group", "stock_code"], block_size)
        .filter("low < high")
        .filter("NOT arrays_overlap(low_bands, high_bands)")
        .filter("NOT arrays_overlap(low_codes, high_codes)")
        .select("low", "high")
    )


def _find_candidate_pairs(
    baskets: Baskets,
    distinct_baskets: DataFrame,
    threshold: Fraction,
    crowd_size: int,
    block_size: int,
) -> DataFrame:
    """Find pairs (`low`, `high`) of distinct baskets that share a band and are close in size."""
    basket = struct("products", "invoice_no").alias("item")
    banded = distinct_baskets.select(explode("bands").alias("group"), basket)
    shared_buckets = save(
        banded.groupBy("group").count().filter("count > 1"), fullest=F.max("count")
    )
    members = banded.join(shared_buckets.for_join(), "group")

    is_hot_bucket = col("count") > crowd_size
    pairs = tiled_pairs(members.filter(~is_hot_bucket), None, crowd_size).drop("group")
    if (shared_buckets.figures["fullest"] or 0) > crowd_size:
        hot_members = save(members.filter(is_hot_bucket)).rows
        pairs = pairs.unionByName(
            _find_pairs_in_hot_buckets(baskets, hot_members, threshold, block_size)
        )
    low_size = col("low.products")
    high_size = col("high.products")
    return pairs.filter(
        low_size * threshold.denominator >= high_size * threshold.numerator
    ).distinct()


def _verify_candidates(
    baskets: Baskets, candidates: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep the candidate pairs whose exact Jaccard similarity is at least `threshold`."""
    pairs = candidates.select(
        col("low.invoice_no").alias("low"),
        col("high.invoice_no").alias("high"),
        (col("low.products") + col("high.products")).alias("listed"),
    )
    intersection_size = col("shared_products")
    union_size = col("listed") - col("shared_products")
    return (
        baskets.members.toDF("low", "stock_code")
        .join(materialize_for_join(pairs), "low")
        .join(baskets.members.toDF("high", "stock_code"), ["high", "stock_code"])
        .groupBy("low", "high", "listed")
        .agg(count("*").alias("shared_products"))
        .filter(
            intersection_size * threshold.denominator
            >= union_size * threshold.numerator
        )
        .select(
            "low",
            "high",
            intersection_size,
            (intersection_size / union_size).alias("similarity"),
        )
    )


def find_similar_baskets(
    baskets: Baskets,
    threshold: Fraction = Fraction(4, 5),
    min_products: int = 8,
    crowd_size: int = HOT_BUCKET_SIZE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find pairs of invoices whose products have a Jaccard similarity of at least `threshold`.

    Returns `invoice_a` < `invoice_b` with their exact `shared_products` and `similarity`. Identical
    baskets are always found. For other pairs, the false negative rate is about 1% at a similarity
    of 0.8, and falls as similarity rises. Identical baskets are deduplicated before comparison and
    represented by their lowest invoice number.
    """
    signatures = save(_compute_signatures(baskets, min_products, block_size)).rows
    distinct_baskets = save(
        signatures.groupBy("content", "products", "bands").agg(
            F.min("invoice_no").alias("invoice_no"), count("*").alias("size")
        ),
        most_copies=F.max("size"),
    )
    duplicate_groups = distinct_baskets.rows.filter(col("size") > 1).withColumnRenamed(
        "invoice_no", "group"
    )
    duplicate_groups = materialize_for_join(duplicate_groups.drop("bands"))
    duplicates = save(
        signatures.join(duplicate_groups, ["content", "products"]).select(
            "group", col("invoice_no").alias("item")
        )
    )

    large_groups = None
    if (distinct_baskets.figures["most_copies"] or 0) > block_size:
        large_groups = duplicate_groups.filter(col("size") > block_size).select(
            "group", "size"
        )
    identical_pairs = (
        tiled_pairs(duplicates.rows, large_groups, block_size)
        .join(duplicate_groups, "group")
        .select("low", "high", col("products").alias("shared_products"))
        .withColumn("similarity", lit(1.0))
    )

    candidates = _find_candidate_pairs(
        baskets, distinct_baskets.rows, threshold, crowd_size, block_size
    )
    similar_pairs = _verify_candidates(baskets, candidates, threshold)
    for side in ("low", "high"):
        duplicate_lookup = duplicates.for_join().toDF(side, "copy")
        expanded = repartition_for_fanout(similar_pairs, "low", "high").join(
            duplicate_lookup, side, "left"
        )
        similar_pairs = expanded.withColumn(side, coalesce("copy", side)).drop("copy")

    return identical_pairs.unionByName(similar_pairs).select(
        least("low", "high").alias("invoice_a"),
        greatest("low", "high").alias("invoice_b"),
        col("shared_products").cast("int"),
        "similarity",
    )
