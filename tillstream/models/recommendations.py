"""Recommend products a customer has not bought yet, and evaluate them on a holdout period.

A product's score is its popularity (the share of customers who bought it) plus, for each of the
customer's invoice lines, the confidence of the association rule from that line's product to this
one. Rules are mined from products that appear on the same invoice.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from tillstream.models.holdout import HOLDOUT_DAYS, epoch_day
from tillstream.operators.baskets import Baskets
from tillstream.operators.cleaning import is_known
from tillstream.operators.running import with_running_totals
from tillstream.operators.tiles import repartition_for_fanout
from tillstream.session import (
    get_shuffle_partitions,
    run_concurrently,
    scale_partitions_for_rows,
    tuned,
)
from tillstream.storage.scratch import MaterializedRows, materialize_for_join, save

MIN_SHARED_BASKETS = 3
MIN_CONFIDENCE = 0.1

_CUSTOMER_PRODUCT_KEYS = ["customer_id", "stock_code"]
_TOP_K_SHARDS = 256
# Many rules suggest the same product to a customer, and a task stores only their aggregate.
_SUGGESTIONS_PER_ROW = 8
# Lets a join on shard (`lane`) and product reuse data that is partitioned by shard alone.
_COPARTITIONED_JOIN_SETTINGS = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false"
}


@dataclass(frozen=True)
class RecommendationEvaluation:
    """Recommendations, their holdout hit count, and the hit count of a best-seller baseline."""

    picks: DataFrame
    hits: int
    baseline_hits: int


def _mine_association_rules(
    history: DataFrame, min_shared_baskets: int, min_confidence: float
) -> DataFrame:
    """Return rules with an antecedent (`bought`), a consequent (`stock_code`) and `confidence`."""
    directions = (
        struct(
            col(f"product_{antecedent}").alias("bought"),
            col(f"product_{consequent}").alias("stock_code"),
            (col("pair_baskets") / col(f"baskets_{antecedent}")).alias("confidence"),
        )
        for antecedent, consequent in ("ab", "ba")
    )
    rules = (
        Baskets(history)
        .pair_counts(min_shared_baskets)
        .select(inline(array(*directions)))
    )
    return rules.filter(col("confidence") >= min_confidence)


def _get_best_seller_candidates(
    customers: DataFrame, product_ranks: DataFrame, places: int
) -> DataFrame:
    """Return enough best sellers to give each customer `places` products they have not bought.

    A customer who bought n products needs only the top n + `places`, so the cost scales with the
    number of purchases rather than customers times products.
    """
    required_rank = explode(sequence(lit(1), col("count") + places)).alias("place")
    # Every customer joins to the top ranks, so salt those hot keys and replicate them per shard.
    num_shards = ceil(_TOP_K_SHARDS * places / greatest(col("place"), lit(places)))
    customer_ranks = customers.select("customer_id", required_rank)
    customer_ranks = customer_ranks.withColumn(
        "lane", pmod(xxhash64("customer_id"), num_shards)
    )
    replicated_ranks = product_ranks.withColumn(
        "lane", explode(sequence(lit(0), num_shards - 1))
    )
    return customer_ranks.join(replicated_ranks, ["place", "lane"]).select(
        *_CUSTOMER_PRODUCT_KEYS
    )


def _first(candidates: DataFrame, merit: str, places: int) -> DataFrame:
    rank_window = Window.partitionBy("customer_id").orderBy(desc(merit), "stock_code")
    ranked = candidates.withColumn("pick_no", row_number().over(rank_window))
    return ranked.filter(col("pick_no") <= places)


def _apply_association_rules(history: DataFrame, rules: MaterializedRows) -> DataFrame:
    """Return the `evidence` from each rule whose antecedent the customer has bought.

    Each customer's evidence stays in one partition, so it is aggregated before any shuffle. If the
    rules are too large to broadcast, each customer shard (`lane`) gets a copy of those it needs.
    """
    antecedents = history.withColumnRenamed("stock_code", "bought")
    if rules.is_small:
        matches = repartition_for_fanout(antecedents, "customer_id").join(
            rules.for_join(), "bought"
        )
    else:
        num_shards = get_shuffle_partitions(history.sparkSession)
        antecedents = antecedents.withColumn(
            "lane", pmod(F.hash("customer_id"), lit(num_shards))
        )
        shard_rules = (
            antecedents.select("lane", "bought").distinct().join(rules.rows, "bought")
        )
        # Partition by shard ID, since hash partitioning would put several shards in some tasks.
        partitioned_rules = shard_rules.repartitionById(num_shards, "lane").hint(
            "merge"
        )
        matches = antecedents.repartitionById(num_shards, "lane").join(
            partitioned_rules, ["lane", "bought"]
        )
    return matches.select(
        *_CUSTOMER_PRODUCT_KEYS, (col("lines") * col("confidence")).alias("evidence")
    )


def _generate_candidates(
    rules: MaterializedRows, purchases: MaterializedRows, places: int
) -> MaterializedRows:
    """Return candidate products each customer has not bought, with `score` and `buyers` count.

    Candidates are all rule matches plus the best sellers. No other product can outscore them.
    """
    spark = purchases.rows.sparkSession
    history = purchases.rows.filter("lines > 0")
    buyer_counts = history.groupBy("stock_code").agg(count("*").alias("buyers"))
    popularity_order = [desc("buyers"), "stock_code"]
    with scale_partitions_for_rows(spark, purchases.count):
        customers, product_ranks = run_concurrently(
            spark,
            lambda: save(history.groupBy("customer_id").count()),
            lambda: materialize_for_join(
                with_running_totals(buyer_counts, [], popularity_order, place=lit(1))
            ),
        )
    # Each rule matches once per buyer of its antecedent.
    antecedents = rules.rows.select(col("bought").alias("stock_code")).join(
        product_ranks, "stock_code"
    )
    num_suggestions = antecedents.agg(F.sum("buyers")).first()[0] or 0

    score = zeroifnull("evidence") + col("buyers") / customers.count
    estimated_rows = (
        num_suggestions // _SUGGESTIONS_PER_ROW
        + 2 * purchases.count
        + places * customers.count
    )
    with scale_partitions_for_rows(spark, estimated_rows), tuned(
        spark, _COPARTITIONED_JOIN_SETTINGS
    ):
        best_sellers = _get_best_seller_candidates(
            repartition_for_fanout(customers.rows, "customer_id"), product_ranks, places
        )
        return save(
            _apply_association_rules(history, rules)
            .unionByName(best_sellers, allowMissingColumns=True)
            .unionByName(history, allowMissingColumns=True)
            .groupBy(*_CUSTOMER_PRODUCT_KEYS)
            .agg(F.sum("evidence").alias("evidence"), count("lines").alias("owned"))
            .filter(col("owned") == 0)
            .join(product_ranks, "stock_code")
            .select(*_CUSTOMER_PRODUCT_KEYS, "buyers", F.round(score, 9).alias("score"))
        )


def recommend_products(
    lines: DataFrame,
    places: int = 10,
    holdout_days: int = HOLDOUT_DAYS,
    min_shared_baskets: int = MIN_SHARED_BASKETS,
    min_confidence: float = MIN_CONFIDENCE,
) -> RecommendationEvaluation:
    """Recommend the top `places` unpurchased products for each customer in the cleaned lines.

    The last `holdout_days` are used only to count hits; pass 0 to train on all data. A rule must
    reach `min_confidence` and have at least `min_shared_baskets` invoices with both products.
    """
    spark = lines.sparkSession
    valid_lines = lines.filter(is_known("stock_code")).withColumn(
        "day", epoch_day("invoice_date")
    )
    dated_lines = save(
        valid_lines.select(*_CUSTOMER_PRODUCT_KEYS, "invoice_no", "day"),
        last=F.max("day"),
    )
    in_history = col("day") <= (dated_lines.figures["last"] or 0) - holdout_days
    with scale_partitions_for_rows(spark, dated_lines.count):
        purchases = save(
            dated_lines.rows.groupBy(*_CUSTOMER_PRODUCT_KEYS).agg(
                count_if(in_history).alias("lines"),
                count_if(~in_history).alias("later_lines"),
            )
        )
    holdout_df = purchases.rows.filter("later_lines > 0")

    rules = save(
        _mine_association_rules(
            dated_lines.rows.filter(in_history), min_shared_baskets, min_confidence
        )
    )
    candidates = _generate_candidates(rules, purchases, places)
    with scale_partitions_for_rows(spark, candidates.count + purchases.count):
        recommendations = save(_first(candidates.rows, "score", places)).rows
        hits, baseline_hits = run_concurrently(
            spark,
            recommendations.join(holdout_df, _CUSTOMER_PRODUCT_KEYS, "left_semi").count,
            _first(candidates.rows, "buyers", places)
            .join(holdout_df, _CUSTOMER_PRODUCT_KEYS, "left_semi")
            .count,
        )
    return RecommendationEvaluation(
        recommendations.select("customer_id", "pick_no", "stock_code", "score"),
        hits,
        baseline_hits,
    )
