"""Test that skew-handling operators match brute-force results on every code path."""

import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate, combinations

import pytest
from pyspark.sql.functions import col, collect_list, desc, explode, lit, sort_array

from tests.compare import assert_same_rows, exact_page_rank, collect_rows
from tillstream.jobs.keyed_stats import pairs_from_list
from tillstream.operators.asof import asof_join
from tillstream.operators.baskets import Baskets
from tillstream.operators.combine import Combiner, combine_per_key
from tillstream.operators.graphs import connected_components, page_rank
from tillstream.operators.itemsets import find_frequent_itemsets
from tillstream.operators.running import with_running_totals
from tillstream.operators.similarity import find_similar_baskets
from tillstream.storage import scratch


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Disable broadcast joins and partition coalescing to simulate a large dataset."""
    monkeypatch.setattr(scratch, "BROADCAST_LIMIT_BYTES", -1)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield spark
    for name in settings:
        spark.conf.unset(name)


def make_baskets(spark, basket_items):
    rows = [
        (f"{i:04d}", code) for i, codes in enumerate(basket_items) for code in codes
    ]
    return Baskets(spark.createDataFrame(rows, "invoice_no string, stock_code string"))


def random_baskets(seed, sizes, products):
    rng = random.Random(seed)
    return [
        sorted(f"P{code}" for code in rng.sample(range(products), size))
        for size in sizes
    ]


def test_running_totals_accumulate_across_range_partitions(as_if_large):
    rng = random.Random(7)
    group_sizes = {"hot": 900, "b": 40, "z": 1}
    amounts = {
        name: [rng.randint(-5, 5) for _ in range(size)]
        for name, size in group_sizes.items()
    }
    expected = [
        (group, -row_number, amount, total, row_number)
        for group, values in amounts.items()
        for row_number, (amount, total) in enumerate(zip(values, accumulate(values)), 1)
    ]
    df = as_if_large.createDataFrame(
        [row[:3] for row in expected], "g string, o int, x int"
    )
    totals_df = with_running_totals(
        df, ["g"], [desc("o")], total=col("x"), place=lit(1)
    )
    assert_same_rows(totals_df, expected)


@pytest.mark.parametrize("span", [1, 50])
def test_asof_join_matches_latest_event(as_if_large, span):
    rng = random.Random(8)

    def make_random_rows(count):
        return [(rng.choice("aaaabc"), rng.randint(-300, 300), n) for n in range(count)]

    rows = [*make_random_rows(400), ("d", 0, 400), (None, 0, 401)]
    events = [*make_random_rows(150), (None, 0, 150)]
    expected = []
    for key, time, row_id in rows:
        candidates = [
            event[1:]
            for event in events
            if key and event[0] == key and event[1] <= time
        ]
        expected.append((row_id, *max(candidates, default=(None, None))))

    schema = "k string, t long, n int"
    left_df, right_df = (
        as_if_large.createDataFrame(side, schema) for side in (rows, events)
    )
    joined_df = asof_join(left_df, right_df, ["k"], "t", col("n"), span)
    assert_same_rows(joined_df.select("n", "latest.*"), expected)


@pytest.mark.parametrize(
    ("min_shared", "block_size"), [(1, 7), (3, 7), (5, 25), (3, 1000)]
)
def test_pair_counts_are_exact_with_large_baskets(as_if_large, min_shared, block_size):
    sizes = [60, 60, 45, 30, 20, 20, 12, 8] + [1, 2, 3, 5, 7] * 20
    basket_items = random_baskets(9, sizes, products=60)
    item_counts = Counter(code for codes in basket_items for code in codes)
    pair_counts = Counter(
        pair for codes in basket_items for pair in combinations(codes, 2)
    )
    expected = [
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= min_shared
    ]
    actual_df = make_baskets(as_if_large, basket_items).pair_counts(
        min_shared, block_size
    )
    assert_same_rows(actual_df, expected)


def test_pair_counts_avoid_quadratic_blowup_on_huge_baskets(spark):
    products_df = spark.range(300_000).select(
        col("id").cast("string").alias("stock_code")
    )
    huge_baskets_df = products_df.withColumn(
        "invoice_no", explode(lit(["huge", "its copy"]))
    )
    single_item_baskets_df = products_df.withColumn("invoice_no", col("stock_code"))
    small_basket_df = spark.createDataFrame(
        [("1", "small"), ("2", "small")], huge_baskets_df.schema
    )
    baskets = Baskets(
        huge_baskets_df.union(single_item_baskets_df).union(small_basket_df)
    )
    assert collect_rows(baskets.pair_counts(3)) == [("1", "2", 3, 4, 4)]


def test_frequent_itemsets_match_brute_force(as_if_large):
    basket_items = random_baskets(10, [1, 2, 3, 4, 6] * 20, products=9)
    support_counts = Counter(
        itemset
        for codes in basket_items
        for size in range(2, 7)
        for itemset in combinations(codes, size)
    )
    expected = [
        (list(itemset), count)
        for itemset, count in support_counts.items()
        if count >= 5
    ]
    assert max(len(itemset) for itemset, _ in expected) >= 4
    assert_same_rows(
        find_frequent_itemsets(make_baskets(as_if_large, basket_items), 5), expected
    )


@pytest.mark.parametrize(
    "limits", [{}, {"crowd_size": 1, "block_size": 3}, {"block_size": 9}], ids=str
)
def test_similar_baskets_match_brute_force(as_if_large, limits):
    rng = random.Random(11)
    basket_items = random_baskets(12, [7, 8, 8, 9, 10, 12, 20, 40] * 3, products=80)
    for codes in basket_items[:] * 4:
        sampled_codes = rng.sample(codes, len(codes) - rng.randrange(3))
        basket_items.append(sampled_codes + [f"X{rng.randrange(4)}"] * rng.randrange(2))
    basket_items += [basket_items[1]] * 9

    expected = set()
    for (i, a), (j, b) in combinations(enumerate(map(set, basket_items)), 2):
        if min(len(a), len(b)) >= 8 and Fraction(len(a & b), len(a | b)) >= Fraction(
            4, 5
        ):
            expected.add((f"{i:04d}", f"{j:04d}", len(a & b), len(a & b) / len(a | b)))
    actual = collect_rows(
        find_similar_baskets(make_baskets(as_if_large, basket_items), **limits)
    )
    false_negatives = expected - set(actual)
    assert len(set(actual)) == len(actual) and set(actual) <= expected
    assert len(false_negatives) <= 0.02 * len(expected) and all(
        pair[3] < 1 for pair in false_negatives
    )


def test_connected_components_of_long_chain_star_and_pair(spark):
    node_groups = [range(300), range(1000, 1200), range(2000, 2002)]
    edges = [
        *zip(node_groups[0], node_groups[0][1:]),
        *((1000, leaf) for leaf in node_groups[1][1:]),
        (2001, 2000),
    ]
    components_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    members_df = components_df.groupBy("component").agg(
        sort_array(collect_list("node"))
    )
    assert sorted(nodes for _, nodes in collect_rows(members_df)) == [
        list(group) for group in node_groups
    ]


def test_page_rank_converges_on_slowly_mixing_graphs(as_if_large):
    chain = [(node, node + 1, 3 + node**3) for node in range(30)]
    star = [(100, leaf, 3) for leaf in range(101, 160)]
    edges = [*chain, *star, (200, 201, 5000)]
    ranks_df = page_rank(
        as_if_large.createDataFrame(edges, "a int, b int, weight long")
    )
    assert {row[0]: row[1:] for row in collect_rows(ranks_df)} == exact_page_rank(edges)


@pytest.mark.parametrize("max_keys", [2, 1000])
def test_combiner_aggregates_each_value_exactly_once(spark, max_keys):
    rng = random.Random(13)
    pairs = [
        (rng.choice([None, "", "a", "a", "a", "A"]), rng.choice([None, 1, 2**62]))
        for _ in range(500)
    ]
    count_combiner = Combiner(
        start=Counter,
        add=lambda acc, value: acc + Counter([value]),
        merge=lambda left, right: left + right,
        finish=lambda acc: (acc[None], acc[2**62]),
        output="nulls int, huge int",
    )
    combined_df = combine_per_key(
        pairs_from_list(spark, pairs), "k", "v", count_combiner, max_keys
    )
    keys = {key for key, _ in pairs}
    assert_same_rows(
        combined_df,
        [(k, pairs.count((k, None)), pairs.count((k, 2**62))) for k in keys],
    )
