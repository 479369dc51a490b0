"""Test threshold-based top-k search against a brute-force sort of all scores."""

import math
import random

import pytest

from tests.llm.support import assert_same_as_sql, collect_by_id, make_df
from tillstream.llm import queries, statements
from tillstream.llm.top_k import quantize, top_inner_products

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(vectors, k):
    for query_id, query in vectors.items():
        candidates = (item for item in vectors.items() if item[0] != query_id)
        scores = sorted(
            (-sum(map(int.__mul__, query, vector)), key) for key, vector in candidates
        )
        for rank, (score, vec_id) in enumerate(scores[:k], 1):
            yield query_id, rank, vec_id, -score


def make_tied_vectors():
    rng = random.Random(0)
    vectors = [[rng.randint(-3, 3) for _ in range(7)] for _ in range(150)]
    vectors += [vectors[0]] * 70 + [
        [0] * 7,
        [],
        [5],
        [1] * 9,
        [2**29 + 1, 3],
        [2**29 + 3, -1],
    ]
    return dict(zip(rng.sample(range(-99, 999), len(vectors)), vectors))


@pytest.mark.parametrize(
    ("vectors", "lists", "tile_rows"),
    [
        (make_tied_vectors(), 2, 4096),
        (make_tied_vectors(), 3, 40),
        ({1: [-1], 2: [4], 3: [2]}, 2, 1),
        ({}, 2, 9),
    ],
)
def test_search_is_exact_with_ties_duplicates_and_small_inputs(
    spark, vectors, lists, tile_rows
):
    vectors_df = make_df(spark, vectors.items(), VECTOR_SCHEMA)
    result = top_inner_products(
        vectors_df, vectors_df, k=5, lists=lists, tile_rows=tile_rows
    )
    assert sorted(map(tuple, result.collect())) == sorted(brute_force_top_k(vectors, 5))


def test_quantize_keeps_only_finite_vectors(spark):
    rows = [
        (1, [0.5, -0.001]),
        (1, [0.5, -0.001]),
        (2, None),
        (3, [None]),
        (4, [math.nan]),
    ]
    rows += [(5, [-math.inf]), (6, []), (7, [1e30]), (None, [1.0])]
    embeddings = make_df(spark, rows, "vec_id bigint, embedding array<float>")
    assert collect_by_id(quantize(embeddings)) == {1: ([128, -1],), 6: ([],)}


def test_query_matches_reference_sql(spark, generated):
    result = queries.top_k_search(spark, generated)
    assert_same_as_sql(result, statements.TOP_INNER_PRODUCTS, generated, "embeddings")
