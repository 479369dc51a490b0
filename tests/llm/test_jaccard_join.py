"""Test the Jaccard join against a brute-force all-pairs comparison."""

import random

import pytest

from tests.llm.support import assert_same_as_sql, collect_by_id, make_df, random_words
from tillstream.llm import queries, statements
from tillstream.llm.jaccard_join import cluster_by_jaccard


def brute_force_jaccard_join(texts, width=5, percent=80):
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
    adjacency = {
        a: [
            b
            for b, y in shingles.items()
            if a != b and x and 100 * len(x & y) >= percent * len(x | y)
        ]
        for a, x in shingles.items()
    }
    components = {}
    for root in sorted(shingles):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = root
                stack += adjacency[node]
    return {
        doc_id: (len(shingles[doc_id]), components[doc_id], len(adjacency[doc_id]))
        for doc_id in shingles
    }


def make_corpus():
    rng = random.Random(1)
    base = random_words(1, 120)
    long_chain = random_words(2, 600)
    boilerplate = random_words(3, 60)
    texts = [
        [word if rng.random() > 0.012 else rng.choice("abc") for word in base]
        for _ in range(200)
    ]
    texts += [long_chain[start : start + 100] for start in range(0, 500, 8)]
    texts += [boilerplate + random_words(100 + n, n) for n in range(25)]
    texts += [random_words(200 + n, 60 + n, vocabulary=2) for n in range(40)]
    texts += [
        random_words(4, 104),
        random_words(4, 84),
        random_words(5, 104),
        random_words(5, 83),
    ]
    texts += [random_words(6, 60_000), random_words(6, 55_000)]
    doc_texts = [*map(" ".join, texts), None, None, "", " \t\n"]
    doc_texts += ["a B", "A\x0b\x0cb", "a\xa0b", "É", "é"]
    return dict(zip(rng.sample(range(-500, 10**12), len(doc_texts)), doc_texts))


@pytest.mark.parametrize(
    ("width", "percent", "group_sets"), [(5, 80, 256), (5, 80, 7), (2, 50, 1)]
)
def test_clusters_and_degrees_match_brute_force_for_any_group_size(
    spark, width, percent, group_sets
):
    texts = make_corpus()
    rows = [*texts.items(), *list(texts.items())[:3], (None, "a b")]
    clusters = cluster_by_jaccard(make_df(spark, rows), width, percent, group_sets)
    assert collect_by_id(clusters) == brute_force_jaccard_join(texts, width, percent)


@pytest.mark.parametrize("texts", [{}, {1: None, 2: "alone"}])
def test_unmatched_documents_form_singleton_clusters(spark, texts):
    assert collect_by_id(
        cluster_by_jaccard(make_df(spark, texts.items()))
    ) == brute_force_jaccard_join(texts)


def test_query_matches_reference_sql(spark, generated):
    result = queries.jaccard_join(spark, generated)
    assert_same_as_sql(result, statements.JACCARD_CLASSES, generated, "documents")
