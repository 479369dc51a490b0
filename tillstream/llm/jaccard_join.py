"""Cluster near-duplicate documents with an exact Jaccard similarity join on word shingles."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, first, lit
from xxhash import xxh3_128_digest

from tillstream.llm.arrays import rolling_hashes, hash_to_buckets, word_hashes
from tillstream.llm.exchange import PACK_SCHEMA, Exchange
from tillstream.llm.frames import prepare_skew_join_side, stage
from tillstream.llm.occurrences import (
    OCCURRENCE_DTYPE,
    estimate_bucket_count,
    flag_duplicate_occurrences,
    encode_texts_as_bytes,
)
from tillstream.llm.tasks import map_texts
from tillstream.llm.token_groups import GROUP_SETS, find_condensed_links
from tillstream.operators.graphs import connected_components

_SHINGLE_COUNT_DTYPE = np.dtype(
    [("doc_id", "i8"), ("n_shingles", "i4"), ("n_shared", "i4"), ("bucket", "u4")]
)


def _shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text."""
    words, offsets = word_hashes([text.lower() for text in texts])
    shingles = rolling_hashes(words, width)
    shingle_sets = []
    for start, stop in pairwise(offsets.tolist()):
        if stop - start < width:
            shingle_sets.append(rolling_hashes(words[start:stop], max(stop - start, 1)))
        else:
            sorted_hashes = np.sort(shingles[start : stop - width + 1])
            shingle_sets.append(
                sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]
            )
    return shingle_sets


def _sum_by_doc_id(doc_ids: np.ndarray, *counts: np.ndarray) -> list[np.ndarray]:
    unique_ids, doc_indices = np.unique(doc_ids, return_inverse=True)
    return [
        unique_ids,
        *(np.bincount(doc_indices, count).astype(np.int64) for count in counts),
    ]


def _count_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Count each document's shingles and how many of them also occur in another document.

    Documents without shingles are omitted.
    """
    num_buckets = estimate_bucket_count(texts)
    doc_exchange = Exchange(_SHINGLE_COUNT_DTYPE, num_buckets)

    def extract_occurrences(
        doc_ids: np.ndarray, encoded_texts: list[bytes]
    ) -> np.ndarray:
        shingle_sets = _shingle_sets(encoded_texts, width)
        occurrences = np.zeros(sum(map(len, shingle_sets)), OCCURRENCE_DTYPE)
        occurrences["fingerprint"] = np.concatenate(shingle_sets)
        occurrences["bucket"] = hash_to_buckets(occurrences["fingerprint"], num_buckets)
        occurrences["doc_id"] = np.repeat(doc_ids, [*map(len, shingle_sets)])
        return occurrences

    def pack_partial_counts(occurrences: np.ndarray) -> Sequence:
        sums = _sum_by_doc_id(
            occurrences["doc_id"], np.ones(len(occurrences)), occurrences["shared"]
        )
        return doc_exchange.pack(
            np.rec.fromarrays(
                [*sums, hash_to_buckets(sums[0], num_buckets)], _SHINGLE_COUNT_DTYPE
            )
        )

    def sum_partial_counts(chunks: Iterator[np.ndarray]) -> Iterator[Sequence]:
        counts = np.concatenate(list(chunks))
        yield _sum_by_doc_id(counts["doc_id"], counts["n_shingles"], counts["n_shared"])

    packed_counts = flag_duplicate_occurrences(
        texts, extract_occurrences, num_buckets, pack_partial_counts, PACK_SCHEMA
    )
    return doc_exchange.reduce(
        packed_counts,
        sum_partial_counts,
        "doc_id bigint, n_shingles bigint, n_shared bigint",
    )


def _build_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Return each `doc_id` with its shingle set (`tokens`) and a `digest` for deduplicating sets."""

    def shingle_batch(doc_ids: pa.Array, encoded_texts: pa.Array) -> Sequence:
        shingle_sets = [
            tokens.view(np.int64)
            for tokens in _shingle_sets(encoded_texts.to_pylist(), width)
        ]
        return doc_ids, [*map(xxh3_128_digest, shingle_sets)], shingle_sets

    return map_texts(
        texts, shingle_batch, "doc_id bigint, digest binary, tokens array<bigint>"
    )


def _assign_components(links: DataFrame) -> DataFrame:
    """Return each linked `set_id` with its `n_links` and `component_id`, the smallest reachable set id."""
    aggregations = F.min("partner").alias("node"), F.sum("n_links").alias("n_links")
    linked_sets = stage(links.groupBy("set_id").agg(*aggregations))
    # Contract each set into its smallest neighbour, leaving few edges for connected components.
    nodes = prepare_skew_join_side(linked_sets).select("set_id", "node")
    edges = (
        links.join(nodes.toDF("set_id", "a"), "set_id")
        .join(nodes.toDF("partner", "b"), "partner")
        .filter("a != b")
        .select("a", "b")
        .distinct()
    )
    components = stage(connected_components(edges)).rows
    min_nodes = prepare_skew_join_side(
        components.groupBy("component").agg(F.min("node").alias("least"))
    )
    return linked_sets.rows.join(
        components.join(min_nodes, "component"), "node", "left"
    ).select("set_id", "n_links", coalesce("least", "node").alias("component_id"))


def cluster_by_jaccard(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    group_sets: int = GROUP_SETS,
) -> DataFrame:
    """Cluster near duplicates, returning `n_shingles`, `component_id` and `n_links` per `doc_id`.

    Each document becomes a set of shingles of `shingle_words` words, with A-Z lowercased; a shorter
    text is a single shingle. Two documents are linked if their Jaccard similarity is at least
    `percent` / 100, and each connected component is identified by its smallest document id. The
    join is exact for any value of `group_sets`.

    Documents that share too few shingles with the entire corpus to reach the threshold are pruned
    first, and identical sets are deduplicated before the join. The remaining sets are compared
    using the matrix in `token_groups`.

    Null or blank texts have no shingles or links. Texts are never truncated. Rows with a null id
    are dropped, and duplicate ids keep the maximum text. Other columns are ignored. Empty input
    produces empty output.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must lie between 1 and 100")
    texts = encode_texts_as_bytes(docs)
    shingle_counts = stage(_count_shingles(texts, shingle_words)).rows
    candidate_ids = shingle_counts.filter(
        f"100 * n_shared >= {percent} * n_shingles"
    ).select("doc_id")
    candidates = texts.join(
        prepare_skew_join_side(candidate_ids), "doc_id", "left_semi"
    )
    doc_shingles = stage(_build_shingle_sets(candidates, shingle_words)).rows
    unique_sets = stage(
        doc_shingles.groupBy("digest").agg(
            F.min("doc_id").alias("set_id"),
            F.count("*").alias("copies"),
            first("tokens").alias("tokens"),
        )
    ).rows
    links = stage(find_condensed_links(unique_sets, percent, group_sets)).rows
    set_clusters = unique_sets.join(
        _assign_components(links), "set_id", "left"
    ).selectExpr(
        "digest",
        "coalesce(component_id, set_id) AS component_id",
        "coalesce(n_links, 0) + copies - 1 AS n_links",
    )
    doc_clusters = (
        doc_shingles.select("doc_id", "digest")
        .join(prepare_skew_join_side(set_clusters), "digest")
        .drop("digest")
    )
    return (
        texts.select("doc_id")
        .unionByName(shingle_counts.drop("n_shared"), allowMissingColumns=True)
        .unionByName(doc_clusters, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            coalesce(F.max("n_shingles"), lit(0)).alias("n_shingles"),
            coalesce(F.max("component_id"), "doc_id").alias("component_id"),
            coalesce(F.max("n_links"), lit(0)).alias("n_links"),
        )
    )
