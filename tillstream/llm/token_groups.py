"""Exact set similarity join using a token-group matrix (Li, Yu and Koudas, 2021).

Similar sets are partitioned into groups of bounded size. Each group stores the union of its tokens
as one row of the matrix. A set's overlap with that union is an upper bound on its overlap with any
member, so groups with too little overlap are pruned. The result does not depend on the grouping.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    greatest,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tillstream.llm.arrays import (
    lengths_to_offsets,
    find_sorted,
    offsets_to_parent_indices,
)
from tillstream.llm.frames import prepare_skew_join_side, stage
from tillstream.llm.tasks import ddl_to_arrow_schema, rows_to_columns

GROUP_SETS = 256
GROUP_TOKENS = 2**16

_GROUPS_PER_SHARD = 512
_TOKENS_PER_CHUNK = 4096
_LINKS_SCHEMA = "set_id bigint, partner bigint, n_links bigint"


def _with_prefixes(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Compute the `size`, `prefix` and `signature` of each set that could have a match.

    Prefix filtering: with tokens sorted by ascending frequency, similar sets share a prefix token.
    The signature is the MinHash of the remaining tokens, which is robust to small edits.
    """
    set_tokens = sets.selectExpr(
        "set_id", "size(tokens) AS size", "explode(tokens) AS token"
    )
    token_counts = prepare_skew_join_side(
        set_tokens.groupBy("token").count().filter("count > 1")
    )
    sort_key = struct("count", bitwise_not("token").alias("flipped"))
    return (
        set_tokens.join(token_counts, "token")
        .repartition("set_id")
        .groupBy("set_id", "size")
        .agg(sort_array(collect_list(sort_key))["flipped"].alias("ranked"))
        .withColumn(
            "reach",
            expr(f"int(size(ranked) - (size * {threshold_pct}L + 99) div 100) + 1"),
        )
        .filter("reach > 0")
        .selectExpr(
            "set_id",
            "size",
            "slice(ranked, 1, reach) AS prefix",
            "array_max(slice(ranked, reach, size)) AS signature",
        )
    )


def _build_groups(
    sets: DataFrame, threshold_pct: int, sets_per_group: int
) -> DataFrame:
    """Build the matrix: each `group` with its `members`, token `union` and `leading` prefix tokens.

    Sets are grouped by signature, and oversized groups are split by salting.
    """
    prefixed_sets = stage(_with_prefixes(sets, threshold_pct)).rows
    num_salts = ceil(
        greatest(count("*") / sets_per_group, F.sum("size") / GROUP_TOKENS)
    )
    skewed_signatures = prepare_skew_join_side(
        prefixed_sets.groupBy("signature")
        .agg(num_salts.alias("parts"))
        .filter("parts > 1")
    )
    salt = pmod(xxhash64("set_id"), coalesce("parts", lit(1)))
    return (
        prefixed_sets.join(skewed_signatures, "signature", "left")
        .join(sets, "set_id")
        .groupBy(xxhash64("signature", salt).alias("group"))
        .agg(
            collect_list(struct("set_id", "copies", "tokens")).alias("members"),
            array_distinct(flatten(collect_list("prefix"))).alias("leading"),
            count("*").alias("n_members"),
            F.min("size").alias("smallest"),
            F.max("size").alias("largest"),
        )
        .withColumn("union", sort_array(array_distinct(flatten("members.tokens"))))
    )


def _find_candidate_group_pairs(groups: DataFrame, threshold_pct: int) -> DataFrame:
    """Pair each `group` with the `visitor` groups whose members are probed against its union.

    Candidates must share a prefix token and have compatible set sizes. Tokens that appear in the
    prefixes of many groups are sharded to spread the join across tasks.
    """
    postings = groups.select(
        "group", "smallest", "largest", explode("leading").alias("token")
    )
    num_shards = ceil(col("count") / _GROUPS_PER_SHARD).alias("lanes")
    shard_counts = (
        postings.groupBy("token")
        .count()
        .filter("count > 1")
        .select("token", num_shards)
    )
    postings = postings.join(prepare_skew_join_side(shard_counts), "token")
    sharded_postings = postings.withColumn("lane", pmod("group", "lanes"))
    replicated_postings = postings.selectExpr(
        "token",
        "group AS visitor",
        "smallest AS least",
        "largest AS most",
        "explode(sequence(0, lanes - 1)) AS lane",
    )
    return (
        sharded_postings.join(replicated_postings, ["token", "lane"])
        .filter("visitor < group")
        .filter(
            f"100L * most >= {threshold_pct}L * smallest AND 100L * largest >= {threshold_pct}L * least"
        )
        .select("visitor", "group")
        .distinct()
        .union(groups.filter("n_members > 1").selectExpr("group AS visitor", "group"))
    )


class _SparseBlock(NamedTuple):
    """A sparse set-token matrix in coordinate format, restricted to one group's token union."""

    ids: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    rows: np.ndarray
    columns: np.ndarray

    def slab(self, start: int, width: int) -> np.ndarray:
        """Return `width` columns from `start` as a dense binary matrix."""
        in_range = (self.columns >= start) & (self.columns < start + width)
        matrix = np.zeros((len(self.ids), width), np.float32)
        matrix[self.rows[in_range], self.columns[in_range] - start] = 1
        return matrix


def _build_sparse_block(
    members: pa.StructArray, token_union: np.ndarray
) -> _SparseBlock:
    ids, copies, tokens = members.flatten()
    sizes = tokens.value_lengths().to_numpy().astype(np.int64)
    columns = find_sorted(token_union, tokens.flatten().to_numpy())
    rows = offsets_to_parent_indices(lengths_to_offsets(sizes))[columns >= 0]
    return _SparseBlock(
        ids.to_numpy(), copies.to_numpy(), sizes, rows, columns[columns >= 0]
    )


def _compute_link_matrix(
    queries: _SparseBlock, members: _SparseBlock, width: int, threshold_pct: int
) -> np.ndarray:
    """Return the query-member adjacency matrix, pruning queries by their overlap upper bound."""
    adjacency = np.zeros((len(queries.ids), len(members.ids)), bool)
    overlap_bounds = np.bincount(queries.rows, minlength=len(queries.ids))
    is_candidate = 100 * overlap_bounds >= threshold_pct * np.maximum(
        queries.sizes, members.sizes.min()
    )
    if is_candidate.any():
        overlaps = np.zeros((is_candidate.sum(), len(members.ids)))
        for start in range(0, width, _TOKENS_PER_CHUNK):
            chunk = start, min(_TOKENS_PER_CHUNK, width - start)
            overlaps += queries.slab(*chunk)[is_candidate] @ members.slab(*chunk).T
        union_sizes = queries.sizes[is_candidate, None] + members.sizes - overlaps
        adjacency[is_candidate] = 100 * overlaps >= threshold_pct * union_sizes
    return adjacency


def _label_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node in its connected component, given an edge list."""
    roots = np.arange(num_nodes)
    while (roots[left] != roots[right]).any():
        edge_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _compare_groups(
    query_sets: pa.Array,
    member_sets: pa.Array,
    token_union: pa.Array,
    threshold_pct: int,
) -> Iterator[tuple]:
    """Find links between two groups, or within one, and aggregate to one row per linked set."""
    queries, members = (
        _build_sparse_block(sets, token_union.to_numpy())
        for sets in (query_sets, member_sets)
    )
    adjacency = _compute_link_matrix(queries, members, len(token_union), threshold_pct)
    is_same_group = queries.ids[0] == members.ids[0]
    left, right = np.nonzero(np.triu(adjacency, 1) if is_same_group else adjacency)
    ids, nodes = np.unique(np.append(queries.ids, members.ids), return_inverse=True)
    endpoints = nodes[left], nodes[len(queries.ids) + right]
    weights = np.append(members.copies[right], queries.copies[left])
    link_counts = np.bincount(np.append(*endpoints), weights, len(ids)).astype(np.int64)
    root_ids = ids[_label_components(len(ids), *endpoints)]
    return zip(
        *(column[link_counts > 0].tolist() for column in (ids, root_ids, link_counts))
    )


def find_condensed_links(
    sets: DataFrame, threshold_pct: int, sets_per_group: int = GROUP_SETS
) -> DataFrame:
    """Link sets with Jaccard similarity of at least `threshold_pct`, without emitting every pair.

    Each input row has a `set_id`, distinct `tokens` and the number of `copies` it represents. The
    output edges from `set_id` to `partner` have the same connected components as the similarity
    graph. Summing a set's `n_links` gives the total copies of all sets linked to it.
    """
    groups = stage(_build_groups(sets, threshold_pct, sets_per_group)).rows
    arrow_schema = ddl_to_arrow_schema(_LINKS_SCHEMA)

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_pairs = ([cell.values for cell in row] for row in zip(*batch.columns))
            links = [
                link
                for pair in group_pairs
                for link in _compare_groups(*pair, threshold_pct)
            ]
            yield pa.record_batch(
                rows_to_columns(links, len(arrow_schema)), schema=arrow_schema
            )

    return (
        _find_candidate_group_pairs(groups, threshold_pct)
        .join(groups.selectExpr("group AS visitor", "members AS visitors"), "visitor")
        .join(groups, "group")
        .select("visitors", "members", "union")
        .mapInArrow(compare_batches, _LINKS_SCHEMA)
    )
