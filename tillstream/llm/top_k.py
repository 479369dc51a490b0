"""Exact top-k inner product search using the three-phase uniform threshold (TPUT) algorithm.

TPUT (Cao and Wang, 2004) finds the highest sums over several score lists. Here each list holds the
partial inner products for a subset of the dimensions. A sum can only reach a cutoff if some list
contributes at least cutoff / lists, so entries below that threshold are pruned before the shuffle.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from tillstream.llm.frames import prepare_skew_join_side, deduplicate_by_key, stage
from tillstream.llm.tasks import ddl_to_arrow_schema
from tillstream.storage.scratch import MaterializedRows

TILE_ROWS = 4096

_QUERY_BATCH_SIZE = 128
_MAX_SQUARED_NORM = 2.0**60
_NO_CUTOFF = -(2**61)


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize the `embedding` of each `vec_id` to an integer `vector` using floor(scale * x).

    Drops vectors that are null, contain a null or non-finite component, or could overflow a 64-bit
    score. Rows with a null id are also dropped, and the rest are deduplicated by id, keeping the
    greatest vector. Other columns are ignored.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    return (
        deduplicate_by_key(embeddings, "vec_id", "embedding")
        .filter(squared_norm < _MAX_SQUARED_NORM)
        .select("vec_id", transform(scaled, lambda x: floor(x)).alias("vector"))
    )


def _to_padded_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padding the shorter ones."""
    list_array = vectors.combine_chunks()
    lengths = list_array.value_lengths().to_numpy()
    matrix = np.zeros((len(list_array), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        list_array.flatten().to_numpy()
    )
    return matrix


def _compute_partial_scores(
    queries: np.ndarray, rows: np.ndarray, lists: int
) -> np.ndarray:
    """Compute partial scores indexed by (list, query, row), using floats when they are exact."""
    num_dims = min(queries.shape[1], rows.shape[1])
    score_bound = (
        num_dims * int(abs(queries).max(initial=0)) * int(abs(rows).max(initial=0))
    )
    dtype = np.float64 if score_bound < 2**53 else np.int64
    dim_slices = (slice(start, num_dims, lists) for start in range(lists))
    products = [
        queries[:, dims].astype(dtype) @ rows[:, dims].astype(dtype).T
        for dims in dim_slices
    ]
    return np.array(products, np.int64)


def _score_tiles(
    queries: MaterializedRows,
    rows: MaterializedRows,
    select: Callable,
    schema: str,
    lists: int,
    tile_rows: int,
) -> DataFrame:
    """Score every query block against every row block, filtering each tile with `select`."""
    num_query_blocks, num_row_blocks = (
        max(math.ceil(x.count / tile_rows), 1) for x in (queries, rows)
    )
    arrow_schema = ddl_to_arrow_schema(schema)

    def group_by_tile(
        side: MaterializedRows,
        key: str,
        hash_axis: tuple[str, int],
        replica_axis: tuple[str, int],
    ):
        block_id = (
            pmod(xxhash64(key), lit(hash_axis[1])).cast("int").alias(hash_axis[0])
        )
        replica_id = explode(sequence(lit(0), lit(replica_axis[1] - 1))).alias(
            replica_axis[0]
        )
        return side.rows.select("*", block_id, replica_id).groupBy(
            "query_block", "row_block"
        )

    def score_tile(query_table: pa.Table, vector_table: pa.Table) -> pa.Table:
        if not vector_table.num_rows:
            return arrow_schema.empty_table()
        vector_table = vector_table.sort_by("vec_id")
        vec_ids = vector_table["vec_id"].to_numpy()
        vectors = _to_padded_matrix(vector_table["vector"])
        results = []
        for start in range(0, query_table.num_rows, _QUERY_BATCH_SIZE):
            query_batch = query_table.slice(start, _QUERY_BATCH_SIZE)
            scores = _compute_partial_scores(
                _to_padded_matrix(query_batch["query"]), vectors, lists
            )
            results.append(
                pa.record_batch(
                    list(select(query_batch, vec_ids, scores)), schema=arrow_schema
                )
            )
        return pa.Table.from_batches(results, arrow_schema)

    axes = ("query_block", num_query_blocks), ("row_block", num_row_blocks)
    tiles = group_by_tile(queries, "query_id", *axes).cogroup(
        group_by_tile(rows, "vec_id", *axes[::-1])
    )
    return tiles.applyInArrow(score_tile, schema).filter("query_id != vec_id")


def _select_top_per_list(
    queries: pa.Table, vec_ids: np.ndarray, scores: np.ndarray, depth: int
) -> Sequence:
    """Return the rows in the top `depth` of any list, with their total scores."""
    depth = min(depth, len(vec_ids))
    cutoffs = np.partition(scores, -depth)[..., -depth, None]
    above, tied = scores > cutoffs, scores == cutoffs
    remaining_slots = depth - above.sum(-1, keepdims=True)
    query_idx, row_idx = np.nonzero(
        (above | tied & (tied.cumsum(-1) <= remaining_slots)).any(0)
    )
    return (
        queries["query_id"].to_numpy()[query_idx],
        vec_ids[row_idx],
        scores[:, query_idx, row_idx].sum(0),
    )


def _select_entries_above_threshold(
    queries: pa.Table, vec_ids: np.ndarray, scores: np.ndarray
) -> Sequence:
    """Return the entries that reach their row's required score divided by the number of lists."""
    cutoffs, cutoff_ids = (
        queries[name].to_numpy()[:, None] for name in ("cutoff", "last_id")
    )
    # A row with a larger id than the cutoff row would lose the tie-break, so it must score higher.
    required_scores = cutoffs + (vec_ids > cutoff_ids)
    thresholds = -(-required_scores // len(scores))
    entries = np.nonzero(scores >= thresholds)
    pairs = entries[1:]
    query_ids = queries["query_id"].to_numpy()[pairs[0]]
    return (
        query_ids,
        vec_ids[pairs[1]],
        scores[entries],
        thresholds[pairs],
        required_scores[pairs],
    )


def _select_top_k(scores: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = scores.select(
        "query_id", row_number().over(window).alias("rank"), "vec_id", "score"
    )
    return ranked.filter(col("rank") <= k)


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    lists: int = 2,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return the top `k` matches per query as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs must be in the format returned by `quantize`. Self-matches are excluded by id, and
    ties go to the smaller id. With fewer than `k` candidates all are returned, so empty input gives
    an empty result. Vectors may be empty or differ in length: missing components count as 0.
    """
    staged_queries = stage(queries.selectExpr("vec_id AS query_id", "vector AS query"))
    # Only the first k duplicates of a vector can rank, plus one in case the query is among them.
    duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    ranked_vectors = vectors.select("vec_id", "vector", duplicate_rank.alias("copy"))
    staged_vectors = stage(ranked_vectors.filter(col("copy") <= k + 1).drop("copy"))
    score_tiles = partial(_score_tiles, lists=lists, tile_rows=tile_rows)
    score_schema = "query_id bigint, vec_id bigint, score bigint"

    # Phase 1: use the k-th best score among the local top entries as a lower-bound cutoff.
    local_top = score_tiles(
        staged_queries,
        staged_vectors,
        partial(_select_top_per_list, depth=k + 1),
        score_schema,
    )
    kth_best = _select_top_k(local_top, k).filter(col("rank") == k)
    cutoffs = kth_best.selectExpr("query_id", "score AS cutoff", "vec_id AS last_id")
    defaults = {"cutoff": _NO_CUTOFF, "last_id": 0}
    queries_with_cutoffs = stage(
        staged_queries.rows.join(cutoffs, "query_id", "left").fillna(defaults)
    )

    # Phase 2: prune every tile by the cutoffs. Any partial score not emitted is below the threshold.
    entry_schema = f"{score_schema}, threshold bigint, needed bigint"
    candidates = (
        score_tiles(
            queries_with_cutoffs,
            staged_vectors,
            _select_entries_above_threshold,
            entry_schema,
        )
        .groupBy("query_id", "vec_id", "threshold", "needed")
        .agg(F.sum("score").alias("known"), (lists - count("*")).alias("unseen"))
        .filter("known + unseen * (threshold - 1) >= needed")
    )

    # Phase 3: compute exact scores for candidates with missing partial scores.
    dot_product = "aggregate(zip_with(query, vector, (a, b) -> nvl(a * b, 0)), 0L, (s, x) -> s + x)"
    exact_scores = (
        candidates.join(staged_vectors.rows, "vec_id")
        .join(prepare_skew_join_side(staged_queries), "query_id")
        .selectExpr(
            "query_id", "vec_id", f"if(unseen = 0, known, {dot_product}) AS score"
        )
    )
    return _select_top_k(exact_scores, k)
