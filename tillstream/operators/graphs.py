"""Connected components and PageRank on undirected edges between nodes `a` and `b`."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    expr,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from tillstream.session import tuned
from tillstream.storage.scratch import MaterializedRows, save

_NODE_STATE_COLUMNS = ("score", "before", "strength")
_CHECKPOINT_INTERVAL = 6
# Lets the iterations in one plan reuse the same generated code, so it is compiled only once.
_CODEGEN_REUSE_SETTINGS = {"spark.sql.codegen.useIdInClassName": "false"}


def _symmetrize_edges(edges: DataFrame, *extra_columns: str) -> DataFrame:
    directions = (
        struct(col(x).alias("node"), col(y).alias("other")) for x, y in ("ab", "ba")
    )
    return edges.select(inline(array(*directions)), *extra_columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` in the edge list with its `component`, identified by a member node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each iteration merges every node
    into the node with the lowest hash among itself and its neighbours. This is expected to remove
    a constant fraction of the nodes, so even a long chain takes only O(log n) iterations.
    """
    mappings: list[MaterializedRows] = []
    remaining_edges = save(edges.select("a", "b"))
    while remaining_edges.count or not mappings:
        hashed_endpoints = (
            struct(
                xxhash64(end, lit(len(mappings))).alias("lot"), col(end).alias("name")
            )
            for end in ("node", "other")
        )
        representative = F.min(least(*hashed_endpoints))["name"].alias("component")
        mappings.append(
            save(
                _symmetrize_edges(remaining_edges.rows)
                .groupBy("node")
                .agg(representative)
            )
        )
        latest_mapping = mappings[-1].for_join()
        remaining_edges = save(
            remaining_edges.rows.join(latest_mapping.toDF("a", "into_a"), "a")
            .join(latest_mapping.toDF("b", "into_b"), "b")
            .filter(col("into_a") != col("into_b"))
            .selectExpr("least(into_a, into_b) AS a", "greatest(into_a, into_b) AS b")
            .distinct()
        )

    components = mappings[0].rows
    for mapping in mappings[1:]:
        joined = components.join(
            mapping.for_join().toDF("component", "next"), "component", "left"
        )
        components = joined.select(
            "node", coalesce("next", "component").alias("component")
        )
    return components


def _run_page_rank_step(
    edges: DataFrame, state: DataFrame, base_score: float, damping: float
) -> DataFrame:
    """Run one power iteration and return each node's state with its unaccelerated `plain` score.

    A zero-weight self-loop passes each node's own state through the aggregation, so an iteration
    needs only one join. Contributions to high-degree nodes are summed before the shuffle.
    """
    incoming_score = expr("sum(score * weight / strength)")
    state_exprs = (
        f"max(if(weight = 0, {name}, NULL)) AS {name}" for name in _NODE_STATE_COLUMNS
    )
    return (
        edges.join(state, "node")
        .groupBy(col("other").alias("node"))
        .agg(
            (base_score + damping * incoming_score).alias("plain"),
            *map(expr, state_exprs),
        )
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return each `node` with its `link_count` and weighted PageRank `score`. Scores sum to 1.

    Iterates until the relative error of every score is at most `tolerance`. This holds once a
    power iteration would change no score by more than `tolerance` times the base (teleport) score.
    Because the graph is undirected, Chebyshev acceleration applies: each iteration reduces the
    error by 44%, compared with the 15% that plain power iteration guarantees.
    """
    directed_edges = save(_symmetrize_edges(edges, "weight")).rows
    degree_exprs = F.count("*").alias("link_count"), F.sum("weight").alias("strength")
    nodes = save(
        directed_edges.groupBy("node").agg(*degree_exprs), strength=F.sum("strength")
    )
    directed_edges = directed_edges.unionByName(
        nodes.rows.selectExpr("node", "node AS other", "0 AS weight")
    )

    base_score = (1 - damping) / max(nodes.count, 1)
    initial_score = base_score + damping * col("strength") / (
        nodes.figures["strength"] or 1
    )
    state = nodes.rows.select(
        "node", "strength", initial_score.alias("score"), initial_score.alias("before")
    )
    chebyshev_weight = 1.0
    for iteration in count(1):
        join_state = broadcast(state) if nodes.is_small else state
        state = _run_page_rank_step(
            directed_edges, join_state, base_score, damping
        ).selectExpr(
            "node",
            "strength",
            "plain",
            "abs(plain - score) AS change",
            "score AS before",
            f"before + {chebyshev_weight}D * (plain - before) AS score",
        )
        chebyshev_weight = 1 / (
            1 - damping**2 * (2 if iteration == 1 else chebyshev_weight) / 4
        )
        # Checkpoint non-broadcast state every iteration so the join can split skewed partitions.
        if iteration % _CHECKPOINT_INTERVAL == 0 or not nodes.is_small:
            with tuned(edges.sparkSession, _CODEGEN_REUSE_SETTINGS):
                checkpoint = save(state, change=F.max("change"))
            state = checkpoint.rows
            if (checkpoint.figures["change"] or 0) <= tolerance * base_score:
                break
    scores = state.select("node", col("plain").alias("score"))
    return nodes.rows.join(scores, "node").select("node", "link_count", "score")
