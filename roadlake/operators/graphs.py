"""Graph algorithms implemented as iterative joins over an edge table with `source` and `target` columns.

Each iteration ends in a reliable checkpoint, so query plans stay short and a lost executor costs at
most one iteration. Only counts and sums are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from roadlake.functions.columns import salt
from roadlake.operators.frames import estimate_input_bytes, salted_lookup, union_by_name
from roadlake.sources.scratch import truncate_lineage, materialize

_HOPS_PER_CHECKPOINT = 4
_EDGE_BYTES_PER_TASK = 16 << 20


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` that has an edge to another node with `component`, the smallest node in its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, and a chain converges in a number
    of iterations logarithmic in its length.
    """
    parent_edges = edges.select(
        greatest("source", "target").alias("node"),
        least("source", "target").alias("parent"),
    )
    parent_edges = truncate_lineage(parent_edges.filter("node != parent").distinct())
    while not _is_star_forest(parent_edges):
        parent_edges = truncate_lineage(_small_star(_large_star(parent_edges)))
    roots = parent_edges.select(col("parent").alias("node"), "parent").distinct()
    return parent_edges.unionByName(roots).withColumnRenamed("parent", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent. The join is salted because a large component's root is a hot key."""
    grandparents = edges.groupBy(col("node").alias("parent")).agg(
        F.min("parent").alias("above")
    )
    joined = salted_lookup(edges, grandparents, ["parent"], salt("node"))
    return joined.select("node", coalesce("above", "parent").alias("parent")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent and attach its other parents to that one."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("least"))
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    joined = salted_lookup(edges, min_parents, ["node"], salt("parent"))
    return joined.select(child.alias("node"), col("least").alias("parent")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has degree 1."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), count("*").alias("links")
    )
    return degrees.filter("is_child = 1 AND links > 1").isEmpty()


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Run a fixed number of PageRank iterations over edges with a `weight`, returning `node` and `score`.

    Scores start uniform and sum to 1. A dangling node's score is redistributed across all nodes.
    """
    edges = materialize(edges)
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    nodes = edges.select(explode(array("source", "target")).alias("node")).distinct()
    transitions = edges.join(out_weights, "source").selectExpr(
        "source AS node", "target", "weight / outflow AS share"
    )
    # Zero-weight self-loops keep nodes with no incoming edges in the result.
    transitions = materialize(
        union_by_name(
            [transitions, nodes.selectExpr("node", "node AS target", "0D AS share")]
        )
    )
    num_nodes = nodes.count()
    scores = nodes.withColumn("score", lit(1 / max(num_nodes, 1)))
    with _prepartition_edges(transitions, "node") as transitions:
        for _ in range(iterations if num_nodes else 0):
            by_target = scores.join(transitions, "node").groupBy(
                col("target").alias("node")
            )
            contributions = truncate_lineage(
                by_target.agg(
                    (F.sum(col("score") * col("share")) * damping).alias("score")
                )
            )
            # Redistribute the teleport and dangling-node mass uniformly.
            residual_mass = 1 - contributions.agg(F.sum("score")).first()[0]
            scores = contributions.withColumn(
                "score", col("score") + residual_mass / num_nodes
            )
    return scores


@contextmanager
def _prepartition_edges(edges: DataFrame, key: str) -> Iterator[DataFrame]:
    """Cache materialized edges partitioned and sorted by join key, to avoid a shuffle and sort per iteration."""
    num_partitions = 1 + estimate_input_bytes(edges) // _EDGE_BYTES_PER_TASK
    cached_edges = (
        edges.repartition(num_partitions, key).sortWithinPartitions(key).persist()
    )
    try:
        yield cached_edges
    finally:
        cached_edges.unpersist()


def shortest_paths(edges: DataFrame, max_cost: int) -> DataFrame:
    """Return the minimum `cost`, and fewest `hops` at that cost, for each `source` and `target` within `max_cost`.

    Edge costs must be non-negative integers. Runs Bellman-Ford from all sources at once, extending
    only newly improved paths until convergence, so there is no hop limit.
    """
    edges = materialize(
        edges.filter((col("cost") <= max_cost) & (col("source") != col("target")))
    )
    next_edges = edges.selectExpr("source AS target", "target AS next", "cost AS extra")
    paths = edges.selectExpr(
        "source", "target", "cost", "1 AS hops", "true AS improved"
    )
    while not paths.filter("improved").isEmpty():
        frontier, candidates = paths.filter("improved"), []
        for _ in range(_HOPS_PER_CHECKPOINT):
            extended = frontier.join(next_edges, "target").selectExpr(
                "source",
                "next AS target",
                "cost + extra AS cost",
                "hops + 1 AS hops",
                "true AS improved",
            )
            frontier = _select_best_paths(
                extended.filter(
                    (col("cost") <= max_cost) & (col("source") != col("target"))
                )
            )
            candidates.append(frontier)
        paths = truncate_lineage(
            _select_best_paths(
                union_by_name([paths.withColumn("improved", lit(False)), *candidates])
            )
        )
    return paths.drop("improved")


def _select_best_paths(paths: DataFrame) -> DataFrame:
    """Keep the best path per pair by cost, then hops. Ties favor the existing path so it is not marked improved again."""
    best_paths = paths.groupBy("source", "target").agg(
        F.min(struct("cost", "hops", "improved")).alias("best")
    )
    return best_paths.select("source", "target", "best.*")


def split_into_chains(edges: DataFrame) -> DataFrame:
    """Split an undirected graph into chains between nodes whose degree is not 2.

    Returns each edge once, oriented along its chain, with `chain` (the chain's first edge) and
    `place` (its 0-based position). A cycle with no such node starts at its smallest node. Edges are
    assigned to chains by pointer jumping, which doubles the distance covered in each iteration.
    """
    arcs = union_by_name(
        [
            edges.select("source", "target"),
            edges.selectExpr("target AS source", "source AS target"),
        ]
    )
    neighbors = arcs.groupBy("source").agg(
        count("*").alias("degree"),
        F.min("target").alias("one"),
        F.max("target").alias("other"),
    )
    is_interior = col("degree") == 2
    prev_node = when(col("one") == col("target"), col("other")).otherwise(col("one"))
    arc = struct("source", "target")
    state = arcs.join(neighbors, "source").select(
        arc.alias("arc"),
        when(
            is_interior,
            struct(prev_node.alias("source"), col("source").alias("target")),
        ).alias("back"),
        struct(
            is_interior.alias("through"), arc.alias("chain"), lit(0).alias("place")
        ).alias("start"),
        lit(True).alias("moved"),
    )
    state, stride = truncate_lineage(state), 1
    while not state.filter("moved").isEmpty():
        candidate_start = col("start").withField("place", col("start.place") + stride)
        predecessors = state.select(
            col("arc").alias("back"),
            col("back").alias("further"),
            candidate_start.alias("offered"),
        )
        updated = state.join(predecessors, "back").select(
            "arc",
            col("further").alias("back"),
            least("start", "offered").alias("start"),
            (col("offered") < col("start")).alias("moved"),
        )
        state = truncate_lineage(
            union_by_name(
                [updated, state.filter(isnull("back")).withColumn("moved", lit(False))]
            )
        )
        stride *= 2

    # Each chain was traversed in both directions; keep the traversal that starts with the smaller edge.
    by_edge = state.groupBy(
        least("arc.source", "arc.target"), greatest("arc.source", "arc.target")
    )
    selected = by_edge.agg(
        F.min(struct("start.chain", "start.place", "arc")).alias("walk")
    )
    return selected.select("walk.arc.*", "walk.chain", "walk.place")
