"""Iterative graph algorithms built on joins and aggregations, using scratch tables to truncate lineage.

`pagerank` and `shortest_path_lengths` take *memberships*: bipartite (`node`, `via`) edges, possibly with duplicates.
Two distinct nodes are neighbours if they share a `via`, for example two authors of the same book.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.operators.counting import union_by_name
from shelfwork.operators.joins import lookup_join
from shelfwork.operators.reach import HUB_DEGREE, compute_two_hop_reachability
from shelfwork.sources.scratch import materialize, materialize_with_metric

# Checkpoint interval. The iterations between checkpoints run as one plan and reuse one shuffle of the edges.
STRIDE = 5


def pagerank(
    memberships: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    hub_degree: int = HUB_DEGREE,
) -> DataFrame:
    """Return `node`, `degree` and PageRank `score` for every non-isolated node. Scores start at 1 and average 1."""
    memberships = materialize(memberships.distinct(), "memberships")
    reachability = compute_two_hop_reachability(
        memberships.selectExpr("node AS src", "via"),
        memberships.selectExpr("via", "node AS dst"),
        hub_degree,
    )
    # Every node reaches itself once. A negative self-loop cancels that contribution and carries the node's degree.
    nodes = memberships.select("node").distinct()
    self_loops = nodes.selectExpr("node AS src", "node AS dst", "-1 AS sign")
    edges = materialize(
        union_by_name([reachability.targets.selectExpr("*", "1 AS sign"), self_loops]),
        "edges",
    )

    def aggregate_messages(contributions: DataFrame) -> DataFrame:
        messages = lookup_join(edges, contributions, "dst").selectExpr(
            "src",
            "circle",
            "sign * share AS received",
            "IF(sign < 0, degree, 0) AS degree",
        )
        return reachability.add_up(messages)

    degrees = reachability.add_up(
        edges.selectExpr("src", "circle", "sign AS degree")
    ).filter("degree > 0")
    scores = degrees.selectExpr("src AS node", "degree", "1.0D AS score")
    for iteration in range(iterations):
        if iteration % STRIDE == 0:
            scores = materialize(scores, "scores")
        scores = aggregate_messages(
            scores.selectExpr("node AS dst", "score / degree AS share", "degree")
        ).selectExpr(
            "src AS node",
            "degree",
            f"double(1 - {damping}) + {damping}D * received AS score",
        )
    return scores


def shortest_path_lengths(memberships: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return `node` and minimum `hops` for every node reachable from `start_nodes`, with no depth limit.

    The breadth-first search alternates between `node` and `via`, so it never enumerates neighbour pairs.
    Every `STRIDE` hops it prunes the visited nodes behind the frontier, so later iterations read less data.
    """
    frontier = materialize(start_nodes.selectExpr("node", "0 AS hops"), "frontier")
    results = [frontier]
    depth = 0
    while True:
        reached = frontier
        for _ in range(STRIDE):
            via_hops = (
                lookup_join(memberships, reached, "node")
                .groupBy("via")
                .agg(F.expr("min(hops) + 1 AS hops"))
            )
            candidates = (
                lookup_join(memberships, via_hops, "via")
                .drop("via")
                .unionByName(frontier)
            )
            reached = candidates.groupBy("node").agg(F.expr("min(hops) AS hops"))
        reached, max_hops = materialize_with_metric(
            reached.filter(f"hops > {depth}"), "reached", "max(hops)"
        )
        results.append(reached)
        depth += STRIDE
        if max_hops != depth:
            return union_by_name(results)
        visited = frontier.unionByName(reached.filter(f"hops < {depth}"))
        memberships = materialize(
            lookup_join(memberships, visited, "node", how="anti"), "ahead"
        )
        frontier = reached.filter(f"hops = {depth}")


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each `node` of the undirected `src`-`dst` edges to its `root`, the minimum node of its connected component.

    Roots themselves are omitted. Large-star and small-star steps alternate (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014). They shorten paths geometrically and never add edges.
    """
    edges = edges.filter("src != dst").selectExpr(
        "greatest(src, dst) AS node", "least(src, dst) AS root"
    )
    while True:
        edges = materialize(edges.distinct(), "stars")
        if _is_star_forest(edges):
            return edges
        # Large-star: connect each node's higher neighbours to its minimum neighbour.
        edges = lookup_join(
            edges,
            _min_root_per_node(edges).withColumnRenamed("node", "root"),
            "root",
            how="left",
        )
        edges = edges.selectExpr("node", "coalesce(lowest, root) AS root")
        # Small-star: connect each node and its lower neighbours to its minimum neighbour.
        edges = lookup_join(edges, _min_root_per_node(edges), "node")
        edges = edges.selectExpr(
            "IF(root = lowest, node, root) AS node", "lowest AS root"
        )


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.expr("min(root) AS lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, is_higher)"
    )
    inner_nodes = endpoints.groupBy("node").agg(
        F.expr("bool_or(is_higher) AND count(*) > 1 AS is_inner")
    )
    return inner_nodes.filter("is_inner").isEmpty()
