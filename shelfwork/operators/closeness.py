"""Exact top-k node similarity by shared neighbours, without enumerating every pair of nodes that share a hub.

Each shared neighbour contributes 1 / ln(degree) (Adamic and Adar, "Friends and Neighbors on the Web", 2003). Pairs that
share a low-degree neighbour are enumerated directly. High-degree neighbours (*hubs*) are handled separately:

- Nodes with the same hubs form a *hub group* (column `circle`). They all have the same hub score against any other
  node, and ties go to the lower id. So each group is queried once and contributes only its lowest ids as candidates.
- For a group with few hubs, every subset of those hubs is a *pattern*. For any node with a pattern, the lowest-id nodes
  with that pattern score at least as high as nodes that share only that pattern, so only they need to be candidates.
- A group with many hubs has too many subsets to enumerate. It is matched against the other groups' patterns, and
  compared directly with the many-hub groups that share one of its hubs. Only this step can grow superlinearly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.concurrency import run_in_parallel
from shelfwork.operators.counting import union_by_name
from shelfwork.operators.joins import fan_out_join, lookup_join
from shelfwork.operators.ordering import top_per_group
from shelfwork.operators.reach import set_digest_sql
from shelfwork.sources.scratch import materialize, materialize_with_metric

# A neighbour with a higher degree is a hub. Any other neighbour produces at most this many pairs per node.
HUB_DEGREE_THRESHOLD = 32
# Groups with at most this many hubs enumerate all subsets of their hubs.
HUB_COUNT_THRESHOLD = 5
# Decimal sums are order-independent, which makes scores symmetric and deterministic.
WEIGHT_TYPE = "decimal(28, 18)"


def find_nearest_neighbours(
    memberships: DataFrame,
    limit: int,
    hub_degree_threshold: int = HUB_DEGREE_THRESHOLD,
    hub_count_threshold: int = HUB_COUNT_THRESHOLD,
) -> DataFrame:
    """Return the `limit` most similar nodes for each `node`, as `other` with `rank` and `score`.

    `memberships` has columns `node` and `via` and may contain duplicates. Results are ranked by score rounded to six
    decimal places, then by id. The two thresholds affect only performance.
    """
    memberships = materialize(memberships.distinct(), "memberships")
    degrees = (
        memberships.groupBy("via")
        .agg(F.expr("count(*) AS degree"))
        .filter("degree > 1")
    )
    weighted = lookup_join(memberships, degrees, "via").selectExpr(
        "*", f"CAST(1 / ln(degree) AS {WEIGHT_TYPE}) AS weight"
    )
    weighted, has_hubs = materialize_with_metric(
        weighted, "weighted", f"bool_or(degree > {hub_degree_threshold:d})"
    )

    low_degree = weighted.filter(f"degree <= {hub_degree_threshold:d}")
    pairs = low_degree.join(
        low_degree.selectExpr("via", "node AS other"), "via"
    ).filter("node != other")
    pairs = pairs.groupBy("node", "other").agg(F.expr("sum(weight) AS weight"))
    if has_hubs:
        groups = _HubGroups(
            weighted.filter(f"degree > {hub_degree_threshold:d}"),
            limit + 1,
            hub_count_threshold,
        )
        candidates = run_in_parallel(
            pairs.sparkSession,
            lambda: groups.with_shared_hubs(pairs),
            groups.closest_by_hubs,
        )
        pairs = (
            union_by_name(candidates)
            .groupBy("node", "other")
            .agg(F.expr("max(weight) AS weight"))
        )
    return _top_k_by_weight(pairs, "node", limit).selectExpr(
        "node", "other", "rank", "double(weight) AS score"
    )


def _top_k_by_weight(pairs: DataFrame, group_column: str, limit: int) -> DataFrame:
    return top_per_group(
        pairs, group_column, [F.round("weight", 6).desc(), "other"], limit
    )


class _HubGroups:
    """Groups nodes by their set of hubs.

    Each group contributes its `num_candidates` lowest node ids: one more than the limit, to allow for a self-match.
    """

    def __init__(
        self, hub_edges: DataFrame, num_candidates: int, hub_count_threshold: int
    ):
        self._places = num_candidates
        self._has_few = F.col("num_hubs") <= hub_count_threshold
        groups = hub_edges.groupBy("node").agg(
            F.expr(f"{set_digest_sql('via')} AS circle"), F.expr("count(*) AS num_hubs")
        )
        self._members, max_hubs = materialize_with_metric(
            groups, "circles", "max(num_hubs)"
        )
        self._any_has_many = max_hubs > hub_count_threshold
        lowest_ids = materialize(
            top_per_group(self._members, "circle", ["node"], num_candidates),
            "lowest-members",
        )
        self._offered = lowest_ids.selectExpr("circle", "node AS other")
        self._hubs = materialize(
            lookup_join(hub_edges, lowest_ids.filter("rank = 1"), "node").drop(
                "node", "rank"
            ),
            "circle-hubs",
        )

    def with_shared_hubs(self, pairs: DataFrame) -> DataFrame:
        """Add the weight of shared hubs to each pair's weight, probing from the side with fewer hubs."""
        for side in ("node", "other"):
            groups = self._members.selectExpr(
                f"node AS {side}", f"struct(num_hubs, circle) AS of_{side}"
            )
            pairs = lookup_join(pairs, groups, side, how="left")
        group_pair_sql = "array_sort(array(of_node, of_other)).circle AS ends"
        pairs = materialize(
            pairs.selectExpr("node", "other", "weight", group_pair_sql), "near-pairs"
        )
        group_pairs = (
            pairs.filter("ends[1] IS NOT NULL")
            .selectExpr("ends", "ends[0] AS circle")
            .distinct()
        )
        hubs = fan_out_join(group_pairs, self._hubs, "circle").withColumn(
            "circle", F.expr("ends[1]")
        )
        shared_hubs = lookup_join(
            hubs, self._hubs, "circle", "via", how="semi"
        ).groupBy("ends")
        pairs = lookup_join(
            pairs,
            shared_hubs.agg(F.expr(f"CAST(sum(weight) AS {WEIGHT_TYPE}) AS shared")),
            "ends",
            how="left",
        )
        return pairs.selectExpr(
            "node",
            "other",
            f"CAST(weight AS {WEIGHT_TYPE}) + coalesce(shared, 0) AS weight",
        )

    def closest_by_hubs(self) -> DataFrame:
        """Return each node's top candidates and their weights, based on shared hubs only."""
        group_patterns = self._own_patterns()
        candidates = []
        if self._any_has_many:
            group_patterns = materialize(
                group_patterns.unionByName(self._held_by_many(group_patterns)),
                "patterns",
            )
            candidates.append(self._among_many())
        lowest_ids = top_per_group(
            lookup_join(group_patterns, self._offered, "circle"),
            "pattern",
            ["other"],
            self._places,
        )
        candidates.append(
            lookup_join(
                group_patterns, lowest_ids.select("pattern", "other"), "pattern"
            )
        )
        max_weights = (
            union_by_name(candidates)
            .groupBy("circle", "other")
            .agg(F.expr("max(weight) AS weight"))
        )
        pairs = lookup_join(
            self._members,
            _top_k_by_weight(max_weights, "circle", self._places),
            "circle",
        )
        return pairs.filter("node != other").select("node", "other", "weight")

    def _own_patterns(self) -> DataFrame:
        """Enumerate each `pattern` (lowest-degree hub first) and its `weight` for every group with few hubs."""
        hub_lists = self._hubs.filter(self._has_few).groupBy("circle")
        hub_lists = hub_lists.agg(
            F.expr("sort_array(collect_list(struct(degree, via, weight))) AS hubs")
        )
        masks = hub_lists.selectExpr(
            "*", "explode(sequence(1, shiftleft(1, size(hubs)) - 1)) AS mask"
        )
        subsets = masks.selectExpr(
            "circle", "filter(hubs, (hub, place) -> getbit(mask, place) = 1) AS hubs"
        )
        weight_sql = f"aggregate(hubs.weight, CAST(0 AS {WEIGHT_TYPE}), (so_far, own) -> CAST(so_far + own AS {WEIGHT_TYPE}))"
        return materialize(
            subsets.selectExpr(
                "circle", "hubs.via AS pattern", f"{weight_sql} AS weight"
            ),
            "patterns",
        )

    def _held_by_many(self, group_patterns: DataFrame) -> DataFrame:
        """Find the patterns in each many-hub group, checking only groups that have the pattern's lowest-degree hub."""
        hubs = self._hubs.filter(~self._has_few).select("circle", "via")
        patterns = group_patterns.selectExpr(
            "pattern", "weight", "pattern[0] AS via"
        ).distinct()
        required_hubs = fan_out_join(patterns, hubs, "via", both=True).withColumn(
            "via", F.explode("pattern")
        )
        match_counts = (
            lookup_join(required_hubs, hubs, "circle", "via", how="semi")
            .groupBy(group_patterns.columns)
            .count()
        )
        return match_counts.filter("count = size(pattern)").drop("count")

    def _among_many(self) -> DataFrame:
        hubs = self._hubs.filter(~self._has_few)
        pairs = fan_out_join(
            hubs.select("circle", "via", "weight"),
            hubs.selectExpr("via", "circle AS partner"),
            "via",
        )
        pair_weights = pairs.groupBy("circle", "partner").agg(
            F.expr("sum(weight) AS weight")
        )
        return lookup_join(
            pair_weights,
            self._offered.withColumnRenamed("circle", "partner"),
            "partner",
        )
