"""Aggregations over two-hop neighbours, counting each target once regardless of how many paths reach it.

The naive approach enumerates the distinct (src, dst) pairs. That is quadratic for a *hub*: an intermediate node
with high in-degree and out-degree, such as a book with a million authors. Hubs are therefore not expanded into pairs.

Hubs with identical target sets, such as the volumes of one series, are deduplicated. Each source's hubs are sorted
by descending size. Sources whose hub lists have a common prefix share a target group, identified by `circle`: the
targets of the prefix's last hub, minus those of the earlier hubs. Each group is aggregated once and its subtotal is
joined to all its sources. The largest hub has one group, and the n-th largest at most 2^(n-1).
Targets not covered by a source's groups are stored as explicit pairs. This includes those of hubs beyond its longest
shared prefix, since a single-source group would have to list the same targets anyway.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.operators.counting import union_by_name
from shelfwork.operators.joins import fan_out_join, lookup_join
from shelfwork.sources.scratch import materialize, materialize_with_metric

# An intermediate node is a hub if both its in-degree and out-degree exceed this threshold. Expanding a
# non-hub node therefore yields at most this many pairs per edge.
HUB_DEGREE = 128


@dataclass(frozen=True)
class Reachability:
    """Compressed two-hop reachability. A source reaches each target either directly or through one target group."""

    # `dst`, with either the `src` that reaches it directly or the target group (`circle`) it belongs to.
    targets: DataFrame
    # One row per `src` and target group, plus one per `src` with a null `circle`. None if there are no hubs.
    sources: DataFrame | None = None

    def totals(self, values: DataFrame) -> DataFrame:
        """Sum the columns of `values`, which has one row per `dst`, over the targets of each `src`."""
        return self.add_up(lookup_join(self.targets, values, "dst").drop("dst"))

    def add_up(self, rows: DataFrame) -> DataFrame:
        """Sum value columns per `src`, including its target groups. Like `targets`, rows have a `src` or a `circle`."""
        value_columns = [
            column for column in rows.columns if column not in ("src", "circle")
        ]
        sums = [F.expr(f"sum({column}) AS {column}") for column in value_columns]
        if self.sources is not None:
            join_key = F.expr(
                "struct(IF(circle IS NULL, src, NULL) AS src, circle) AS address"
            )
            subtotals = (
                rows.groupBy("src", "circle")
                .agg(*sums)
                .select(join_key, *value_columns)
            )
            rows = lookup_join(
                self.sources.select("src", join_key), subtotals, "address"
            )
        return rows.groupBy("src").agg(*sums)


def compute_two_hop_reachability(
    in_edges: DataFrame, out_edges: DataFrame, hub_degree: int = HUB_DEGREE
) -> Reachability:
    """Compute two-hop reachability from deduplicated `in_edges` (src, via) and `out_edges` (via, dst)."""
    hubs, num_hubs = materialize_with_metric(
        union_by_name([in_edges, out_edges])
        .groupBy("via")
        .agg(
            *map(
                F.expr,
                [
                    "count(src) AS sources",
                    "count(dst) AS targets",
                    f"{set_digest_sql('dst')} AS target_set",
                ],
            )
        )
        .filter(f"least(sources, targets) > {hub_degree:d}"),
        "hubs",
    )
    if not num_hubs:
        return Reachability(
            _join_edges(in_edges, out_edges).selectExpr("*", "string(NULL) AS circle")
        )

    # One row per source and deduplicated hub. `circle` is a digest of that hub and the source's larger hubs.
    canonical_hubs = hubs.groupBy("target_set", "targets").agg(
        F.expr("min(via) AS twin")
    )
    window = "OVER (PARTITION BY src ORDER BY targets DESC, via)"
    source_hubs = materialize(
        lookup_join(
            in_edges, lookup_join(hubs, canonical_hubs, "target_set", "targets"), "via"
        )
        .selectExpr("src", "twin AS via", "targets")
        .distinct()
        .selectExpr("*", f"{set_digest_sql('via', window)} AS circle"),
        "hub-visits",
    )
    shared_groups = materialize(
        source_hubs.groupBy("circle").count().filter("count > 1"), "shared-circles"
    )
    prefixes = lookup_join(source_hubs, shared_groups, "circle", how="semi").selectExpr(
        "*", f"collect_list(via) {window} AS path"
    )
    prefixes = materialize(prefixes, "hub-paths")
    hub_edges = lookup_join(out_edges, hubs, "via", how="semi")

    groups = prefixes.selectExpr(
        "circle", "via", "array_remove(path, via) AS covering"
    ).distinct()
    group_targets = _filter_uncovered_targets(
        fan_out_join(groups, hub_edges, "via"), "circle", hub_edges
    )

    unshared_edges = lookup_join(
        source_hubs, shared_groups, "circle", how="anti"
    ).select("src", "via")
    pairs = _join_edges(
        union_by_name([lookup_join(in_edges, hubs, "via", how="anti"), unshared_edges]),
        out_edges,
    )
    longest_prefixes = prefixes.groupBy("src").agg(
        F.expr("max_by(path, size(path)) AS covering")
    )
    direct_pairs = _filter_uncovered_targets(
        lookup_join(pairs, longest_prefixes, "src", how="left"), "src", hub_edges
    )
    sources = union_by_name(
        [prefixes.select("src", "circle"), in_edges.select("src").distinct()]
    )
    return Reachability(
        union_by_name([direct_pairs, group_targets]), materialize(sources, "sources")
    )


def set_digest_sql(column: str, window: str = "") -> str:
    """Build a SQL aggregate for an order-independent 128-bit digest. Values must be distinct; nulls are ignored."""
    halves = (
        f"hex(bit_xor(nvl2({column}, xxhash64({seed}, {column}), 0)) {window})"
        for seed in (1, 2)
    )
    return f"concat_ws(':', {', '.join(halves)})"


def _join_edges(in_edges: DataFrame, out_edges: DataFrame) -> DataFrame:
    return fan_out_join(in_edges, out_edges, "via").select("src", "dst").distinct()


def _filter_uncovered_targets(
    candidates: DataFrame, key: str, hub_edges: DataFrame
) -> DataFrame:
    """Return (`key`, `dst`) for candidates whose `dst` is not a target of any hub in their `covering` array."""
    exploded = candidates.selectExpr(key, "dst", "explode(covering) AS via")
    covered = lookup_join(exploded, hub_edges, "via", "dst", how="semi")
    return candidates.select(key, "dst").join(covered, [key, "dst"], "anti")
