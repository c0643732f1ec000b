"""Parallel unique-key conflict resolution that matches the result of inserting rows one at a time.

With two unique keys, keeping the first row per key is incorrect: a row rejected on one key must not
block a later row on the other. A row that comes first on all its keys is always accepted, and every row
that shares a key with it is rejected. Repeating this on the remaining rows gives the sequential result
(Blelloch, Fineman and Shun, "Greedy Sequential Maximal Independent Set and Matching are Parallel on
Average", 2012).

One pass resolves all rows on a hot key, but only two rows of a chain in which each row conflicts with its
predecessor. In a chain, a row is accepted exactly when its predecessor is rejected. Pointer jumping (Wyllie, 1979)
finds the head of each chain and the parity of each row's distance to it in O(log(chain length)) joins.

Neither step halves a connected component in which most rows conflict with several earlier rows, and no known algorithm
resolves these in few parallel rounds. Components are independent, so they are processed in parallel, each by a
sequential scan. A component too large for one task is split in two by `row_id`. The earlier rows are resolved first,
since later rows cannot affect them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.operators.counting import union_by_name
from shelfwork.operators.joins import lookup_join
from shelfwork.operators.networks import find_component_roots
from shelfwork.sources.scratch import materialize, materialize_with_metric

# Maximum rows per connected component that a task scans. The keys of accepted rows are held in memory.
MAX_WALKED_ROWS = 1 << 20


def resolve_key_conflicts(rows: DataFrame) -> DataFrame:
    """Return the rows that share no key with an earlier accepted row.

    `rows` must have a unique `row_id`, which defines the order, and `keys`, a short non-empty array.
    """
    accepted_parts, previous_remaining = [], None
    for find_accepted in (_find_unblocked_rows, _resolve_conflict_chains):
        # Repeat a step only while it halves the remaining rows, which bounds its total cost at two full passes.
        has_halved = True
        while has_halved:
            accepted = materialize(find_accepted(rows), "admitted")
            accepted_parts.append(accepted)
            rows, remaining = materialize_with_metric(
                _drop_conflicting_rows(accepted, rows), "undecided"
            )
            if not remaining:
                return union_by_name(accepted_parts)
            has_halved = (
                previous_remaining is None or remaining <= previous_remaining // 2
            )
            previous_remaining = remaining
    return union_by_name([*accepted_parts, _walk_tangles(rows)])


def explode_row_keys(rows: DataFrame) -> DataFrame:
    """Explode `keys` into one (`row_id`, `key`) row per key."""
    return rows.selectExpr("row_id", "explode(keys) AS key")


def _drop_conflicting_rows(accepted: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the `rows` that share no key with any row in `accepted`."""
    conflicting = lookup_join(
        explode_row_keys(rows),
        explode_row_keys(accepted).select("key"),
        "key",
        how="semi",
    )
    return rows.join(conflicting, "row_id", "anti")


def _min_row_id_per_key(rows: DataFrame) -> DataFrame:
    return explode_row_keys(rows).groupBy("key").agg(F.expr("min(row_id) AS first_id"))


def _find_unblocked_rows(rows: DataFrame) -> DataFrame:
    first_counts = (
        _min_row_id_per_key(rows)
        .groupBy(F.expr("first_id AS row_id"))
        .agg(F.expr("count(*) AS keys_led"))
    )
    return (
        rows.join(first_counts, "row_id")
        .filter("keys_led = size(keys)")
        .drop("keys_led")
    )


def _resolve_conflict_chains(rows: DataFrame) -> DataFrame:
    """Return the rows at an even distance from an unblocked row, following links to each row's only earlier conflict.

    While the `ahead` pointer is set, `agrees` indicates whether the row has the same outcome as its target. Once the
    pointer is null, `agrees` indicates whether the row is accepted, or is null if the head of the chain conflicts with
    several earlier rows.
    """
    # Deduplicate on `keys`: a row with the same keys as an earlier row is always rejected, so it cannot block others.
    rows = materialize(
        rows.groupBy("keys").agg(F.expr("min(row_id) AS row_id")), "different-rows"
    )
    conflicts = lookup_join(
        explode_row_keys(rows), _min_row_id_per_key(rows), "key"
    ).filter("row_id > first_id")
    second_ids = conflicts.groupBy("key").agg(F.expr("min(row_id) AS second_id"))
    has_one_conflict = "bool_and(row_id = second_id) AND min(first_id) = max(first_id)"
    links = (
        lookup_join(conflicts, second_ids, "key")
        .groupBy("row_id")
        .agg(
            F.expr(f"IF({has_one_conflict}, min(first_id), NULL) AS ahead"),
            F.expr(f"nullif(NOT ({has_one_conflict}), true)"),
        )
    )
    chain_heads = rows.join(conflicts, "row_id", "anti").selectExpr(
        "row_id", "bigint(NULL) AS ahead", "true AS agrees"
    )
    state = chain_heads.union(links)
    while True:
        state, num_pointers = materialize_with_metric(state, "chains", "count(ahead)")
        if not num_pointers:
            return rows.join(state.filter("agrees"), "row_id", "semi")
        jumped = lookup_join(
            state.filter("ahead IS NOT NULL"),
            state.toDF("ahead", "further", "that_agrees"),
            "ahead",
        )
        state = state.filter("ahead IS NULL").union(
            jumped.selectExpr("row_id", "further", "agrees = that_agrees")
        )


def _walk_tangles(rows: DataFrame) -> DataFrame:
    """Resolve conflicts within each connected component and materialize the accepted rows.

    Components larger than `MAX_WALKED_ROWS` are split recursively until they fit.
    """
    edges = lookup_join(
        explode_row_keys(rows), _min_row_id_per_key(rows), "key"
    ).selectExpr("row_id AS src", "first_id AS dst")
    roots = find_component_roots(edges).withColumnRenamed("node", "row_id")
    labelled = rows.join(roots, "row_id", "left").selectExpr(
        *rows.columns, "coalesce(root, row_id) AS component"
    )
    labelled = materialize(labelled, "tangles")
    # Overflow-safe midpoint of the minimum and maximum id, rounded down.
    midpoint = F.expr(
        "(min(row_id) & max(row_id)) + shiftright(min(row_id) ^ max(row_id), 1) AS middle"
    )
    sizes = labelled.groupBy("component").agg(F.expr("count(*) AS size"), midpoint)
    oversized, num_oversized = materialize_with_metric(
        sizes.filter(f"size > {MAX_WALKED_ROWS}"), "large-tangles"
    )
    accepted_parts = [
        _walk(lookup_join(labelled, oversized, "component", how="anti")).select(
            rows.columns
        )
    ]
    if num_oversized:
        to_split = lookup_join(labelled, oversized, "component")
        earlier_accepted = _walk_tangles(
            materialize(
                to_split.filter("row_id <= middle").select(rows.columns), "earlier-rows"
            )
        )
        later_rows = _drop_conflicting_rows(
            earlier_accepted, to_split.filter("row_id > middle")
        ).select(rows.columns)
        accepted_parts += [
            earlier_accepted,
            _walk_tangles(materialize(later_rows, "later-rows")),
        ]
    return materialize(union_by_name(accepted_parts), "admitted")


def _walk(placed: DataFrame) -> DataFrame:
    """Scan each `component` in `row_id` order and return the accepted rows.

    Each task streams its rows and holds the accepted keys of only one component in memory.
    """

    def filter_accepted(batches):
        current_component, accepted_keys = None, set()
        for batch in batches:
            accepted_mask = []
            for component, keys in zip(
                batch["component"].to_pylist(), batch["keys"].to_pylist()
            ):
                if component != current_component:
                    current_component = component
                    accepted_keys = set()
                accepted_mask.append(accepted_keys.isdisjoint(keys))
                if accepted_mask[-1]:
                    accepted_keys.update(keys)
            yield batch.drop_columns("component").filter(accepted_mask)

    sorted_rows = placed.repartition("component").sortWithinPartitions(
        "component", "row_id"
    )
    return sorted_rows.mapInArrow(filter_accepted, placed.drop("component").schema)
