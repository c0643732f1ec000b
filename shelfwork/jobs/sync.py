"""Incrementally sync a stored graph with its database, commit by commit, at a cost proportional to the changes.

A commit's inserted and deleted rows determine which nodes and edges may be affected. Only those are read from the
graph and recomputed from the tables, and the diff is written. As a result, duplicate rows and pairs need no
reference counting, and a dangling row's edge is created as soon as its parent is inserted.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.concurrency import run_in_parallel
from shelfwork.jobs.migrate import build_graph
from shelfwork.operators.counting import union_by_name
from shelfwork.operators.keys import KeySet
from shelfwork.plans.graph import (
    listed,
    build_nodes,
    get_source_pairs,
    drop_dangling_edges,
)
from shelfwork.schema import EDGES, ELEMENT_TYPES, NODES, TABLES, EdgeType, NodeType
from shelfwork.sources.changes import ChangeSet, get_changes_since, get_synced_version
from shelfwork.sources.edits import delete_rows
from shelfwork.sources.scratch import (
    materialize,
    materialize_with_metric,
    scratch_scope,
)
from shelfwork.sources.store import Snapshot, open_store
from shelfwork.sources.tables import LazyTables


def sync_graph(database: Snapshot, folder: str) -> Snapshot:
    """Apply pending database commits to the graph in `folder`, or build the graph if it does not exist.

    Each database commit becomes one atomic graph commit that also records the synced version, so readers never see a
    partial update and an interrupted run can be restarted. Every 'added' or 'removed' node and edge is appended to
    `graph_change` with the database `version`; a node with updated properties is logged as both.
    """
    graph = open_store(database.spark, folder)
    if not graph.version:
        return build_graph(database.spark, database.at(database.version), folder)
    for version in range(get_synced_version(graph, database) + 1, database.version + 1):
        with scratch_scope(database.spark):
            graph = _apply_commit(graph, database.at(version)).compacted().publish()
    return graph


class _ElementDiff:
    """The diff between the stored and desired nodes or edges of one type. Both inputs must be deduplicated."""

    def __init__(self, name: str, stored: DataFrame, wanted: DataFrame):
        signed_rows = stored.selectExpr("*", "-1 AS sign").unionByName(
            wanted.selectExpr("*", "1 AS sign")
        )
        net_changes = (
            signed_rows.groupBy(stored.columns)
            .agg(F.expr("sum(sign) AS sign"))
            .filter("sign != 0")
        )
        net_changes, (num_removed, num_added) = materialize_with_metric(
            net_changes, name, "struct(count_if(sign < 0), count_if(sign > 0))"
        )
        self.name = name
        self.removed = (
            [KeySet.of(net_changes.filter("sign < 0"), *ELEMENT_TYPES[name].key)]
            if num_removed
            else []
        )
        self.added = net_changes.filter("sign > 0").drop("sign") if num_added else None
        self.log = listed(
            name, net_changes, "IF(sign > 0, 'added', 'removed') AS action"
        )


def _apply_commit(graph: Snapshot, db: Snapshot) -> Snapshot:
    changes = get_changes_since(db, db.version - 1, TABLES)
    nodes = [node for node in NODES.values() if node.source.name in changes]
    key_tasks = (
        partial(KeySet.of, changes[node.source.name].touched, node.id_column)
        for node in nodes
    )
    changed_ids = {
        node.name: ids
        for node, ids in zip(nodes, run_in_parallel(db.spark, *key_tasks))
    }
    edges = [
        edge
        for edge in EDGES.values()
        if {element.source.name for element in (edge, edge.src, edge.dst)}
        & set(changes)
    ]
    diffs = run_in_parallel(
        db.spark,
        *(
            partial(_diff_nodes, graph, db, changed_ids[node.name], node)
            for node in nodes
        ),
        *(
            partial(_diff_edges, graph, db, changes, changed_ids, edge)
            for edge in edges
        ),
    )

    appends = {diff.name: diff.added for diff in diffs if diff.added is not None}
    if diffs:
        appends["graph_change"] = union_by_name(diff.log for diff in diffs).selectExpr(
            f"{db.version} AS version", "*"
        )
    after_deletes = delete_rows(graph, {diff.name: diff.removed for diff in diffs})
    return after_deletes.stage(append=appends, state={"source": db.origin})


def _diff_nodes(
    graph: Snapshot, db: Snapshot, ids: KeySet, node: NodeType
) -> _ElementDiff:
    source_tables = {node.source.name: ids.found_in(db[node.source.name])}
    return _ElementDiff(
        node.name, ids.found_in(graph[node.name]), build_nodes(source_tables, node)
    )


def _diff_edges(
    graph: Snapshot,
    db: Snapshot,
    changes: Mapping[str, ChangeSet],
    touched: Mapping[str, KeySet],
    edge: EdgeType,
) -> _ElementDiff:
    """Diff the edges affected by changes to their source rows or endpoint nodes."""
    source_table = edge.source.name
    changed_key_sets = [
        touched[node.name].named(endpoint)
        for endpoint, node in edge.referring_ends.items()
        if node.name in touched
    ]
    if source_table in changes:
        changed_key_sets.append(
            KeySet.of(
                get_source_pairs({source_table: changes[source_table].touched}, edge),
                *edge.key,
            )
        )

    def filter_affected(pairs: DataFrame) -> DataFrame:
        return union_by_name(
            keys.found_in(pairs) for keys in changed_key_sets
        ).distinct()

    candidate_pairs = materialize(
        filter_affected(get_source_pairs(db, edge)), "offered-pairs"
    )
    nodes = LazyTables(NODES, lambda label: db[NODES[label].source.name])
    return _ElementDiff(
        edge.name,
        filter_affected(graph[edge.name]),
        drop_dangling_edges(candidate_pairs, nodes, edge),
    )
