"""The property graph: one table per node label, and one table of `src` and `dst` per edge type."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.operators.counting import union_by_name
from shelfwork.operators.joins import bounded_lookup_join, lookup_join
from shelfwork.operators.keys import KeySet
from shelfwork.operators.partitioning import deduplicate_by_key
from shelfwork.schema import (
    EDGES,
    ELEMENT_NAMES,
    FEEDS,
    ELEMENT_TYPES,
    NODE_ID_COLUMNS,
    NODES,
    EdgeType,
    NodeType,
    Tables,
)
from shelfwork.sources.tables import LazyTables


class Graph:
    """Graph traversal over stored node and edge tables."""

    def __init__(self, tables: Tables):
        self._tables = tables

    def nodes(self, label: str) -> DataFrame:
        return self._tables[label]

    def follow(self, edge_type: str, *properties: str) -> DataFrame:
        """Return one row per edge, with both endpoints' id columns and the target node's `properties`.

        To avoid skew, aggregate the result by source before joining the source nodes. A high-degree node then
        contributes only one row per task.
        """
        edge = EDGES[edge_type]
        target_id_column = edge.dst.id_column
        edges_df = self._pairs(edge).selectExpr(
            f"src AS {edge.src.id_column}", f"dst AS {target_id_column}"
        )
        return lookup_join(
            edges_df,
            self.nodes(edge.dst.name).select(target_id_column, *properties),
            target_id_column,
        )

    def expand(
        self, edge_type: str, source: Sequence[str] = (), target: Sequence[str] = ()
    ) -> DataFrame:
        """Match a one-hop pattern, returning each edge between existing nodes with the selected properties of both."""
        source_node = EDGES[edge_type].src
        source_nodes_df = self.nodes(source_node.name).select(
            source_node.id_column, *source
        )
        return lookup_join(
            self.follow(edge_type, *target), source_nodes_df, source_node.id_column
        )

    def _pairs(self, edge: EdgeType) -> DataFrame:
        return self._tables[edge.name]


class TableGraph(Graph):
    """A graph view read directly from the seven relational tables, equivalent to the result of migrating them."""

    def nodes(self, label: str) -> DataFrame:
        return build_nodes(self._tables, NODES[label])

    def follow(self, edge_type: str, *properties: str) -> DataFrame:
        edge = EDGES[edge_type]
        if edge.source is not edge.dst.source:
            return super().follow(edge_type, *properties)
        # The edge is a foreign key on the target's own row, so no join is needed.
        target_nodes_df = build_nodes(self._tables, edge.dst, edge.src.id_column)
        return target_nodes_df.select(
            edge.dst.id_column, edge.src.id_column, *properties
        )

    def _pairs(self, edge: EdgeType) -> DataFrame:
        return get_distinct_source_pairs(self._tables, edge)


def build_nodes(db: Tables, node: NodeType, *extra_columns: str) -> DataFrame:
    """Build one node per distinct id in the label's source table."""
    df = db[node.source.name]
    if node.source.has_copies:
        df = deduplicate_by_key(df, node.id_column)
    property_exprs = (
        f"CAST({column} AS {node.columns[name]}) AS {name}"
        for name, column in node.properties.items()
    )
    return df.selectExpr(node.id_column, *property_exprs, *extra_columns)


def get_distinct_source_pairs(db: Tables, edge: EdgeType) -> DataFrame:
    """Return the distinct id pairs in the edge type's source table, whether or not their nodes exist."""
    return deduplicate_by_key(get_source_pairs(db, edge), *edge.key)


def get_source_pairs(db: Tables, edge: EdgeType) -> DataFrame:
    """Return the non-null id pairs in the edge type's source table, including duplicates."""
    pairs_df = db[edge.source.name].selectExpr(
        f"{edge.src.id_column} AS src", f"{edge.dst.id_column} AS dst"
    )
    return pairs_df.filter("src IS NOT NULL AND dst IS NOT NULL")


def _ids(graph: Tables, node: NodeType, alias: str) -> DataFrame:
    return graph[node.name].selectExpr(f"{node.id_column} AS {alias}")


def build_graph_tables(db: Tables) -> Tables:
    """Build the nine graph tables from `db`. A row with a null or unknown parent produces a node but no edge."""

    def build_table(name: str) -> DataFrame:
        if name in NODES:
            return build_nodes(db, NODES[name])
        edges_df = source_pairs_df = get_source_pairs(db, EDGES[name])
        for endpoint, node in EDGES[name].referring_ends.items():
            edges_df = bounded_lookup_join(
                edges_df,
                _ids(graph, node, endpoint),
                endpoint,
                how="semi",
                source=source_pairs_df,
            )
        return deduplicate_by_key(
            edges_df.select("src", "dst"), "src", "dst", source=source_pairs_df
        )

    graph = LazyTables(ELEMENT_NAMES, build_table)
    return graph


def with_source_ids(db: Tables, graph: Tables, labels: Collection[str]) -> Tables:
    """Return the graph with each table in `labels` replaced by the union of its ids and its source table's ids."""

    def build_table(name: str) -> DataFrame:
        if name not in labels:
            return graph[name]
        node = NODES[name]
        return (
            graph[name]
            .select(node.id_column)
            .union(db[node.source.name].select(node.id_column))
        )

    return LazyTables(ELEMENT_NAMES, build_table)


def drop_dangling_edges(
    pairs_df: DataFrame, node_tables: Tables, edge: EdgeType
) -> DataFrame:
    """Keep the source pairs whose nodes exist. `node_tables` are prefiltered to referenced ids to limit data movement."""
    source_pairs_df = pairs_df
    for endpoint, node in edge.referring_ends.items():
        referenced_ids = KeySet.of(
            deduplicate_by_key(source_pairs_df.select(endpoint), endpoint), endpoint
        )
        pairs_df = bounded_lookup_join(
            pairs_df,
            referenced_ids.found_in(_ids(node_tables, node, endpoint)),
            endpoint,
            how="semi",
            source=source_pairs_df,
        )
    return pairs_df.select(*edge.key)


def _compare_edge_pairs(db: Tables, graph: Tables, edge: EdgeType) -> DataFrame:
    """Flag whether each distinct pair is in the graph (`stored`) and in the source table (`offered`)."""
    tagged_dfs = [
        graph[edge.name].selectExpr("src", "dst", "true AS stored"),
        get_source_pairs(db, edge).selectExpr("src", "dst", "false AS stored"),
    ]
    flag_exprs = (
        F.expr("bool_or(stored) AS stored"),
        F.expr("bool_or(NOT stored) AS offered"),
    )
    return union_by_name(tagged_dfs).groupBy("src", "dst").agg(*flag_exprs)


def find_stale_nodes(db: Tables, graph: Tables, node: NodeType) -> DataFrame:
    """Return the ids of stored nodes that are no longer in the label's source table."""
    return (
        graph[node.name]
        .select(node.id_column)
        .join(build_nodes(db, node), node.id_column, "anti")
    )


def find_stale_edges(db: Tables, graph: Tables, edge: EdgeType) -> DataFrame:
    """Return stored edges that are missing from the source table or have an endpoint missing from `graph`."""
    edges_df = _compare_edge_pairs(db, graph, edge).filter("stored")
    for endpoint, node in (("src", edge.src), ("dst", edge.dst)):
        edges_df = lookup_join(
            edges_df,
            _ids(graph, node, endpoint).selectExpr(endpoint, f"true AS has_{endpoint}"),
            endpoint,
            how="left",
        )
    return edges_df.filter("(offered AND has_src AND has_dst) IS NOT TRUE").select(
        "src", "dst"
    )


def listed(name: str, df: DataFrame, *columns: str) -> DataFrame:
    """Project nodes or edges to `element`, `src`, `dst` and `columns`. A node has its id in `src` and a null `dst`."""
    src, dst, *_ = *ELEMENT_TYPES[name].key, "bigint(NULL)"
    return df.selectExpr(
        f"'{name}' AS element", f"{src} AS src", f"{dst} AS dst", *columns
    )


def build_node_export(graph: Tables) -> DataFrame:
    """Union all nodes into the `graph_node` table. Columns that belong to other labels are null."""
    nodes_df = union_by_name(
        graph[label].selectExpr(f"'{label}' AS label", "*") for label in NODES
    )
    return nodes_df.selectExpr(*FEEDS["graph_node"])


def build_edge_export(graph: Tables) -> DataFrame:
    """Union all edges into the `graph_edge` table, with each endpoint in its label's id column."""
    edges_df = union_by_name(
        graph[name].selectExpr(
            f"'{name}' AS edge_type",
            f"src AS {edge.src.id_column}",
            f"dst AS {edge.dst.id_column}",
        )
        for name, edge in EDGES.items()
    )
    return edges_df.selectExpr(*FEEDS["graph_edge"])


def split_export(export: Tables) -> Tables:
    """Split the exported `graph_node` and `graph_edge` tables into the nine graph tables.

    Only well-formed rows are kept: those with a known label or type and exactly its id columns populated.
    Duplicate rows are removed.
    """

    def build_table(name: str) -> DataFrame:
        if name in NODES:
            node = NODES[name]
            df = export["graph_node"].filter(
                f"label = '{name}' AND {_has_only_node_ids_sql(node)}"
            )
            return deduplicate_by_key(df.selectExpr(*node.columns), node.id_column)
        edge = EDGES[name]
        df = export["graph_edge"].filter(
            f"edge_type = '{name}' AND {_has_only_node_ids_sql(edge.src, edge.dst)}"
        )
        return get_distinct_source_pairs({edge.source.name: df}, edge)

    return LazyTables(ELEMENT_NAMES, build_table)


def find_malformed_rows(export: Tables) -> DataFrame:
    """Return the distinct `graph_node` and `graph_edge` rows that `split_export` rejects, with the columns of both."""
    is_valid_node_sql = " OR ".join(
        f"label = '{name}' AND {_has_only_node_ids_sql(node)}"
        for name, node in NODES.items()
    )
    is_valid_edge_sql = " OR ".join(
        f"edge_type = '{name}' AND {_has_only_node_ids_sql(edge.src, edge.dst)}"
        for name, edge in EDGES.items()
    )
    valid_conditions = {
        "graph_node": is_valid_node_sql,
        "graph_edge": is_valid_edge_sql,
    }
    return union_by_name(
        export[name].filter(f"({condition}) IS NOT TRUE").distinct()
        for name, condition in valid_conditions.items()
    )


def _has_only_node_ids_sql(*nodes: NodeType) -> str:
    required_id_columns = {node.id_column for node in nodes}
    return " AND ".join(
        f"{column} IS {'NOT NULL' if column in required_id_columns else 'NULL'}"
        for column in NODE_ID_COLUMNS
    )
