"""Rebuild the seven relational tables from a graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.operators.counting import union_by_name
from shelfwork.operators.joins import lookup_join
from shelfwork.operators.ordering import assign_sequential_ids
from shelfwork.plans.graph import find_malformed_rows, split_export
from shelfwork.schema import EDGES, FEEDS, NODES, TABLES, EdgeType, NodeType, Tables
from shelfwork.sources.scratch import materialize_all
from shelfwork.sources.tables import create_empty_tables

# A cast alone would also accept other formats, such as '2024-1-5', '2024' or a value with a time component.
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def build_tables_from_graph(graph: Tables) -> dict[str, DataFrame]:
    """Build the seven tables and `graph_quarantine` from a graph's nine tables or its two export tables.

    Every node becomes a row, even if it violates schema constraints. An edition or a report gets its lowest parent
    id, or null if it has no parent. Links get sequential ids from 1, ordered by their endpoint ids.
    """
    is_export = "graph_node" in graph
    export = (
        graph if is_export else create_empty_tables(graph["Book"].sparkSession, FEEDS)
    )
    graph = materialize_all(split_export(graph)) if is_export else graph
    edges = materialize_all(
        {name: _validate_edges(graph, edge_type) for name, edge_type in EDGES.items()}
    )

    rows_by_table = {
        node_type.source.name: _select_table_columns(graph[name], node_type)
        for name, node_type in NODES.items()
    }
    for name, edge_type in EDGES.items():
        table, endpoint_columns = edge_type.source, [
            edge_type.src.id_column,
            edge_type.dst.id_column,
        ]
        valid_edges = edges[name].filter("reason IS NULL").select(endpoint_columns)
        if table is edge_type.dst.source:
            rows_by_table[table.name] = rows_by_table[table.name].join(
                valid_edges, edge_type.dst.id_column, "left"
            )
        else:
            rows_by_table[table.name] = (
                assign_sequential_ids(valid_edges, endpoint_columns, table.id_column)
                if table.id_column
                else valid_edges
            )
    tables = {
        name: rows_by_table[name].select(*table.columns)
        for name, table in TABLES.items()
    }
    malformed = find_malformed_rows(export).selectExpr("'malformed' AS reason", "*")
    return tables | {
        "graph_quarantine": union_by_name([malformed, *edges.values()]).filter(
            "reason IS NOT NULL"
        )
    }


def _select_table_columns(nodes: DataFrame, node_type: NodeType) -> DataFrame:
    def property_sql(name: str, column: str) -> str:
        is_date = node_type.source.columns[column] == "date"
        return (
            f"IF({name} RLIKE r'{ISO_DATE_PATTERN}', try_cast({name} AS date), NULL)"
            if is_date
            else name
        )

    columns = (
        f"{property_sql(name, column)} AS {column}"
        for name, column in node_type.properties.items()
    )
    return nodes.selectExpr(node_type.id_column, *columns)


def _validate_edges(graph: Tables, edge_type: EdgeType) -> DataFrame:
    """Return the edges of one type in export format, with a rejection `reason` that is null for valid edges."""
    edges = graph[edge_type.name]
    for endpoint, node_type in zip(edge_type.key, (edge_type.src, edge_type.dst)):
        nodes = graph[node_type.name].selectExpr(
            f"{node_type.id_column} AS {endpoint}", f"true AS has_{endpoint}"
        )
        edges = lookup_join(edges, nodes, endpoint, how="left")
    if edge_type.source is edge_type.dst.source:
        parents = (
            edges.filter("has_src AND has_dst")
            .groupBy("dst")
            .agg(F.expr("min(src) AS parent"))
        )
        edges = lookup_join(edges, parents, "dst", how="left")
    else:
        edges = edges.selectExpr("*", "src AS parent")
    return edges.selectExpr(
        "CASE WHEN (has_src AND has_dst) IS NOT TRUE THEN 'missing_node'"
        " WHEN src > parent THEN 'surplus_parent' END AS reason",
        f"'{edge_type.name}' AS edge_type",
        f"src AS {edge_type.src.id_column}",
        f"dst AS {edge_type.dst.id_column}",
    )
