"""Graph migration queries in plain SQL."""

from shelfwork.queries.common_sql import exported_rows_sql
from shelfwork.schema import EDGES, FEEDS, NODES, TABLES, NodeType


def _build_nodes_sql(node: NodeType, relation: str, properties) -> str:
    values = ", ".join(f"{name}::VARCHAR" for name in properties)
    return f"SELECT '{node.name}' AS element, {node.id_column} AS id, [{values}] AS properties FROM {relation}"


def _build_edges_sql(name: str, relation: str) -> str:
    src, dst = EDGES[name].src, EDGES[name].dst
    return (
        f"SELECT '{name}' AS element, '{src.name}' AS src_label, {src.id_column} AS src,"
        f" '{dst.name}' AS dst_label, {dst.id_column} AS dst FROM {relation}"
    )


def _build_valid_edges_sql(edges: str, nodes: str) -> str:
    """Build SQL that selects the edges whose source and destination both exist in `nodes`."""
    return (
        f"FROM {edges} e SEMI JOIN {nodes} a ON a.element = e.src_label AND a.id = e.src"
        f" SEMI JOIN {nodes} b ON b.element = e.dst_label AND b.id = e.dst"
    )


_SOURCE_NODES = " UNION ".join(
    _build_nodes_sql(node, node.source.name, node.properties.values())
    for node in NODES.values()
)
_SOURCE_EDGES = " UNION ".join(
    _build_edges_sql(name, edge.source.name) for name, edge in EDGES.items()
)
_STORED_NODES = " UNION ".join(
    _build_nodes_sql(node, exported_rows_sql(name), node.properties)
    for name, node in NODES.items()
)
_STORED_EDGES = " UNION ".join(
    _build_edges_sql(name, exported_rows_sql(name)) for name in EDGES
)

_SOURCE_CTES = f"source_node AS MATERIALIZED ({_SOURCE_NODES}), source_edge AS MATERIALIZED ({_SOURCE_EDGES})"
_SOURCE_AND_STORED_CTES = f"""{_SOURCE_CTES},
stored_node AS MATERIALIZED ({_STORED_NODES}),
stored_edge AS MATERIALIZED ({_STORED_EDGES}),
accepted_edge AS ({_build_valid_edges_sql("source_edge", "(FROM source_node UNION FROM stored_node)")})"""


def _build_element_count_sql(table: str, relation: str, element_types: dict) -> str:
    names = [
        name
        for name, element_type in element_types.items()
        if element_type.source.name == table
    ]
    return f"(SELECT count(*) FROM {relation} WHERE list_contains({names}, element))"


_MIGRATION_STEPS = " UNION ALL ".join(
    f"SELECT {step} AS step, '{table}' AS source_table, count(*) AS rows_read,"
    f" {_build_element_count_sql(table, 'source_node', NODES)} AS nodes, {_build_element_count_sql(table, 'edge', EDGES)} AS edges"
    f" FROM {table}"
    for step, table in enumerate(TABLES, 1)
)
MIGRATE_TO_GRAPH = f"WITH {_SOURCE_CTES}, edge AS MATERIALIZED ({_build_valid_edges_sql('source_edge', 'source_node')}) {_MIGRATION_STEPS}"

REMIGRATE_ONTO_STORED_GRAPH = f"""
WITH {_SOURCE_AND_STORED_CTES},
actions AS (
    SELECT element, CASE WHEN old.id IS NULL THEN 'created' WHEN new.id IS NULL THEN 'graph_only'
                         WHEN old.properties IS DISTINCT FROM new.properties THEN 'updated'
                         ELSE 'unchanged' END AS action
    FROM stored_node old FULL JOIN source_node new USING (element, id)
    UNION ALL SELECT element, 'created' FROM (FROM accepted_edge EXCEPT FROM stored_edge)
    UNION ALL SELECT element, 'unchanged' FROM (FROM stored_edge INTERSECT FROM source_edge)
    UNION ALL SELECT element, 'graph_only' FROM (FROM stored_edge EXCEPT FROM source_edge)
)
SELECT element, count(*) FILTER (action = 'created') AS created, count(*) FILTER (action = 'updated') AS updated,
       count(*) FILTER (action = 'unchanged') AS unchanged,
       count(*) FILTER (action = 'graph_only') AS graph_only, count(action) AS total
FROM (SELECT unnest({[*NODES, *EDGES]}) AS element) LEFT JOIN actions USING (element) GROUP BY element"""

_DOCUMENT_COLUMNS = ", ".join(NODES["ArchiveDocument"].columns)
MERGE_DOCUMENT_NODES = f"""
WITH old AS (SELECT {_DOCUMENT_COLUMNS} FROM {exported_rows_sql("ArchiveDocument")}),
new AS (SELECT {_DOCUMENT_COLUMNS} FROM archive_document)
SELECT *, 'created' AS action FROM new ANTI JOIN old USING (doc_id)
UNION ALL SELECT *, 'graph_only' FROM old ANTI JOIN new USING (doc_id)
UNION ALL SELECT *, 'unchanged' FROM (FROM new INTERSECT FROM old)
UNION ALL SELECT *, 'updated' FROM (FROM new EXCEPT FROM old) SEMI JOIN old USING (doc_id)"""

MERGE_GRAPH_EDGES = f"""
WITH {_SOURCE_AND_STORED_CTES}
SELECT element AS edge_type, src, dst, false AS is_new FROM stored_edge
UNION ALL SELECT element, src, dst, true FROM (FROM accepted_edge EXCEPT FROM stored_edge)"""

PRUNE_STALE_GRAPH = f"""
WITH {_SOURCE_AND_STORED_CTES},
kept_node AS (FROM stored_node SEMI JOIN source_node USING (element, id)),
kept_edge AS ({_build_valid_edges_sql("(FROM stored_edge INTERSECT FROM source_edge)", "kept_node")})
SELECT element, id AS src, NULL::BIGINT AS dst FROM (FROM stored_node EXCEPT FROM kept_node)
UNION ALL SELECT element, src, dst FROM (FROM stored_edge EXCEPT FROM kept_edge)"""

EXPORT_GRAPH_NODES = f"""
SELECT {", ".join(FEEDS["graph_node"])} FROM (
    SELECT 'Author' AS label, author_id, author_name AS name FROM author
    UNION ALL BY NAME SELECT 'Book' AS label, * FROM book
    UNION ALL BY NAME SELECT 'BookEdition' AS label, * EXCLUDE (book_id) FROM book_edition
    UNION ALL BY NAME SELECT 'ArchiveDocument' AS label, * FROM archive_document
    UNION ALL BY NAME SELECT DISTINCT 'ArchiveStats' AS label, stat_id, daily_downloads,
        strftime(last_access_date, '%Y-%m-%d') AS last_access_date FROM archive_stats
)"""

EXPORT_GRAPH_EDGES = f"""
SELECT DISTINCT {", ".join(FEEDS["graph_edge"])} FROM (
    SELECT 'WROTE' AS edge_type, * FROM book_author SEMI JOIN author USING (author_id) SEMI JOIN book USING (book_id)
    UNION ALL BY NAME SELECT 'HAS_EDITION' AS edge_type, * FROM book_edition SEMI JOIN book USING (book_id)
    UNION ALL BY NAME SELECT 'HAS_STATS' AS edge_type, * FROM archive_stats SEMI JOIN archive_document USING (doc_id)
    UNION ALL BY NAME SELECT 'LINKED_TO' AS edge_type, * FROM book_archive_link
        SEMI JOIN book USING (book_id) SEMI JOIN archive_document USING (doc_id)
)"""

REBUILD_TABLES_FROM_GRAPH = f"""
WITH stored_node AS MATERIALIZED ({_STORED_NODES}),
stored_edge AS ({_STORED_EDGES}),
usable AS MATERIALIZED ({_build_valid_edges_sql("stored_edge", "stored_node")})
SELECT table_name, author_id, book_id, edition_id, doc_id, stat_id, link_id, author_name, title, first_publish_year,
       cover_edition_key, has_fulltext, edition_number, edition_year, language, identifier, creator, year, downloads,
       subject, last_access_date, daily_downloads
FROM (
    SELECT 'author' AS table_name, author_id, name AS author_name FROM {exported_rows_sql("Author")}
    UNION ALL BY NAME SELECT 'book' AS table_name, {", ".join(NODES["Book"].columns)} FROM {exported_rows_sql("Book")}
    UNION ALL BY NAME SELECT 'archive_document' AS table_name, {_DOCUMENT_COLUMNS} FROM {exported_rows_sql("ArchiveDocument")}
    UNION ALL BY NAME SELECT 'book_edition' AS table_name, edition_id, edition_number, edition_year, language,
        (SELECT min(src) FROM usable WHERE element = 'HAS_EDITION' AND dst = edition_id) AS book_id
        FROM {exported_rows_sql("BookEdition")}
    UNION ALL BY NAME SELECT 'archive_stats' AS table_name, stat_id, daily_downloads,
        (SELECT day FROM (SELECT try_cast(last_access_date AS DATE) AS day)
         WHERE length(last_access_date) = 10 AND day::VARCHAR = last_access_date) AS last_access_date,
        (SELECT min(src) FROM usable WHERE element = 'HAS_STATS' AND dst = stat_id) AS doc_id
        FROM {exported_rows_sql("ArchiveStats")}
    UNION ALL BY NAME SELECT 'book_author' AS table_name, src AS author_id, dst AS book_id
        FROM usable WHERE element = 'WROTE'
    UNION ALL BY NAME SELECT 'book_archive_link' AS table_name, src AS book_id, dst AS doc_id,
        row_number() OVER (ORDER BY src, dst) AS link_id FROM usable WHERE element = 'LINKED_TO'
)"""
