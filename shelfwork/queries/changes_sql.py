"""Reference SQL for three commits. `book_0` is the initial snapshot, `book_1` follows the first commit, and so on."""

from shelfwork.queries.common_sql import lower
from shelfwork.queries.linking_sql import LINK_BY_TITLE
from shelfwork.schema import EDGES, NODES, TABLES, Table


def _after_insert_cte(table: Table) -> str:
    """Build CTEs that sequentially try to insert valid staged rows with no stored key conflict or missing parent."""
    name = table.name
    columns = ", ".join(table.columns)
    predicates = [f"{column} IS NOT NULL" for column in table.required]
    predicates += [
        f"coalesce({column} >= {minimum}, true)"
        for column, minimum in table.minimums.items()
    ]
    for column, parent in table.foreign_keys.items():
        predicates.append(
            f"({column} IS NULL OR {column} IN (SELECT {column} FROM {parent}_1))"
        )
    anti_joins = " ".join(
        f"ANTI JOIN {name} k{n} USING ({', '.join(key)})"
        for n, key in enumerate(table.unique_keys)
    )
    candidates = f"FROM staged_row {anti_joins} WHERE table_name = '{name}' AND {' AND '.join(predicates)}"
    if not table.unique:
        deduplicated = f"SELECT DISTINCT ON ({', '.join(table.primary_key)}) {columns} {candidates} ORDER BY row_id"
        return f"{name}_1 AS MATERIALIZED (FROM {name}_0 UNION ALL ({deduplicated}))"
    keys = ", ".join(f"'{column} ' || {column}" for (column,) in table.unique_keys)
    return f"""
{name}_offer AS MATERIALIZED (SELECT {columns}, row_number() OVER (ORDER BY row_id) AS turn, [{keys}] AS own {candidates}),
{name}_walk(turn, taken, admitted) AS (
    SELECT 0::BIGINT, []::VARCHAR[], false
    UNION ALL SELECT offer.turn, IF(taken && own, taken, taken || own), NOT taken && own
    FROM {name}_walk walk JOIN {name}_offer offer ON offer.turn = walk.turn + 1
),
{name}_1 AS MATERIALIZED (
    FROM {name}_0 UNION ALL SELECT {columns} FROM {name}_offer JOIN {name}_walk USING (turn) WHERE admitted
)"""


def _after_delete_cte(table: Table, commit: int, *id_columns: str) -> str:
    anti_joins = " ".join(
        f"ANTI JOIN gone_{column} USING ({column})"
        for column in id_columns
        if column in table.columns
    )
    return f"{table.name}_{commit} AS MATERIALIZED (FROM {table.name}_{commit - 1} {anti_joins})"


def _graph_elements_sql(commit: int) -> str:
    elements = [
        f"SELECT '{name}' AS element, {node.id_column} AS src, NULL::BIGINT AS dst FROM {node.source.name}_{commit}"
        for name, node in NODES.items()
    ]
    for name, edge in EDGES.items():
        endpoint_joins = (
            f"SEMI JOIN {node.source.name}_{commit} USING ({node.id_column})"
            for node in edge.referring_ends.values()
        )
        pairs = f"{edge.src.id_column}, {edge.dst.id_column} FROM {edge.source.name}_{commit}"
        elements.append(f"SELECT '{name}', {pairs} {' '.join(endpoint_joins)}")
    return " UNION ".join(elements)


def _row_keys_sql(commit: int) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, concat_ws(',', {', '.join(table.primary_key)}) AS row_key FROM {name}_{commit}"
        for name, table in TABLES.items()
    )


def _commit_diffs_sql(snapshot_sql, insert_action: str, delete_action: str) -> str:
    return " UNION ALL ".join(
        f"SELECT {commit} AS commit_no, *, '{action}' AS action FROM (({snapshot_sql(left)}) EXCEPT ALL ({snapshot_sql(right)}))"
        for commit in (1, 2, 3)
        for action, left, right in (
            (insert_action, commit, commit - 1),
            (delete_action, commit - 1, commit),
        )
    )


_SNAPSHOT_CTES = f"""WITH RECURSIVE
{", ".join(f"{name}_0 AS (SELECT {', '.join(table.columns)} FROM {name})" for name, table in TABLES.items())},
{", ".join(map(_after_insert_cte, TABLES.values()))},
gone_author_id AS (SELECT author_id FROM author_1 SEMI JOIN delete_request USING (author_id)),
gone_doc_id AS (SELECT doc_id FROM archive_document_1 SEMI JOIN delete_request USING (doc_id)),
{", ".join(_after_delete_cte(table, 2, "author_id", "doc_id") for table in TABLES.values())},
refused AS (FROM delete_request SEMI JOIN book_2 USING (book_id) SEMI JOIN book_archive_link_2 USING (book_id)),
gone_book_id AS (
    SELECT book_id FROM delete_request SEMI JOIN book_2 USING (book_id) ANTI JOIN refused USING (request_id)
),
{", ".join(_after_delete_cte(table, 3, "book_id") for table in TABLES.values())}"""

LIST_TABLE_CHANGES = (
    f"{_SNAPSHOT_CTES} {_commit_diffs_sql(_row_keys_sql, 'inserted', 'deleted')}"
)

SYNC_GRAPH_FROM_CHANGES = (
    f"{_SNAPSHOT_CTES} {_commit_diffs_sql(_graph_elements_sql, 'added', 'removed')}"
)

LINK_AFTER_CHANGES = f"""{_SNAPSHOT_CTES},
books AS MATERIALIZED (SELECT book_id, {lower("title")} AS title FROM book_2),
holders AS MATERIALIZED (SELECT {lower("title")} AS title, max(doc_id) AS doc_id FROM archive_document_2 GROUP BY 1)
SELECT book_id, doc_id FROM books JOIN holders ON contains(holders.title, books.title)
EXCEPT SELECT book_id, doc_id FROM book_archive_link
EXCEPT FROM ({LINK_BY_TITLE})"""
