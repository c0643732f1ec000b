"""SQL implementations of the constraint checks and deletions."""

from collections.abc import Sequence

from shelfwork.queries.common_sql import lower
from shelfwork.schema import TABLES, Table


def _key_match_condition(key_columns: Sequence[str]) -> str:
    return " AND ".join(f"other.{column} = checked.{column}" for column in key_columns)


def _violation_conditions(table: Table) -> dict[str, dict[str, str]]:
    """Return the SQL conditions that detect violations, keyed by constraint type and then by column names."""
    return {
        "required": {column: f"{column} IS NULL" for column in table.required},
        "range": {
            column: f"{column} < {min_value}"
            for column, min_value in table.minimums.items()
        },
        "unique": {
            ",".join(
                key
            ): f"(SELECT count(*) FROM {table.name} other WHERE {_key_match_condition(key)}) > 1"
            for key in table.unique_keys
        },
        "foreign_key": {
            column: f"{column} IS NOT NULL AND {column} NOT IN (SELECT {column} FROM {parent})"
            for column, parent in table.foreign_keys.items()
        },
    }


def _violated_columns_sql(conditions: dict[str, str]) -> str:
    name_exprs = (
        f"IF({condition}, '{name}', NULL)" for name, condition in conditions.items()
    )
    return f"concat_ws(',', {', '.join(name_exprs)})"


AUDIT_STORED_TABLES = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, '{rule}' AS rule, (SELECT count(*) FROM {name}) AS rows_checked,"
    f" count(*) AS rows_failing FROM {name} checked WHERE {' OR '.join(conditions.values()) or 'false'}"
    for name, table in TABLES.items()
    for rule, conditions in _violation_conditions(table).items()
)

_CHECKED_ROWS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, concat_ws(',', {', '.join(table.primary_key)}) AS row_key,"
    f" '{rule}' AS rule, {_violated_columns_sql(conditions)} AS column_names FROM {name} checked"
    for name, table in TABLES.items()
    for rule, conditions in _violation_conditions(table).items()
    if conditions
)
LIST_RULE_VIOLATIONS = f"SELECT *, count(*) AS num_rows FROM ({_CHECKED_ROWS}) WHERE column_names != '' GROUP BY ALL"

CHECK_REQUIRED_COLUMNS = " UNION ALL ".join(
    f"SELECT row_id, table_name, '{column}' AS column_name"
    f" FROM staged_row WHERE table_name = '{name}' AND {column} IS NULL"
    for name, table in TABLES.items()
    for column in table.required
)

CHECK_VALUE_RANGES = " UNION ALL ".join(
    f"SELECT row_id, table_name, '{column}' AS column_name, {column} AS bad_value"
    f" FROM staged_row WHERE table_name = '{name}' AND {column} < {min_value}"
    for name, table in TABLES.items()
    for column, min_value in table.minimums.items()
)

_KEY_OCCURRENCES = " UNION ALL ".join(
    f"""SELECT row_id, table_name, '{",".join(key)}' AS key_name,
        EXISTS (FROM {name} other WHERE {_key_match_condition(key)}) AS in_stored,
        (SELECT count(*) FROM staged_row other WHERE {_key_match_condition(["table_name", *key])}) AS staged_rows
    FROM staged_row checked WHERE table_name = '{name}'"""
    for name, table in TABLES.items()
    for key in table.unique_keys
)
CHECK_UNIQUE_KEYS = (
    f"SELECT * FROM ({_KEY_OCCURRENCES}) WHERE in_stored OR staged_rows > 1"
)

CHECK_FOREIGN_KEYS = " UNION ALL ".join(
    f"""SELECT row_id, table_name, '{column}' AS column_name, {column} AS missing_id
    FROM staged_row ANTI JOIN {parent} USING ({column})
    ANTI JOIN (SELECT {column} FROM staged_row WHERE table_name = '{parent}') USING ({column})
    WHERE table_name = '{name}' AND {column} IS NOT NULL"""
    for name, table in TABLES.items()
    for column, parent in table.foreign_keys.items()
)

DELETE_CASCADE = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS rows_before, count(doomed.{column}) AS rows_deleted,
        rows_before - rows_deleted AS rows_after
    FROM {name} LEFT JOIN (
        SELECT {column} FROM {parent} INTERSECT SELECT {column} FROM delete_request
    ) doomed USING ({column})"""
    for name, column, parent in (
        ("author", "author_id", "author"),
        ("book_author", "author_id", "author"),
        ("archive_document", "doc_id", "archive_document"),
        ("archive_stats", "doc_id", "archive_document"),
        ("book_archive_link", "doc_id", "archive_document"),
    )
)

BLOCKED_BOOK_DELETIONS = """
SELECT DISTINCT request_id, book_id
FROM delete_request SEMI JOIN book USING (book_id) SEMI JOIN book_archive_link USING (book_id)"""

DELETE_BOOKS_GUARDED = f"""
WITH blocker AS ({BLOCKED_BOOK_DELETIONS}),
deleted AS (
    SELECT DISTINCT ON (book_id) request_id, book_id
    FROM delete_request SEMI JOIN book USING (book_id) ANTI JOIN blocker USING (request_id) ORDER BY request_id
)
SELECT id AS request_id, IF(id IN (SELECT request_id FROM blocker), 'refused', 'done') AS status,
       (SELECT count(*) FROM blocker WHERE request_id = id) AS blockers,
       (SELECT count(*) FROM deleted WHERE request_id = id) AS books_deleted,
       (SELECT count(*) FROM deleted JOIN book_edition USING (book_id) WHERE request_id = id)
           AS editions_deleted,
       (SELECT count(*) FROM deleted JOIN book_author USING (book_id) WHERE request_id = id)
           AS authorship_deleted
FROM (SELECT DISTINCT request_id AS id FROM delete_request WHERE book_id IS NOT NULL)"""

MERGE_DUPLICATE_BOOKS = f"""
WITH RECURSIVE works AS MATERIALIZED (
    SELECT book_id, author_id, {lower("title")} AS title
    FROM book JOIN book_author USING (book_id) JOIN author USING (author_id)
    WHERE title != '' AND author_name NOT IN ('Anonymous', 'Various hands')
),
matches AS MATERIALIZED (
    SELECT DISTINCT a.book_id, b.book_id AS other FROM works a JOIN works b USING (author_id, title)
),
connected AS (
    FROM matches UNION SELECT c.book_id, m.other FROM connected c JOIN matches m ON m.book_id = c.other
),
members AS MATERIALIZED (
    SELECT book_id, min(other) AS kept, count(*) AS group_size FROM connected GROUP BY book_id HAVING group_size > 1
)
SELECT book_id, kept AS kept_book_id, group_size,
       (SELECT count(DISTINCT author_id) FROM book_author JOIN members USING (book_id) WHERE kept = own.kept)
           AS num_authors,
       (SELECT count(*) FROM book_edition JOIN members USING (book_id) WHERE kept = own.kept) AS num_editions,
       (SELECT count(*) FROM book_archive_link JOIN members USING (book_id) WHERE kept = own.kept) AS num_links
FROM members own"""
