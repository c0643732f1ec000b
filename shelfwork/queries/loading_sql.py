"""SQL implementations of the load queries."""

from shelfwork.jobs.load import LOG_COLUMNS
from shelfwork.queries.common_sql import lower
from shelfwork.queries.harvest_sql import RECORDS
from shelfwork.schema import TABLES


def _build_load_ctes(onto_stored: bool) -> str:
    """Build the `old_<table>` and `new_<table>` CTEs for each target table, plus the `load_log` CTE."""
    old_table_ctes = ", ".join(
        f"old_{name} AS (FROM {name} WHERE {onto_stored})" for name in LOG_COLUMNS
    )
    count_exprs = ", ".join(
        f"(SELECT count(*) FROM new_{name} added WHERE added.batch_id = batch.batch_id) AS {column}"
        for name, column in LOG_COLUMNS.items()
    )
    return f"""{RECORDS}, {old_table_ctes},
new_archive_document AS MATERIALIZED (
    SELECT (SELECT coalesce(max(doc_id), 0) FROM old_archive_document)
           + row_number() OVER (ORDER BY batch_id, pos) AS doc_id, *
    FROM (SELECT DISTINCT ON (identifier) * FROM archive WHERE valid ORDER BY batch_id, pos)
    ANTI JOIN old_archive_document USING (identifier)
),
new_book AS MATERIALIZED (
    SELECT (SELECT coalesce(max(book_id), 0) FROM old_book)
           + row_number() OVER (ORDER BY batch_id, pos) AS book_id, *
    FROM (SELECT DISTINCT ON (cover_edition_key) * FROM catalog WHERE valid ORDER BY batch_id, pos)
    ANTI JOIN old_book USING (cover_edition_key)
),
all_books AS MATERIALIZED (
    SELECT book_id, cover_edition_key, {lower("title")} AS title, batch_id FROM new_book
    UNION ALL
    SELECT book_id, cover_edition_key, {lower("title")}, (SELECT min(batch_id) FROM harvest_batch) FROM old_book
),
all_documents AS MATERIALIZED (
    SELECT doc_id, {lower("title")} AS title, batch_id FROM new_archive_document
    UNION ALL
    SELECT doc_id, {lower("title")}, (SELECT min(batch_id) FROM harvest_batch) FROM old_archive_document
),
resolved AS MATERIALIZED (
    SELECT catalog.*, book_id FROM catalog JOIN all_books USING (cover_edition_key)
    WHERE keyed AND all_books.batch_id <= catalog.batch_id
    QUALIFY row_number() OVER (PARTITION BY catalog.batch_id, pos ORDER BY book_id) = 1
),
mentions AS MATERIALIZED (
    SELECT batch_id, false AS is_key, pos, generate_subscripts(author_name, 1) AS place,
           unnest(author_name) AS name, NULL AS book_id, cover_edition_key
    FROM catalog
    UNION ALL
    SELECT batch_id, true, pos, generate_subscripts(author_key, 1), unnest(author_key), book_id, cover_edition_key
    FROM resolved
),
new_author AS MATERIALIZED (
    SELECT (SELECT coalesce(max(author_id), 0) FROM old_author)
           + row_number() OVER (ORDER BY batch_id, is_key, pos, place) AS author_id,
           name AS author_name, batch_id
    FROM (
        SELECT *, row_number() OVER (PARTITION BY name ORDER BY batch_id, is_key, pos, place) AS overall,
               row_number() OVER (PARTITION BY name, batch_id ORDER BY is_key, pos, place) AS in_batch
        FROM mentions
    )
    WHERE IF(is_key, overall = 1 AND name NOT IN (SELECT author_name FROM old_author), in_batch = 1)
),
new_book_author AS MATERIALIZED (
    FROM (
        SELECT cover_edition_key, name AS author_key, min(batch_id) AS batch_id, book_id,
               min(author_id) AS author_id
        FROM mentions
        JOIN (FROM old_author UNION ALL SELECT author_id, author_name FROM new_author) ON author_name = name
        WHERE is_key GROUP BY ALL
    ) ANTI JOIN old_book_author USING (book_id, author_id)
),
new_book_edition AS MATERIALIZED (
    SELECT (SELECT coalesce(max(edition_id), 0) FROM old_book_edition)
           + row_number() OVER (ORDER BY batch_id, pos) AS edition_id,
           book_id, cover_edition_key, edition_count AS edition_number, first_publish_year AS edition_year,
           language, batch_id
    FROM resolved WHERE edition_count > 0 AND first_publish_year > 0 AND language != ''
),
title_matches AS MATERIALIZED (
    SELECT book_id, doc_id, d.title, greatest(b.batch_id, d.batch_id) AS batch_id
    FROM all_books b JOIN all_documents d ON contains(d.title, b.title)
    WHERE d.batch_id IS NOT NULL
),
new_book_archive_link AS MATERIALIZED (
    SELECT row_number() OVER () AS link_id, book_id, doc_id, batch_id
    FROM title_matches m ANTI JOIN old_book_archive_link USING (book_id, doc_id)
    WHERE doc_id = (SELECT max(doc_id) FROM all_documents d WHERE d.title = m.title AND d.batch_id <= m.batch_id)
),
load_log AS (SELECT batch_id, subject, {count_exprs} FROM harvest_batch batch)"""


LOAD = _build_load_ctes(onto_stored=False)
_LOAD_ONTO_STORED = _build_load_ctes(onto_stored=True)

_NEW_DOCUMENTS = (
    f"SELECT {', '.join(TABLES['archive_document'].columns)} FROM new_archive_document"
)
LOAD_DOCUMENTS = f"WITH {LOAD} {_NEW_DOCUMENTS}"
INSERT_NEW_DOCUMENTS = f"WITH {_LOAD_ONTO_STORED} {_NEW_DOCUMENTS}"
LOAD_BOOKS = f"WITH {LOAD} SELECT {', '.join(TABLES['book'].columns)} FROM new_book"
LOAD_AUTHORS = f"WITH {LOAD} SELECT author_id, author_name FROM new_author"
LOAD_AUTHORSHIP = f"WITH {LOAD} SELECT * FROM new_book_author"
LOAD_EDITIONS = f"WITH {LOAD} SELECT * EXCLUDE (batch_id) FROM new_book_edition"

LOAD_AUTHORSHIP_BY_NAME = f"""
WITH {LOAD},
credits AS (
    SELECT batch_id, pos, book_id, cover_edition_key, generate_subscripts(author_key, 1) AS place,
           unnest(author_key) AS key, unnest(IF(len(author_key) = len(author_name), author_name, author_key)) AS name
    FROM resolved
),
people AS (
    SELECT key, name, row_number() OVER (ORDER BY batch_id, pos, place) AS author_id
    FROM (SELECT DISTINCT ON (key) * FROM credits ORDER BY batch_id, pos, place)
)
SELECT cover_edition_key, key AS author_key, people.name AS author_name, min(batch_id) AS batch_id, book_id, author_id
FROM credits JOIN people USING (key) GROUP BY ALL"""

DOCUMENT_VERSION_HISTORY = f"""
WITH {RECORDS},
sightings AS (
    SELECT archive.*, fetched_at::TIMESTAMP AS seen, (title, creator, year, language, archive.subject) AS state,
           row_number() OVER (PARTITION BY identifier ORDER BY fetched_at, batch_id, pos) AS place
    FROM archive JOIN harvest_batch USING (batch_id) WHERE valid
),
changes AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY identifier ORDER BY place) AS changed FROM sightings
),
versions AS (
    SELECT identifier, version, title, creator, year, language, subject, last(downloads ORDER BY place) AS downloads,
           min(seen) AS valid_from, count(*) AS num_records
    FROM (SELECT *, (sum(changed::INT) OVER (PARTITION BY identifier ORDER BY place))::INT AS version FROM changes)
    GROUP BY ALL
)
SELECT * EXCLUDE (num_records), lead(valid_from) OVER (PARTITION BY identifier ORDER BY version) AS valid_to,
       num_records
FROM versions"""

LOAD_LINKS = f"""
WITH {LOAD}
SELECT cover_edition_key, identifier, link.batch_id
FROM new_book_archive_link link JOIN new_book USING (book_id) JOIN new_archive_document USING (doc_id)"""

LOAD_DATABASE = f"WITH {LOAD} SELECT * EXCLUDE (subject) FROM load_log"

_TABLE_GROWTH = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM old_{name}) AS rows_before,"
    f" count(*) AS rows_added FROM new_{name}"
    for name in LOG_COLUMNS
)
LOAD_ONTO_STORED_DATABASE = f"""
WITH {_LOAD_ONTO_STORED} SELECT *, rows_before + rows_added AS rows_after FROM ({_TABLE_GROWTH})"""

_TABLE_SIZES = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count,"
    f" max({TABLES[name].id_column or 'NULL'})::BIGINT AS max_id FROM new_{name}"
    for name in LOG_COLUMNS
)
RESUME_INTERRUPTED_LOAD = (
    f"WITH {LOAD} {_TABLE_SIZES} UNION ALL SELECT 'archive_stats', 0, NULL"
)

HARVEST_TO_TOP_BOOKS = f"""
WITH {LOAD},
totals AS (
    SELECT book_id, coalesce(sum(downloads), 0)::BIGINT AS total_downloads
    FROM new_book_archive_link JOIN new_archive_document USING (doc_id) GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY total_downloads DESC, book_id)::INT AS rank,
       cover_edition_key, title, first_publish_year AS year, total_downloads
FROM new_book JOIN totals USING (book_id) WHERE first_publish_year > 1950 ORDER BY rank LIMIT 5"""
