"""SQL implementations of the graph reports and network metrics."""

from shelfwork.queries.common_sql import LINKS
from shelfwork.queries.search_sql import SEARCH_RANKED, SEARCH_SUBSTRING

BOOKS_IN_YEAR = (
    "SELECT title, first_publish_year FROM book WHERE first_publish_year = 1999"
)
CLUSTERED_YEAR_LOOKUP = f"SELECT title FROM ({BOOKS_IN_YEAR})"
COUNT_FULLTEXT_BOOKS = (
    "SELECT count(*) AS num_books_with_fulltext FROM book WHERE has_fulltext"
)

BOOKS_PER_LANGUAGE = """
SELECT language, count(DISTINCT book_id) AS num_books
FROM book_edition JOIN book USING (book_id) GROUP BY ALL ORDER BY num_books DESC, language NULLS FIRST"""

GRAPH_DOWNLOAD_SUMMARY = """
SELECT year, count(*) AS num_docs, coalesce(sum(downloads), 0)::BIGINT AS total_downloads
FROM archive_document GROUP BY ALL"""

ARCHIVE_COPIES = f"""
WITH {LINKS}
SELECT book_id, book.title, doc_id, identifier, language, downloads
FROM links JOIN book USING (book_id) JOIN archive_document USING (doc_id)"""

_LINKED_BOOKS_CTE = f"""{LINKS},
linked_book AS (
    SELECT book_id, book.title, first_publish_year, coalesce(sum(downloads), 0)::BIGINT AS total_downloads
    FROM links JOIN book USING (book_id) JOIN archive_document USING (doc_id) GROUP BY ALL
)"""

TOP_BOOKS_BY_DOWNLOADS = f"""
WITH {_LINKED_BOOKS_CTE}
SELECT row_number() OVER (ORDER BY total_downloads DESC, book_id)::INT AS rank,
       book_id, title, first_publish_year AS year, total_downloads
FROM linked_book WHERE first_publish_year > 1950 ORDER BY rank LIMIT 5"""

TOP_BOOKS_PER_LANGUAGE = f"""
WITH {_LINKED_BOOKS_CTE}
SELECT language, row_number() OVER (PARTITION BY language ORDER BY total_downloads DESC, book_id)::INT AS rank,
       book_id, title, total_downloads
FROM linked_book JOIN (SELECT DISTINCT book_id, language FROM book_edition) USING (book_id) QUALIFY rank <= 5"""

AUTHOR_DOWNLOAD_REACH = f"""
WITH {LINKS},
written AS (SELECT DISTINCT author_id, book_id FROM book_author SEMI JOIN book USING (book_id)),
reached AS (SELECT DISTINCT author_id, doc_id FROM written JOIN links USING (book_id))
SELECT author_id, author_name,
       (SELECT count(*) FROM written WHERE written.author_id = author.author_id) AS num_books,
       count(doc_id) AS num_documents, coalesce(sum(downloads), 0)::BIGINT AS total_downloads
FROM author LEFT JOIN reached USING (author_id) LEFT JOIN archive_document USING (doc_id)
GROUP BY author.author_id, author_name"""

LINK_COVERAGE_BY_DECADE = f"""
WITH {LINKS},
flagged AS (
    SELECT (floor(first_publish_year / 10) * 10)::INT AS decade, has_fulltext,
           book_id IN (SELECT book_id FROM links) AS linked,
           title IN (SELECT title FROM archive_document) AS in_archive
    FROM book
)
SELECT decade, count(*) AS num_books, count(*) FILTER (has_fulltext) AS fulltext_books,
       count(*) FILTER (linked) AS linked_books, count(*) FILTER (in_archive) AS exact_title_books,
       count(*) FILTER (NOT has_fulltext AND NOT linked) AS unavailable_books
FROM flagged GROUP BY decade"""

MONTHLY_BOOK_DOWNLOADS = f"""
WITH {LINKS}
SELECT book_id, date_trunc('month', last_access_date)::DATE AS month_start,
       count(DISTINCT doc_id) AS active_documents, coalesce(sum(daily_downloads), 0)::BIGINT AS downloads
FROM links JOIN (SELECT DISTINCT * FROM archive_stats) USING (doc_id) GROUP BY ALL"""

LINKED_WORK_CLUSTERS = f"""
WITH RECURSIVE {LINKS},
neighbours AS MATERIALIZED (SELECT DISTINCT a.book_id, b.book_id AS other FROM links a JOIN links b USING (doc_id)),
reached(origin, book_id) AS (
    SELECT book_id, book_id FROM neighbours GROUP BY book_id HAVING min(other) = book_id
    UNION SELECT origin, other FROM reached JOIN neighbours USING (book_id) WHERE other > origin
),
clustered AS (SELECT book_id, min(origin) AS cluster_id FROM reached GROUP BY book_id),
members AS (
    SELECT 'book' AS kind, book_id AS node_id, cluster_id FROM clustered
    UNION SELECT 'document', doc_id, cluster_id FROM links JOIN clustered USING (book_id)
)
SELECT *, count(*) FILTER (kind = 'book') OVER (PARTITION BY cluster_id) AS num_books,
       count(*) FILTER (kind = 'document') OVER (PARTITION BY cluster_id) AS num_documents
FROM members"""

_REPORTS = {
    "books_in_year": BOOKS_IN_YEAR,
    "count_fulltext_books": COUNT_FULLTEXT_BOOKS,
    "top_books_by_downloads": TOP_BOOKS_BY_DOWNLOADS,
    "books_per_language": BOOKS_PER_LANGUAGE,
    "graph_download_summary": GRAPH_DOWNLOAD_SUMMARY,
    "clustered_year_lookup": CLUSTERED_YEAR_LOOKUP,
    "search_substring": SEARCH_SUBSTRING,
    "search_ranked": SEARCH_RANKED,
}
RUN_GRAPH_REPORTS = " UNION ALL ".join(
    f"SELECT '{name}' AS report, count(*) AS row_count FROM ({sql})"
    for name, sql in _REPORTS.items()
)

RECOMMEND_RELATED_BOOKS = f"""
WITH {LINKS},
neighbours AS (
    SELECT book_id, 'author' AS kind, author_id AS id
    FROM book_author SEMI JOIN book USING (book_id) SEMI JOIN author USING (author_id)
    UNION SELECT book_id, 'document', doc_id FROM links
),
degrees AS (SELECT kind, id, count(*) AS degree FROM neighbours GROUP BY ALL HAVING degree > 1),
scores AS (
    SELECT a.book_id, b.book_id AS related_book_id, sum(1 / ln(degree)) AS score
    FROM neighbours a JOIN neighbours b USING (kind, id) JOIN degrees USING (kind, id)
    WHERE a.book_id != b.book_id GROUP BY ALL
)
SELECT book_id, related_book_id,
       row_number() OVER (PARTITION BY book_id ORDER BY round(score, 6) DESC, related_book_id)::INT AS rank, score
FROM scores QUALIFY rank <= 5"""
