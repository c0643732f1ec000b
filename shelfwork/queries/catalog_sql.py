"""Reference SQL for the relational reports."""

from shelfwork.plans.catalog import REPORTS

BOOKS_MISSING_YEAR = "SELECT book_id, title FROM book WHERE first_publish_year IS NULL"
DOCUMENTS_MISSING_DOWNLOADS = (
    "SELECT doc_id, title FROM archive_document WHERE downloads IS NULL"
)

_BOOKS_SINCE = (
    "SELECT book_id, title, first_publish_year FROM book WHERE first_publish_year >= {}"
)
RECENT_BOOKS = _BOOKS_SINCE.format(2010)
RESTRICTED_BOOKS = _BOOKS_SINCE.format(2000)

ARCHIVE_DOWNLOAD_SUMMARY = """
SELECT year, count(*) AS num_docs, sum(downloads)::BIGINT AS total_downloads
FROM archive_document GROUP BY ALL ORDER BY year NULLS LAST"""

_EDITIONS = "SELECT book.book_id, title, edition_year FROM book {} JOIN book_edition USING (book_id)"
EDITIONS_INNER = _EDITIONS.format("INNER")
EDITIONS_LEFT = _EDITIONS.format("LEFT")
EDITIONS_FULL = _EDITIONS.format("FULL")
EDITIONS_IN_YEAR = (
    f"SELECT title, edition_year FROM ({EDITIONS_INNER}) WHERE edition_year = 2015"
)

AUTHORS_OF_RECENT_EDITIONS = """
SELECT title, author_name
FROM book_author JOIN book USING (book_id) JOIN author USING (author_id)
SEMI JOIN (FROM book_edition WHERE edition_year > 2010) USING (book_id)"""

_TITLE_SOURCES = """
WITH titles AS (SELECT title, true AS is_book FROM book UNION ALL SELECT title, false FROM archive_document)
SELECT title FROM titles GROUP BY title"""
TITLES_UNION = _TITLE_SOURCES
TITLES_INTERSECT = f"{_TITLE_SOURCES} HAVING count(DISTINCT is_book) = 2"
TITLES_EXCEPT = f"{_TITLE_SOURCES} HAVING bool_and(is_book)"
TITLES_EXISTS = "SELECT title FROM book SEMI JOIN archive_document USING (title)"
TITLES_NOT_EXISTS = "SELECT title FROM book ANTI JOIN archive_document USING (title)"

_WRITTEN = "written AS (SELECT DISTINCT * FROM book_author JOIN book USING (book_id))"

AUTHORS_OF_EVERY_BOOK = f"""
WITH {_WRITTEN}
SELECT author_id, author_name, (SELECT count(*) FROM book) - count(book_id) AS books_missing,
       count(book_id) = (SELECT count(*) FROM book) AS wrote_every_book
FROM author LEFT JOIN written USING (author_id) GROUP BY author_id, author_name"""

AUTHORS_COVERING_YEARS = f"""
WITH {_WRITTEN},
gaps AS (
    SELECT author_id, unnest((SELECT list(DISTINCT first_publish_year) FROM book)) FROM author
    EXCEPT SELECT author_id, first_publish_year FROM written
)
SELECT author_name FROM author ANTI JOIN gaps USING (author_id)"""

AUTHORS_COVERING_TITLES = f"""
WITH {_WRITTEN},
shared AS (SELECT title, list(book_id ORDER BY book_id) AS books FROM book GROUP BY ALL HAVING count(*) > 1),
own AS (SELECT title, author_id, list(book_id ORDER BY book_id) AS books FROM written GROUP BY ALL)
SELECT title, author_id, author_name, len(books) AS num_books
FROM shared JOIN own USING (title, books) JOIN author USING (author_id)"""

BOOKS_PER_YEAR = (
    "SELECT first_publish_year, count(*) AS num_books FROM book GROUP BY ALL"
)
BOOKS_PER_YEAR_AFTER = (
    f"SELECT * FROM ({BOOKS_PER_YEAR}) WHERE first_publish_year > 2000"
)
BOOKS_PER_YEAR_HAVING = f"SELECT * FROM ({BOOKS_PER_YEAR}) WHERE num_books > 1"

BOOKS_PER_AUTHOR = """
SELECT author_name, count(book_id) AS books_written
FROM author LEFT JOIN book_author USING (author_id) GROUP BY author_id, author_name"""

BOOKS_AT_PEER_MEAN_YEAR = f"""
WITH {_WRITTEN}
SELECT own.title, own.first_publish_year
FROM written own JOIN (FROM book_author JOIN book USING (book_id)) peer USING (author_id)
GROUP BY own.book_id, own.title, own.first_publish_year
HAVING sum(peer.first_publish_year::BIGINT - own.first_publish_year) = 0"""

RUN_RELATIONAL_REPORTS = " UNION ALL ".join(
    f"SELECT '{report.__name__}' AS report, count(*) AS row_count FROM ({globals()[report.__name__.upper()]})"
    for report in REPORTS
)
