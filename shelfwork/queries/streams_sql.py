"""Expected results of the streaming jobs, in plain SQL over the full tables."""

from shelfwork.jobs.load import LOG_COLUMNS
from shelfwork.queries.common_sql import LOWERED_TITLES
from shelfwork.queries.harvest_sql import RECORDS
from shelfwork.queries.loading_sql import LOAD

_SUM_EXPRESSIONS = ", ".join(
    f"sum({column})::BIGINT AS {column}" for column in LOG_COLUMNS.values()
)
STREAM_LOAD_DATABASE = f"WITH {LOAD} SELECT subject, count(*) AS num_batches, {_SUM_EXPRESSIONS} FROM load_log GROUP BY ALL"

STREAM_LOAD_DOCUMENTS = f"""
WITH {RECORDS}
SELECT identifier, batch_id, title, creator, year, language, downloads, subject,
       count(*) OVER (PARTITION BY identifier) AS times_seen
FROM archive WHERE valid QUALIFY row_number() OVER (PARTITION BY identifier ORDER BY batch_id, pos) = 1"""

STREAM_DAILY_DOWNLOADS = """
SELECT last_access_date, language, count(*) AS num_reports, coalesce(sum(daily_downloads), 0)::BIGINT AS downloads
FROM (SELECT DISTINCT * FROM archive_stats) JOIN archive_document USING (doc_id) GROUP BY ALL"""

STREAM_STATS_INTO_GRAPH = """
SELECT DISTINCT stat_id, strftime(last_access_date, '%Y-%m-%d') AS last_access_date, daily_downloads,
       archive_document.doc_id
FROM archive_stats LEFT JOIN archive_document USING (doc_id)"""

STREAM_LINK_DOCUMENTS = f"""
WITH {LOWERED_TITLES},
matches AS (SELECT book_id, doc_id FROM lower_book b JOIN lower_document d ON contains(d.title, b.title))
SELECT doc_id, count(book_id) AS linked_books, min(book_id) AS min_book_id, max(book_id) AS max_book_id
FROM archive_document LEFT JOIN matches USING (doc_id) GROUP BY doc_id"""
