"""Search and text index queries in plain SQL."""

from shelfwork.queries.common_sql import exported_rows_sql, lower, tokens

SEARCH_SUBSTRING = """
SELECT row_number() OVER (ORDER BY title, doc_id)::INT AS rank, doc_id, title, subject
FROM archive_document
WHERE contains(title, 'history of ancient civilizations') OR contains(subject, 'history')
ORDER BY rank LIMIT 10"""

SUBJECT_FACETS = f"""
WITH pieces AS (SELECT doc_id, downloads, unnest(string_split(subject, ',')) AS piece FROM archive_document),
tagged AS (SELECT DISTINCT doc_id, downloads, {lower("trim(piece, ' ')")} AS tag FROM pieces)
SELECT tag, count(*) AS num_docs, coalesce(sum(downloads), 0)::BIGINT AS total_downloads
FROM tagged WHERE tag != '' GROUP BY tag"""


def _postings(documents: str) -> str:
    return f"""
SELECT *, sum(tf) OVER (PARTITION BY field, doc_id)::INT AS dl, count(*) OVER (PARTITION BY field, term) AS df
FROM (
    SELECT field, term, doc_id, count(*)::INT AS tf
    FROM (
        SELECT 'title' AS field, doc_id, unnest({tokens("title")}) AS term FROM {documents}
        UNION ALL SELECT 'subject', doc_id, unnest({tokens("subject")}) FROM {documents}
    ) GROUP BY ALL
)"""


BUILD_TEXT_INDEX = _postings("archive_document")

_TEXT_CTES = f"""
WITH old_texts AS (SELECT doc_id, title, subject FROM {exported_rows_sql("ArchiveDocument")}),
new_texts AS (
    SELECT doc_id, title, subject FROM archive_document
    UNION ALL FROM old_texts ANTI JOIN archive_document USING (doc_id)
)"""

REFRESH_TEXT_INDEX = f"""{_TEXT_CTES}
SELECT field, term, doc_id, coalesce(old.tf, 0) AS old_tf, coalesce(new.tf, 0) AS new_tf
FROM ({_postings("old_texts")}) old FULL JOIN ({_postings("new_texts")}) new USING (field, term, doc_id)
WHERE old.tf IS DISTINCT FROM new.tf"""


def _build_ranking_sql(queries_sql: str, documents: str = "archive_document") -> str:
    return f"""
WITH postings AS MATERIALIZED ({_postings(documents)}),
fields AS (SELECT field, count(DISTINCT doc_id) AS n, sum(tf) / n AS avgdl FROM postings GROUP BY field),
terms AS (SELECT DISTINCT query, unnest({tokens("query")}) AS term FROM ({queries_sql})),
scores AS (
    SELECT query, doc_id,
           round(sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * tf / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl))), 6)
               AS score
    FROM terms JOIN postings USING (term) JOIN fields USING (field) GROUP BY ALL
)
SELECT query, row_number() OVER (PARTITION BY query ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores QUALIFY rank <= 10"""


SEARCH_RANKED = f"""
SELECT rank, doc_id, title, subject, score
FROM ({_build_ranking_sql("SELECT 'history' AS query")}) JOIN archive_document USING (doc_id) ORDER BY rank"""

SEARCH_RANKED_PER_SUBJECT = _build_ranking_sql(
    "SELECT subject AS query FROM harvest_batch"
)

SEARCH_AFTER_REFRESH = f"""{_TEXT_CTES}
SELECT rank, doc_id, title, subject, score
FROM ({_build_ranking_sql("SELECT 'history of ancient civilizations' AS query", "new_texts")}) JOIN new_texts USING (doc_id)
ORDER BY rank"""

SEARCH_TITLES_BY_SUBJECT = f"""
SELECT phrase, doc_id, title
FROM (SELECT DISTINCT subject AS phrase FROM harvest_batch)
JOIN archive_document ON contains({lower("title")}, {lower("phrase")})"""
