"""Brute-force SQL implementations of title linking that compare every book with every document."""

from shelfwork.queries.common_sql import LOWERED_TITLES

LAST_DOCUMENT_PER_TITLE = (
    f"WITH {LOWERED_TITLES} SELECT title AS title_lower, doc_id FROM latest"
)

LINK_BY_TITLE = f"""
WITH {LOWERED_TITLES} SELECT book_id, doc_id FROM lower_book b JOIN latest d ON contains(d.title, b.title)"""

LINK_BY_TITLE_ALL_DOCUMENTS = f"""
WITH {LOWERED_TITLES}
SELECT book_id, doc_id, b.title = d.title AS same_title, doc_id NOT IN (SELECT doc_id FROM latest) AS hidden
FROM lower_book b JOIN lower_document d ON contains(d.title, b.title)"""

LINK_INCREMENTAL = f"""
SELECT (SELECT coalesce(max(link_id), 0) FROM book_archive_link)
       + row_number() OVER (ORDER BY book_id, doc_id) AS link_id, book_id, doc_id
FROM ({LINK_BY_TITLE}) ANTI JOIN book_archive_link USING (book_id, doc_id)"""

AUDIT_STORED_LINKS = f"""
WITH {LOWERED_TITLES}
SELECT link_id, book_id, doc_id,
       CASE WHEN b.title IS NULL OR d.title IS NULL THEN 'dangling'
            WHEN link_id > min(link_id) OVER (PARTITION BY book_id, doc_id) THEN 'repeat'
            WHEN NOT contains(d.title, b.title) THEN 'no_match'
            WHEN doc_id NOT IN (SELECT doc_id FROM latest) THEN 'superseded' ELSE 'current' END AS status
FROM book_archive_link LEFT JOIN lower_book b USING (book_id) LEFT JOIN lower_document d USING (doc_id)"""

REMOVE_BAD_LINKS = f"""
WITH audited AS ({AUDIT_STORED_LINKS}),
unlinked AS (SELECT book_id FROM book EXCEPT SELECT book_id FROM audited WHERE status IN ('current', 'superseded'))
SELECT link_id, book_id, doc_id, status AS reason, coalesce(book_id IN (FROM unlinked), false) AS frees_book
FROM audited WHERE status NOT IN ('current', 'superseded')"""
