"""Link books to archive documents by title, since the two share no join key.

A book matches a document whose lowercased title contains the book's lowercased title. Every character
is literal and word boundaries do not matter, so "art" matches "Earth" and an empty title matches every document.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.functions.text import fold_case
from shelfwork.operators.containment import SubstringMatcher, prefilter_substrings
from shelfwork.operators.counting import union_by_name
from shelfwork.operators.joins import fan_out_join, lookup_join, prefilter_by_keys
from shelfwork.operators.keys import KeySet
from shelfwork.operators.ordering import highest, assign_sequential_ids
from shelfwork.operators.similarity import find_similar_texts
from shelfwork.schema import Tables
from shelfwork.sources.changes import ChangeSet
from shelfwork.sources.scratch import materialize

# Takes a DataFrame of `title_lower` and returns a superset of the stored documents whose title contains any of them.
CandidateDocumentFinder = Callable[[DataFrame], DataFrame]


def select_lowercase_title(df: DataFrame, *columns: str) -> DataFrame:
    """Select the lowercased title as `title_lower`, along with the given columns."""
    return df.selectExpr(f"{fold_case('title')} AS title_lower", *columns)


class BookTitles:
    """Matches book titles against documents. Built once and reusable across document sets."""

    def __init__(self, books: DataFrame):
        self._books = select_lowercase_title(
            books, *(column for column in books.columns if column != "title")
        )
        self._titles = SubstringMatcher(self._books, "title_lower")

    def mentioned_in(self, documents: DataFrame) -> DataFrame:
        """Filter `documents` to those that match any book. The scan is skipped if there are no books."""
        if self._titles.is_empty:
            return documents.filter("false")
        return prefilter_by_keys(
            documents,
            self._titles.find_in(documents, "doc_id", "title_lower"),
            "doc_id",
        )

    def match(self, documents: DataFrame, *document_columns: str) -> DataFrame:
        """Return one row per book and matching document, with the book's columns, `doc_id` and `document_columns`.

        `documents` must have `title_lower` and a unique `doc_id`. Each distinct book title is searched once.
        """
        matches = self._titles.find_in(documents, "doc_id", "title_lower")
        if document_columns:
            matches = lookup_join(
                matches, documents.select("doc_id", *document_columns), "doc_id"
            )
        return fan_out_join(matches, self._books, "title_lower")


def latest_documents(db: Tables) -> DataFrame:
    """Return the highest `doc_id` for each lowercased title. Only these documents are linked."""
    documents = select_lowercase_title(db["archive_document"], "doc_id")
    return documents.groupBy("title_lower").agg(F.expr("max(doc_id) AS doc_id"))


def title_links(db: Tables) -> DataFrame:
    """Pair each book with every latest document that it matches."""
    matcher = BookTitles(db["book"].select("book_id", "title"))
    return matcher.match(latest_documents(db)).select("book_id", "doc_id")


def title_links_to_all_documents(db: Tables) -> DataFrame:
    """Pair each book with every document that it matches, flagging superseded documents as `hidden`."""
    matches = BookTitles(db["book"].select("book_id", "title")).match(
        latest_documents(db)
    )
    matches = matches.selectExpr(
        "book_id", "doc_id AS latest_id", "octet_length(title_lower) AS book_bytes"
    )
    documents = _with_latest_doc_id(db).selectExpr(
        "doc_id", "latest_id", "octet_length(title_lower) AS doc_bytes"
    )
    # The document title contains the book title, so equal lengths imply equal titles.
    return fan_out_join(matches, documents, "latest_id").selectExpr(
        "book_id",
        "doc_id",
        "book_bytes = doc_bytes AS same_title",
        "doc_id < latest_id AS hidden",
    )


def get_stored_link_pairs(db: Tables) -> DataFrame:
    """Return the distinct (`book_id`, `doc_id`) pairs in the link table, which may contain duplicates."""
    return db["book_archive_link"].select("book_id", "doc_id").distinct()


def find_links_for_changes(
    changes: Mapping[str, ChangeSet],
    db: Tables,
    find_candidates: CandidateDocumentFinder,
) -> DataFrame:
    """Return the `title_links` that may be missing after applying `changes` to a fully linked database.

    These involve a book that is new or has lost a link, or the latest document of a title that has gained or lost
    a document. Only candidate documents for those titles are read; stored books are scanned only if documents changed.
    """

    def get_changed_rows(table_name: str, change_type: str) -> DataFrame:
        return (
            getattr(changes[table_name], change_type)
            if table_name in changes
            else db[table_name].filter("false")
        )

    book_ids = KeySet.of(
        union_by_name(
            [
                get_changed_rows("book", "inserted"),
                get_changed_rows("book_archive_link", "deleted"),
            ]
        ),
        "book_id",
    )
    books = materialize(
        book_ids.found_in(db["book"]).select("book_id", "title"), "changed-books"
    )
    changed_titles = select_lowercase_title(
        get_changed_rows("archive_document", "touched")
    )
    candidate_docs = find_candidates(
        select_lowercase_title(books).union(changed_titles)
    )
    latest_docs = materialize(
        latest_documents({"archive_document": candidate_docs}), "latest-documents"
    )
    matches = [BookTitles(books).match(latest_docs)]
    if "archive_document" in changes:
        affected_docs = prefilter_by_keys(latest_docs, changed_titles, "title_lower")
        candidate_books = prefilter_substrings(
            db["book"].select("book_id", "title"),
            fold_case("title"),
            affected_docs,
            "title_lower",
        )
        matches.append(
            BookTitles(materialize(candidate_books, "stored-books")).match(
                affected_docs
            )
        )
    return union_by_name(matches).select("book_id", "doc_id").distinct()


def filter_unlinked_pairs(matches: DataFrame, db: Tables) -> DataFrame:
    """Return the distinct (`book_id`, `doc_id`) pairs in `matches` that are not in the link table."""
    join_keys = ["book_id", "doc_id"]
    matches = KeySet.of(matches, *join_keys)
    return matches.table.join(
        matches.found_in(db["book_archive_link"]).select(join_keys).distinct(),
        join_keys,
        "anti",
    )


def missing_links(matches: DataFrame, db: Tables) -> DataFrame:
    """Build link rows from `filter_unlinked_pairs`, with sequential ids following the highest stored id."""
    unlinked_pairs = materialize(filter_unlinked_pairs(matches, db), "missing-links")
    return assign_sequential_ids(
        unlinked_pairs,
        unlinked_pairs.columns,
        "link_id",
        highest(db["book_archive_link"], "link_id"),
    )


def audit_links(db: Tables) -> DataFrame:
    """Return each stored link with a `status` indicating whether title matching would still create it.

    In order of precedence: 'dangling' (a foreign key is null or unknown), 'repeat' (duplicates an earlier
    link), 'no_match', 'superseded' (a later document has the same title) and 'current'.
    """
    links = db["book_archive_link"]
    pairs = links.groupBy("book_id", "doc_id").agg(
        F.expr("min(link_id) AS first_link_id")
    )
    pairs = lookup_join(
        pairs,
        db["book"].selectExpr("book_id", f"{fold_case('title')} AS book_title"),
        "book_id",
    )
    pair_statuses = lookup_join(pairs, _with_latest_doc_id(db), "doc_id").selectExpr(
        "book_id",
        "doc_id",
        "first_link_id",
        "CASE WHEN NOT contains(title_lower, book_title) THEN 'no_match'"
        " WHEN doc_id < latest_id THEN 'superseded' ELSE 'current' END AS verdict",
    )
    return lookup_join(
        links, pair_statuses, "book_id", "doc_id", how="left"
    ).selectExpr(
        "link_id",
        "book_id",
        "doc_id",
        "CASE WHEN verdict IS NULL THEN 'dangling' WHEN link_id > first_link_id THEN 'repeat'"
        " ELSE verdict END AS status",
    )


def find_invalid_links(db: Tables) -> DataFrame:
    """Return the stored links that are dangling, duplicated or fail the title match, with the `reason`."""
    return (
        audit_links(db)
        .filter("status IN ('dangling', 'repeat', 'no_match')")
        .withColumnRenamed("status", "reason")
    )


def similar_title_links(db: Tables, threshold: float = 0.8) -> DataFrame:
    """Fuzzy-match books to the latest documents by title, excluding documents whose title contains the book's.

    `similarity` is exact: the fraction of character trigrams that the two lowercased titles have in common.
    """
    books = select_lowercase_title(db["book"], "book_id")
    book_titles = books.groupBy("title_lower").agg(F.expr("min(book_id) AS id"))
    similar_pairs = find_similar_texts(
        book_titles.selectExpr("id", "title_lower AS text"),
        latest_documents(db).selectExpr("doc_id AS id", "title_lower AS text"),
        threshold,
    )
    fuzzy_matches = similar_pairs.filter(
        "NOT contains(right_text, left_text)"
    ).selectExpr("left_text AS title_lower", "right_id AS doc_id", "similarity")
    return fan_out_join(fuzzy_matches, books, "title_lower").select(
        "book_id", "doc_id", "similarity"
    )


def _with_latest_doc_id(db: Tables) -> DataFrame:
    latest_docs = latest_documents(db).withColumnRenamed("doc_id", "latest_id")
    return lookup_join(
        select_lowercase_title(db["archive_document"], "doc_id"),
        latest_docs,
        "title_lower",
    )
