"""The rows that a run of batches adds to the tables.

All batches are handled in one pass, with the same result as loading them one at a time in `batch_id`
order. Each function returns a table's new rows with their final ids and the `batch_id` that added them.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.concurrency import run_in_parallel
from shelfwork.functions.text import fold_case
from shelfwork.operators.containment import prefilter_substrings
from shelfwork.operators.counting import union_by_name
from shelfwork.operators.joins import (
    is_much_larger,
    lookup_join,
    prefilter_by_keys,
    thinned,
)
from shelfwork.operators.ordering import (
    first_per_key,
    highest,
    assign_sequential_ids,
    with_lead_value,
)
from shelfwork.operators.upsert import rows_to_insert
from shelfwork.plans.linking import (
    BookTitles,
    CandidateDocumentFinder,
    find_links_for_changes,
    select_lowercase_title,
    get_stored_link_pairs,
    filter_unlinked_pairs,
)
from shelfwork.plans.records import ARRIVAL_ORDER, Source
from shelfwork.schema import Tables
from shelfwork.sources.changes import ChangeSet
from shelfwork.sources.scratch import materialize


def build_new_rows(records: DataFrame, source: Source, stored: Tables) -> DataFrame:
    """New documents or books: the first valid record of each identifier or cover key not yet stored."""
    valid = records.filter("verdict = 'valid'").select(
        *ARRIVAL_ORDER, *source.stored_fields
    )
    return rows_to_insert(
        valid,
        stored[source.table.name],
        source.key,
        ARRIVAL_ORDER,
        source.table.id_column,
    )


def resolve_books(
    catalog_records: DataFrame, new_books: DataFrame, stored: Tables
) -> DataFrame:
    """The records, valid or not, whose cover key names a book as of their own batch, with its `book_id`."""
    keyed = catalog_records.filter("cover_edition_key != ''").selectExpr(
        *ARRIVAL_ORDER,
        "cover_edition_key",
        "author_key",
        "author_name",
        "edition_count",
        "first_publish_year",
        "language",
    )
    stored_books = (
        thinned(stored["book"], keyed, "cover_edition_key")
        .groupBy("cover_edition_key")
        .agg(F.expr("min(book_id) AS book_id"))
    )
    books = union_by_name(
        [
            new_books.selectExpr(
                "cover_edition_key", "book_id", "batch_id AS added_in"
            ),
            stored_books,
        ]
    )
    resolved = lookup_join(keyed, books, "cover_edition_key")
    return resolved.filter("added_in IS NULL OR added_in <= batch_id").drop("added_in")


def build_new_named_authors(
    resolved: DataFrame, known_keys: DataFrame, stored: Tables
) -> DataFrame:
    """One author for each `author_key` that is not known yet, so that namesakes stay apart.

    The author has the name beside the key where it first arrives, or the key itself if that record's two lists
    do not line up.
    """
    order = [*ARRIVAL_ORDER, "place"]
    names = "IF(size(author_key) = size(author_name), author_name, author_key) AS names"
    credits = resolved.selectExpr(
        *ARRIVAL_ORDER, names, "posexplode(author_key) AS (place, author_key)"
    )
    credits = credits.selectExpr(*order, "author_key", "names[place] AS author_name")
    known = prefilter_by_keys(known_keys, credits, "author_key")
    unknown = first_per_key(credits, ["author_key"], order).join(
        known, "author_key", "anti"
    )
    return assign_sequential_ids(
        unknown, order, "author_id", highest(stored["author"], "author_id")
    )


def build_new_authors(
    catalog_records: DataFrame, resolved: DataFrame, stored: Tables
) -> DataFrame:
    """Each batch's distinct names, known or not; then its author keys that are nobody's name yet."""
    order = ["batch_id", "is_key", "pos", "place"]
    names = catalog_records.selectExpr(
        *ARRIVAL_ORDER,
        "posexplode(author_name) AS (place, author_name)",
        "false AS is_key",
    )
    keys = resolved.selectExpr(
        *ARRIVAL_ORDER,
        "posexplode(author_key) AS (place, author_name)",
        "true AS is_key",
    )
    # As one number, the place of a name in its batch can be aggregated by hashing instead of sorting.
    distinct_names = (
        names.groupBy("batch_id", "author_name", "is_key")
        .agg(F.expr("min(shiftleft(bigint(pos), 32) + place) AS spot"))
        .selectExpr(
            "batch_id",
            "int(spot >> 32) AS pos",
            "int(spot & 4294967295) AS place",
            "author_name",
            "is_key",
        )
    )
    # A key is nobody's name if it comes before all other uses of its text. Stored names, without a batch, come first.
    uses = union_by_name(
        [
            names,
            keys,
            thinned(stored["author"], keys, "author_name").select("author_name"),
        ]
    )
    unnamed_keys = first_per_key(uses, ["author_name"], order).filter("is_key")
    additions = distinct_names.unionByName(unnamed_keys)
    return assign_sequential_ids(
        additions, order, "author_id", highest(stored["author"], "author_id")
    )


def resolve_author_ids_by_key(
    resolved: DataFrame, added_authors: DataFrame, stored: Tables
) -> DataFrame:
    """Each `author_key` with the lowest `author_id` among the authors who have that key for a name."""
    keys = resolved.selectExpr("explode(author_key) AS author_name")
    return (
        union_by_name([added_authors, thinned(stored["author"], keys, "author_name")])
        .groupBy(F.expr("author_name AS author_key"))
        .agg(F.expr("min(author_id) AS author_id"))
    )


def build_new_authorship(
    resolved: DataFrame, authors: DataFrame, stored: Tables
) -> DataFrame:
    """The missing pairs of a record's book and the author that `authors` gives for each of its keys."""
    keys = resolved.selectExpr(
        "book_id", "cover_edition_key", "batch_id", "explode(author_key) AS author_key"
    )
    credits = keys.groupBy("book_id", "cover_edition_key", "author_key").agg(
        F.expr("min(batch_id) AS batch_id")
    )
    known_pairs = thinned(stored["book_author"], resolved, "book_id")
    return lookup_join(credits, authors, "author_key").join(
        known_pairs, ["book_id", "author_id"], "anti"
    )


def build_new_editions(resolved: DataFrame, stored: Tables) -> DataFrame:
    """An edition for every record, repeated or not, that has an edition count, a year and a language.

    The catalog does not describe single editions, so the count stands in for the edition's number and
    the year of first publication for its year.
    """
    editions = resolved.filter(
        "edition_count > 0 AND first_publish_year > 0 AND language != ''"
    ).selectExpr(
        *ARRIVAL_ORDER,
        "book_id",
        "cover_edition_key",
        "edition_count AS edition_number",
        "first_publish_year AS edition_year",
        "language",
    )
    return assign_sequential_ids(
        editions,
        ARRIVAL_ORDER,
        "edition_id",
        highest(stored["book_edition"], "edition_id"),
    )


def build_new_links(
    new_books: DataFrame,
    new_documents: DataFrame,
    stored: Tables,
    first_batch: int,
    changes: Mapping[str, ChangeSet] | None,
    documents_near: CandidateDocumentFinder,
) -> DataFrame:
    """The links that linking by title after every batch would add.

    A document holds its lowercased title from its own batch until the next batch that brings that title.
    It is linked to each matching book that arrives before then. Stored rows count as arriving in
    `first_batch`. If they have been linked with each other and the `changes` since are known, only pairs with a new or
    changed end are matched.
    """
    added_books = new_books.selectExpr("book_id", "title", "batch_id AS book_batch")
    stored_books = stored["book"].selectExpr(
        "book_id", "title", f"{first_batch}L AS book_batch"
    )
    known_pairs = get_stored_link_pairs(stored)
    if changes is not None:
        new_titles, all_titles, stored_documents = run_in_parallel(
            new_books.sparkSession,
            partial(BookTitles, added_books),
            lambda: BookTitles(
                added_books.unionByName(
                    _find_candidate_books(stored_books, new_documents)
                )
            ),
            lambda: select_lowercase_title(
                documents_near(select_lowercase_title(new_books)), "doc_id"
            ),
        )
        if is_much_larger(stored["archive_document"], new_books):
            stored_documents = new_titles.mentioned_in(stored_documents)
        holders = _latest_documents_per_title(
            new_documents, stored_documents, first_batch
        )
        searches = [
            (new_titles, holders.filter("NOT is_new")),
            (all_titles, holders.filter("is_new")),
        ]
        # Only a dangling link can already name an id that is being given out now.
        last_book = highest(stored["book"], "book_id")
        last_document = highest(stored["archive_document"], "doc_id")
        known_pairs = known_pairs.filter(
            f"book_id > {last_book}L OR doc_id > {last_document}L"
        )
    else:
        stored_documents = select_lowercase_title(stored["archive_document"], "doc_id")
        all_titles = partial(BookTitles, added_books.unionByName(stored_books))
        all_holders = partial(
            _latest_documents_per_title, new_documents, stored_documents, first_batch
        )
        searches = [run_in_parallel(new_books.sparkSession, all_titles, all_holders)]

    links = (
        union_by_name(
            titles.match(documents, "batch_id", "until")
            for titles, documents in searches
        )
        .filter("until IS NULL OR book_batch < until")
        .selectExpr("greatest(batch_id, book_batch) AS batch_id", "book_id", "doc_id")
        .join(known_pairs, ["book_id", "doc_id"], "anti")
    )
    if changes:
        links = links.unionByName(
            _find_backfill_links(
                new_documents, stored, first_batch, changes, documents_near
            )
        )
    last_link = highest(stored["book_archive_link"], "link_id")
    return assign_sequential_ids(
        materialize(links, "links"),
        ["batch_id", "book_id", "doc_id"],
        "link_id",
        last_link,
    )


def _find_candidate_books(books: DataFrame, documents: DataFrame) -> DataFrame:
    """At least the books that match one of the documents. For a few documents, the other books are only scanned."""
    if not is_much_larger(books, documents):
        return books
    return materialize(
        prefilter_substrings(books, fold_case("title"), documents, fold_case("title")),
        "stored-books",
    )


def _find_backfill_links(
    new_documents: DataFrame,
    stored: Tables,
    first_batch: int,
    changes: Mapping[str, ChangeSet],
    near: CandidateDocumentFinder,
) -> DataFrame:
    """The links between stored rows that `changes` call for, except to documents that the first batch displaces."""
    displaced = select_lowercase_title(
        new_documents.filter(f"batch_id = {first_batch}L")
    ).distinct()

    def still_holding(titles: DataFrame) -> DataFrame:
        return lookup_join(
            select_lowercase_title(near(titles), "doc_id", "title"),
            displaced,
            "title_lower",
            how="anti",
        )

    return filter_unlinked_pairs(
        find_links_for_changes(changes, stored, still_holding), stored
    ).selectExpr("*", f"{first_batch}L AS batch_id")


def _latest_documents_per_title(
    new_documents: DataFrame, stored_documents: DataFrame, first_batch: int
) -> DataFrame:
    """Each batch's last document of every lowercased title, with the batch that displaces it in `until`."""
    arrivals = select_lowercase_title(new_documents, "doc_id", "batch_id")
    last = F.expr("max(doc_id) AS doc_id")
    new = with_lead_value(
        arrivals.groupBy("title_lower", "batch_id").agg(last),
        "title_lower",
        "doc_id",
        "batch_id",
        "until",
    )
    displaced = arrivals.groupBy("title_lower").agg(F.expr("min(batch_id) AS until"))
    old = (
        stored_documents.groupBy("title_lower")
        .agg(last)
        .join(displaced, "title_lower", "left")
    )
    old = old.selectExpr("*", f"{first_batch}L AS batch_id", "false AS is_new")
    return materialize(
        new.selectExpr("*", "true AS is_new").unionByName(old), "title-holders"
    )
