"""Support for incremental linking: a persistent document title index, and tracking of changes since the last linking.

The index is an n-gram table in a separate store inside the database folder. It is built on first use and then
updated incrementally with documents from later commits. The n-grams of deleted documents remain as stale entries
that no longer resolve to a document.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame

from shelfwork.functions.text import fold_case
from shelfwork.operators.grams import (
    build_ngram_table,
    in_gram_order,
    find_probe_matches,
    select_probe_ngram,
)
from shelfwork.operators.keys import KeySet
from shelfwork.operators.partitioning import repartition_if_small
from shelfwork.plans.linking import BookTitles, select_lowercase_title
from shelfwork.sources.arrangement import TableLayout
from shelfwork.sources.changes import ChangeSet, get_changes_since
from shelfwork.sources.store import Snapshot, open_store

# An index probe reads a few pages of n-grams, which costs about as much as scanning this many titles.
TITLES_PER_PROBE = 64
# Probes are collected to the driver and inlined in the query plan. Above this limit, fall back to a full scan.
MAX_PROBES = 8192
# Any substring of a title matches all documents containing the title. Pick the best from this many leading bytes.
PROBED_BYTES = 256


def linked_state(database: Snapshot) -> dict[str, Any]:
    """Return the state that marks the next commit as fully linked, with no title links missing."""
    return {"linked_in_version": database.version + 1}


def get_changes_since_linking(database: Snapshot) -> dict[str, ChangeSet] | None:
    """Return book, document and link changes since the last fully linked version, or None if a full rematch is needed."""
    if "linked_in_version" not in database.state:
        return None
    tables = ("book", "archive_document", "book_archive_link")
    changes = get_changes_since(database, database.state["linked_in_version"], tables)
    return changes if all(change.is_recorded for change in changes.values()) else None


def update_title_index(database: Snapshot) -> Snapshot:
    """Update and return the index so that it covers all committed documents, writing incrementally where possible."""
    committed = database.at(database.version)
    index = open_store(database.spark, f"{database.folder}/_title_index")
    state = {"indexed_version": committed.version}
    if index.version:
        change = get_changes_since(
            committed, index.state["indexed_version"], ["archive_document"]
        ).get("archive_document")
        if not change:
            return index
        if change.is_recorded:
            staged = index.stage(
                append=_build_ngram_tables(change.inserted), state=state
            )
            return staged.compacted({"title_gram": in_gram_order}).publish()
    layouts = {"title_gram": TableLayout("first_byte", page_rows=512)}
    return index.stage(
        _build_ngram_tables(committed["archive_document"]),
        state=state,
        arranged=layouts,
    ).publish()


def documents_near(database: Snapshot, titles: DataFrame) -> DataFrame:
    """Return a superset of the stored documents whose lowercased title contains a `title_lower` from `titles`.

    Candidates are looked up in the index, unless there are so many titles that a full scan is cheaper.
    """
    documents = database["archive_document"]
    probe_limit = min(documents.count() // TITLES_PER_PROBE, MAX_PROBES)
    prefixes = (
        titles.selectExpr(
            f"substring(binary(title_lower), 1, {PROBED_BYTES}) AS needle"
        )
        .dropna()
        .distinct()
    )
    prefixes = prefixes.take(probe_limit + 1)
    if not prefixes:
        return documents.filter("false")
    if len(prefixes) > probe_limit or get_changes_since(
        database, database.version, ["archive_document"]
    ):
        return documents
    matches = find_probe_matches(
        update_title_index(database)["title_gram"],
        {select_probe_ngram(bytes(prefix)) for (prefix,) in prefixes},
    )
    return KeySet.of(matches, "doc_id").found_in(documents)


def search_titles(database: Snapshot, phrases: DataFrame) -> DataFrame:
    """Return each distinct `phrase` with the `doc_id` and `title` of documents whose title contains it, ignoring case."""
    queries = phrases.selectExpr("phrase", "phrase AS title").dropna().distinct()
    candidates = select_lowercase_title(
        documents_near(database, select_lowercase_title(queries)), "doc_id", "title"
    )
    return (
        BookTitles(queries)
        .match(candidates, "title")
        .select("phrase", "doc_id", "title")
    )


def _build_ngram_tables(documents: DataFrame) -> dict[str, DataFrame]:
    return {
        "title_gram": build_ngram_table(
            repartition_if_small(documents, "doc_id"), "doc_id", fold_case("title")
        )
    }
