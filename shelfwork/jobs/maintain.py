"""Jobs that insert, link, merge and delete rows while enforcing the database's constraints.

Each job takes the current snapshot, commits its changes atomically and returns the new snapshot.
Jobs are idempotent on the seven core tables, except that rows without explicit ids are inserted again on every run.
Inserts are append-only, and deletes rewrite only the files that contain a deleted row.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.concurrency import run_in_parallel
from shelfwork.jobs import title_index
from shelfwork.operators.joins import prefilter_by_keys
from shelfwork.operators.keys import KeySet
from shelfwork.plans import (
    deletion,
    downloads,
    duplicates,
    generated_ids,
    linking,
    staging,
)
from shelfwork.schema import ARCHIVE_DOCUMENT, ARCHIVE_STATS, AUTHOR, TABLES
from shelfwork.sources.edits import delete_rows
from shelfwork.sources.scratch import materialize, scratch_scope
from shelfwork.sources.store import Snapshot
from shelfwork.sources.tables import create_empty_tables


class LinkedBookError(ValueError):
    """A book cannot be deleted while it is linked to the archive."""


def insert_staged_rows(
    database: Snapshot, staged: DataFrame, into: Collection[str] = TABLES
) -> Snapshot:
    """Insert the staged rows that satisfy all constraints. Rows for tables excluded from `into` are skipped.

    Writes each row's outcome to `staged_outcome`, and appends invalid and orphaned rows to `staged_quarantine`
    with their constraint violations.
    """
    with scratch_scope(database.spark):
        excluded_tables = [name for name in TABLES if name not in into]
        staged = staged.filter(
            ~F.col("table_name").isin(excluded_tables).eqNullSafe(True)
        )
        existing_tables = database.beside(
            create_empty_tables(database.spark, excluded_tables)
        )
        outcomes = materialize(
            staging.compute_insert_outcomes(staged, existing_tables), "outcomes"
        )
        appends = {
            name: outcomes.filter(
                f"outcome = 'inserted' AND table_name = '{name}'"
            ).selectExpr(*TABLES[name].columns)
            for name in into
        }
        appends |= database.unseen(
            {"staged_quarantine": outcomes.filter("outcome IN ('invalid', 'orphan')")}
        )
        report = {"staged_outcome": outcomes.select("row_id", "table_name", "outcome")}
        return database.stage(replace=report, append=appends).publish()


def insert_with_generated_ids(database: Snapshot, staged: DataFrame) -> Snapshot:
    """Insert staged rows with ids that continue each table's sequence, remapping foreign keys to the new parent ids.

    Writes each row's outcome to `staged_outcome`, and appends invalid and orphaned rows to `staged_quarantine`.
    """
    with scratch_scope(database.spark):
        new_rows, rejected = generated_ids.prepare_rows_with_generated_ids(
            staged, database
        )
        appends = {
            name: df.selectExpr(*TABLES[name].columns) for name, df in new_rows.items()
        }
        appends |= database.unseen({"staged_quarantine": rejected})
        report = {"staged_outcome": generated_ids.outcomes(staged, new_rows, rejected)}
        return database.stage(replace=report, append=appends).publish()


def load_download_reports(database: Snapshot, reports: DataFrame) -> Snapshot:
    """Append new, valid reports to `archive_stats` and rejected ones to `report_quarantine`.

    Writes a monthly summary of the outcomes of all input rows to `report_outcome`.
    """
    with scratch_scope(database.spark):
        validated = materialize(
            downloads.validate_reports(reports, database), "reports"
        )
        appends = {
            "archive_stats": validated.filter("outcome = 'loaded'").selectExpr(
                *ARCHIVE_STATS.columns
            )
        }
        appends |= database.unseen(
            {
                "report_quarantine": validated.filter(
                    "outcome NOT IN ('loaded', 'repeat')"
                )
            }
        )
        report = {"report_outcome": downloads.outcomes_by_month(validated)}
        return database.stage(replace=report, append=appends).publish()


def add_missing_links(database: Snapshot) -> Snapshot:
    """Append missing title links to the link table. Existing links are never removed.

    After the initial linking, matching is incremental and covers only books and documents changed by later commits.
    """
    with scratch_scope(database.spark):
        changes = title_index.get_changes_since_linking(database)
        if changes is None:
            matches = linking.title_links(database)
        elif changes:
            matches = linking.find_links_for_changes(
                changes, database, partial(title_index.documents_near, database)
            )
        else:
            return database
        appends = {"book_archive_link": linking.missing_links(matches, database)}
        return (
            database.stage(append=appends, state=title_index.linked_state(database))
            .compacted()
            .publish()
        )


def merge_duplicate_books(
    database: Snapshot, placeholders: Collection[str] = duplicates.PLACEHOLDER_AUTHORS
) -> Snapshot:
    """Merge each group of duplicate books into the one with the lowest id, and repoint all references to it.

    Author names in `placeholders` are not real people and do not count as a match. `merged_book` lists the
    books in each group, with the rows that now belong to the surviving book.
    """
    with scratch_scope(database.spark):
        groups = materialize(
            duplicates.book_groups(database, placeholders), "book-groups"
        )
        keys_to_delete, remapped_rows = duplicates.plan_merge_changes(groups, database)
        staged = delete_rows(database, keys_to_delete).stage(append=remapped_rows)
        return staged.stage(
            {"merged_book": duplicates.merge_report(groups, staged)}
        ).publish()


def remove_links(database: Snapshot, links: DataFrame) -> Snapshot:
    """Remove links by `link_id`, keeping their books and documents. Unknown ids are ignored.

    `removed_link` lists the removed links, with `frees_book` set if no remaining link blocks the book's deletion.
    """
    return _delete_links(
        database, prefilter_by_keys(database["book_archive_link"], links, "link_id")
    )


def remove_bad_links(database: Snapshot) -> Snapshot:
    """Remove dangling, duplicate and title-mismatched links. Reports them like `remove_links`, with a `reason`."""
    return _delete_links(database, linking.find_invalid_links(database))


def _delete_links(database: Snapshot, links: DataFrame) -> Snapshot:
    with scratch_scope(database.spark):
        removed_links = materialize(links, "removed-links")
        staged = delete_rows(
            database, {"book_archive_link": [KeySet.of(removed_links, "link_id")]}
        )
        return staged.stage(
            {"removed_link": deletion.flag_unlinked_books(removed_links, staged)}
        ).publish()


def delete_authors_and_documents(database: Snapshot, requests: DataFrame) -> Snapshot:
    """Delete the requested authors and documents, cascading to their authorship rows, reports and links."""
    with scratch_scope(database.spark):
        tables = (AUTHOR, ARCHIVE_DOCUMENT)
        ids = run_in_parallel(
            database.spark,
            *(
                partial(deletion.requested_ids, requests, database, table)
                for table in tables
            ),
        )
        return delete_rows(
            database,
            deletion.plan_cascade_delete(
                {table.name: keys for table, keys in zip(tables, ids)}
            ),
        ).publish()


def delete_requested_books(database: Snapshot, requests: DataFrame) -> Snapshot:
    """Delete books, cascading to editions and authorship. A request that includes a linked book is rejected entirely.

    Writes each request's result to `deletion_outcome` and the books that blocked it to `deletion_blocker`.
    """
    with scratch_scope(database.spark):
        requested_books = materialize(
            deletion.named_books(requests, database), "named-books"
        )
        books_to_delete = materialize(
            deletion.deleted_books(requested_books), "deleted-books"
        )
        book_ids = KeySet.of(books_to_delete, "book_id")
        child_rows = {
            name: book_ids.found_in(database[name])
            for name in ("book_edition", "book_author")
        }
        reports = {
            "deletion_outcome": deletion.summarize_delete_requests(
                requested_books, books_to_delete, child_rows
            ),
            "deletion_blocker": deletion.find_blocking_books(requested_books),
        }
        return (
            delete_rows(database, deletion.plan_cascade_delete({"book": book_ids}))
            .stage(reports)
            .publish()
        )


def delete_books(database: Snapshot, books: DataFrame) -> Snapshot:
    """Delete `books` by `book_id`. If any is linked, raise `LinkedBookError` without making changes."""
    request = books.selectExpr("0L AS request_id", "book_id")
    blocking_book = deletion.find_blocking_books(
        deletion.named_books(request, database)
    ).first()
    if blocking_book:
        raise LinkedBookError(f"book {blocking_book.book_id} is linked to the archive")
    return delete_requested_books(database, request)
