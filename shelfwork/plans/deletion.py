"""Cascading deletes, and the guard that prevents deleting books linked to the archive."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.operators.counting import add_counts_by_key, union_by_name
from shelfwork.operators.joins import lookup_join
from shelfwork.operators.keys import KeySet
from shelfwork.schema import TABLES, Table, Tables


def requested_ids(requests: DataFrame, db: Tables, table: Table) -> KeySet:
    """Return the requested ids that exist in `table`. An unknown id must not cascade to orphan rows."""
    return KeySet.of(
        KeySet.of(requests, table.id_column).found_in(db[table.name]), table.id_column
    )


def plan_cascade_delete(ids_to_delete: Mapping[str, KeySet]) -> dict[str, list[KeySet]]:
    """Return the keys to delete from each table when cascading `ids_to_delete`, which is keyed by table name.

    Guarded foreign keys do not cascade. The caller must ensure that they reference none of the ids being deleted.
    """

    def get_cascade_sources(table: Table) -> list[str]:
        return [
            table.name,
            *(
                parent
                for column, parent in table.foreign_keys.items()
                if column not in table.guards
            ),
        ]

    return {
        name: [
            ids_to_delete[source]
            for source in get_cascade_sources(table)
            if source in ids_to_delete
        ]
        for name, table in TABLES.items()
    }


def named_books(requests: DataFrame, db: Tables) -> DataFrame:
    """Return each request's distinct books with `is_stored` and `is_linked` flags. Only stored books count as linked."""
    requested_books_df = (
        requests.filter("book_id IS NOT NULL")
        .select("request_id", "book_id")
        .distinct()
    )
    book_ids = KeySet.of(requests, "book_id")
    linked_books_df = (
        book_ids.found_in(db["book_archive_link"])
        .selectExpr("book_id", "true AS is_linked")
        .distinct()
    )
    stored_books_df = book_ids.found_in(db["book"]).selectExpr(
        "book_id", "true AS is_stored"
    )
    return lookup_join(
        requested_books_df,
        stored_books_df.join(linked_books_df, "book_id", "left"),
        "book_id",
        how="left",
    ).fillna(False)


def flag_unlinked_books(removed_links_df: DataFrame, db: Tables) -> DataFrame:
    """Add `frees_book`, which is true if the link's book exists and has no remaining links in `db`."""
    books_df = named_books(
        removed_links_df.selectExpr("0L AS request_id", "book_id"), db
    )
    joined_df = lookup_join(removed_links_df, books_df, "book_id", how="left")
    return joined_df.selectExpr(
        *removed_links_df.columns, "(is_stored AND NOT is_linked) IS TRUE AS frees_book"
    )


def find_blocking_books(requested_books_df: DataFrame) -> DataFrame:
    """Return the linked books in each request. Any linked book causes the whole request to be rejected."""
    return requested_books_df.filter("is_linked").select("request_id", "book_id")


def deleted_books(requested_books_df: DataFrame) -> DataFrame:
    """Return each book to delete, attributed to the first request for it that is not blocked by a linked book."""
    rejected_requests_df = (
        find_blocking_books(requested_books_df).select("request_id").distinct()
    )
    deletable_books_df = lookup_join(
        requested_books_df.filter("is_stored"),
        rejected_requests_df,
        "request_id",
        how="anti",
    )
    return deletable_books_df.groupBy("book_id").agg(
        F.expr("min(request_id) AS request_id")
    )


def summarize_delete_requests(
    requested_books_df: DataFrame, deleted_books_df: DataFrame, dependent_tables: Tables
) -> DataFrame:
    """Return each request's status ('done' or 'refused') and its counts of deleted books and dependent rows."""
    tables_to_count = {
        "editions": dependent_tables["book_edition"],
        "authorship": dependent_tables["book_author"],
    }
    events_df = union_by_name(
        [
            requested_books_df.select("request_id", "is_linked"),
            add_counts_by_key(deleted_books_df, "book_id", tables_to_count),
        ]
    )
    return events_df.groupBy("request_id").agg(
        F.expr("IF(bool_or(is_linked), 'refused', 'done') AS status"),
        F.expr("count_if(is_linked) AS blockers"),
        F.expr("count(book_id) AS books_deleted"),
        F.expr("coalesce(sum(editions), 0) AS editions_deleted"),
        F.expr("coalesce(sum(authorship), 0) AS authorship_deleted"),
    )
