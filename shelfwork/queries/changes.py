"""Change data capture queries over commits that insert staged rows and then apply delete requests."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from shelfwork.concurrency import run_in_parallel
from shelfwork.jobs import maintain
from shelfwork.jobs.sync import sync_graph
from shelfwork.operators.counting import union_by_name
from shelfwork.operators.ordering import highest
from shelfwork.schema import TABLES, Tables
from shelfwork.sources.changes import get_changes_since
from shelfwork.sources.scratch import new_scratch_path
from shelfwork.sources.store import Snapshot
from shelfwork.sources.tables import only, open_tables, create_scratch_store


def list_table_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key of every row inserted or deleted by each of three commits, read from their change records."""
    tables, events = open_tables(spark, data_dir), []
    for commit_no, database in enumerate(
        _apply_commits(_stored(spark, tables), tables), 1
    ):
        for name, change in get_changes_since(
            database, database.version - 1, TABLES
        ).items():
            metadata_exprs = (f"{commit_no} AS commit_no", f"'{name}' AS table_name")
            key_expr = (
                f"concat_ws(',', {', '.join(TABLES[name].primary_key)}) AS row_key"
            )
            events.append(
                change.inserted.selectExpr(
                    *metadata_exprs, key_expr, "'inserted' AS action"
                )
            )
            events.append(
                change.deleted.selectExpr(
                    *metadata_exprs, key_expr, "'deleted' AS action"
                )
            )
    return union_by_name(events)


def sync_graph_from_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync three commits to the stored graph and return the nodes and edges that each adds or removes."""
    tables = open_tables(spark, data_dir)
    graph_dir = new_scratch_path(spark, "graph")
    initial = _stored(spark, tables)
    _, (*_, latest) = run_in_parallel(
        spark,
        lambda: sync_graph(initial, graph_dir),
        lambda: list(_apply_commits(initial, tables)),
    )
    changes = sync_graph(latest, graph_dir)["graph_change"]
    return changes.selectExpr(
        f"version - {initial.version} AS commit_no", "element", "src", "dst", "action"
    )


def link_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link books to documents, apply inserts and deletes, and return only the links added by relinking."""
    tables = open_tables(spark, data_dir)
    linked = maintain.add_missing_links(_stored(spark, tables))
    after_insert = maintain.insert_staged_rows(
        linked, tables["staged_row"], into=("book", "archive_document")
    )
    after_delete = maintain.delete_authors_and_documents(
        after_insert, tables["delete_request"]
    )
    max_link_id = highest(after_delete["book_archive_link"], "link_id")
    return (
        maintain.add_missing_links(after_delete)["book_archive_link"]
        .filter(f"link_id > {max_link_id}L")
        .drop("link_id")
    )


def _stored(spark: SparkSession, tables: Tables) -> Snapshot:
    return create_scratch_store(spark, only(tables, *TABLES)).publish()


def _apply_commits(database: Snapshot, feeds: Tables) -> Iterator[Snapshot]:
    for job, feed in (
        (maintain.insert_staged_rows, "staged_row"),
        (maintain.delete_authors_and_documents, "delete_request"),
        (maintain.delete_requested_books, "delete_request"),
    ):
        database = job(database, feeds[feed])
        yield database
