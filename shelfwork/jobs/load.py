"""Load saved search responses into a database.

Besides the seven core tables, a loaded database contains `quarantine` (rejected records and unreadable responses)
and `load_log` (row counts added per batch). All tables are committed atomically, so `load_log` is also the durable
record of which batches have been loaded.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from shelfwork.concurrency import run_in_parallel, once
from shelfwork.jobs import title_index
from shelfwork.operators.counting import add_counts_by_key
from shelfwork.operators.ordering import highest, split_by_range
from shelfwork.plans import history, loading, records
from shelfwork.plans.records import ARCHIVE, CATALOG, Source
from shelfwork.schema import TABLES, Tables
from shelfwork.sources.scratch import (
    materialize,
    materialize_with_metric,
    scratch_scope,
)
from shelfwork.sources.store import Snapshot, open_store, replace_store
from shelfwork.sources.tables import create_empty_tables

log = logging.getLogger(__name__)

# Maps each target table to the `load_log` column that counts its new rows.
LOG_COLUMNS = {
    "archive_document": "documents_added",
    "book": "books_added",
    "author": "authors_added",
    "book_author": "authorship_added",
    "book_edition": "editions_added",
    "book_archive_link": "links_added",
}
# With `credit_by_name`, a load also maintains the `author_key` table to match authors in later batches.
AUTHOR_KEY_COLUMNS = ("author_key", "author_id", "author_name")


class BatchLoad:
    """Computes the rows that a set of batches, each with a unique `batch_id`, adds to a database.

    Each step is evaluated lazily and memoized. Independent steps run in parallel.
    """

    def __init__(
        self, batches: DataFrame, database: Snapshot, credit_by_name: bool = False
    ):
        self._spark = database.spark
        self._batches = batches
        self._database = database
        self._stored = database.seeded(create_empty_tables(self._spark))
        self._credit_by_name = credit_by_name
        self._parsed: list[DataFrame] = []

    def added(self, table: str) -> DataFrame:
        """Return a table's new rows, with their source `batch_id` and the natural keys for their ids."""
        steps = {
            "archive_document": self._documents,
            "book": self._books,
            "author": self._authors,
            "book_author": self._authorship,
            "book_edition": self._editions,
            "book_archive_link": self._links,
        }
        return steps[table]()

    def stage(self) -> Snapshot:
        """Stage the whole load. It becomes visible to readers once the returned snapshot is published."""
        appends = self._new_rows(list(LOG_COLUMNS))
        appends["quarantine"] = records.refused(*self._parsed)
        rows_by_log_column = {
            column: self.added(name) for name, column in LOG_COLUMNS.items()
        }
        appends["load_log"] = add_counts_by_key(
            self._batches.select("batch_id", "subject"), "batch_id", rows_by_log_column
        )
        link_state = (
            {}
            if self._first_batch() is None
            else title_index.linked_state(self._database)
        )
        return self._stored.stage(append=appends, state=link_state)

    def stage_tables(self, *table_names: str) -> Snapshot:
        """Stage new rows for the given tables only, and quarantine any records rejected while building them."""
        appends = self._new_rows(table_names)
        # `load_log` is not updated here, so batches may be replayed. Skip rows that are already quarantined.
        appends |= self._database.unseen({"quarantine": records.refused(*self._parsed)})
        return self._database.stage(append=appends)

    def _new_rows(self, table_names: Sequence[str]) -> dict[str, DataFrame]:
        new_rows = run_in_parallel(
            self._spark, *(partial(self.added, name) for name in table_names)
        )
        tables = {
            name: df.selectExpr(*TABLES[name].columns)
            for name, df in zip(table_names, new_rows)
        }
        if self._credit_by_name and "author" in table_names:
            tables["author_key"] = self._authors().select(*AUTHOR_KEY_COLUMNS)
        return tables

    @once
    def _records(self, source: Source) -> DataFrame:
        validated = materialize(
            records.validate_records(self._batches, source), source.name
        )
        self._parsed.append(validated)
        return validated

    @once
    def _documents(self) -> DataFrame:
        return loading.build_new_rows(self._records(ARCHIVE), ARCHIVE, self._stored)

    @once
    def _books(self) -> DataFrame:
        return loading.build_new_rows(self._records(CATALOG), CATALOG, self._stored)

    @once
    def _resolved(self) -> DataFrame:
        return materialize(
            loading.resolve_books(self._records(CATALOG), self._books(), self._stored),
            "resolved",
        )

    def _known_keys(self) -> DataFrame:
        """Return the stored author keys, excluding those of deleted authors."""
        if "author_key" not in self._database:
            return create_empty_tables(self._spark)["author"].selectExpr(
                "author_name AS author_key", "*"
            )
        active_keys = self._database["author_key"].join(
            self._stored["author"], ["author_id", "author_name"], "semi"
        )
        return active_keys.select(*AUTHOR_KEY_COLUMNS)

    @once
    def _authors(self) -> DataFrame:
        if self._credit_by_name:
            return loading.build_new_named_authors(
                self._resolved(), self._known_keys(), self._stored
            )
        return loading.build_new_authors(
            self._records(CATALOG), self._resolved(), self._stored
        )

    @once
    def _authorship(self) -> DataFrame:
        if self._credit_by_name:
            authors = (
                self._authors()
                .select(*AUTHOR_KEY_COLUMNS)
                .unionByName(self._known_keys())
            )
        else:
            authors = loading.resolve_author_ids_by_key(
                self._resolved(), self._authors(), self._stored
            )
        return materialize(
            loading.build_new_authorship(self._resolved(), authors, self._stored),
            "authorship",
        )

    @once
    def _editions(self) -> DataFrame:
        return loading.build_new_editions(self._resolved(), self._stored)

    @once
    def _first_batch(self) -> int | None:
        first_row = self._batches.select("batch_id").orderBy("batch_id").first()
        return first_row.batch_id if first_row else None

    @once
    def _links(self) -> DataFrame:
        books, documents, first_batch_id = run_in_parallel(
            self._spark, self._books, self._documents, self._first_batch
        )
        if first_batch_id is None:
            # Linking is triggered by a batch, so with no batches even existing rows are not linked.
            return create_empty_tables(self._spark)["book_archive_link"].selectExpr(
                "*", "0L AS batch_id"
            )
        changes = title_index.get_changes_since_linking(self._database)
        find_candidates = partial(title_index.documents_near, self._database)
        return loading.build_new_links(
            books, documents, self._stored, first_batch_id, changes, find_candidates
        )


def scan_responses(batches: DataFrame, source: Source, folder: str) -> Snapshot:
    """Parse one source's responses into the tables `record` and `unreadable`, without loading anything."""
    with scratch_scope(batches.sparkSession):
        parsed, num_unreadable = materialize_with_metric(
            records.scan(batches, source), source.name, "count_if(body_status != 'ok')"
        )
        if num_unreadable:
            log.warning(
                "%d %s responses are unreadable; see %s/unreadable",
                num_unreadable,
                source.name,
                folder,
            )
        tables = {
            "record": parsed.filter("pos IS NOT NULL").drop("source", "body_status"),
            "unreadable": records.unreadable(parsed),
        }
        return replace_store(batches.sparkSession, folder, tables)


def build_version_history(batches: DataFrame, folder: str) -> Snapshot:
    """Write `quarantine` and `document_version`, the dated history that a load drops by keeping first occurrences."""
    with scratch_scope(batches.sparkSession):
        validated = materialize(
            records.validate_records(batches, ARCHIVE), ARCHIVE.name
        )
        versions = history.build_document_versions(validated, batches)
        tables = {
            "document_version": versions,
            "quarantine": records.refused(validated),
        }
        return replace_store(batches.sparkSession, folder, tables)


def load_database(
    batches: DataFrame, folder: str, credit_by_name: bool = False
) -> Snapshot:
    """Overwrite the database in `folder` with a full load. Readers see the previous version until the load commits.

    With `credit_by_name`, each author key maps to one author row with the real name. Otherwise books are credited to
    author rows named after the keys, and the rows with real names have no books.
    """
    database = open_store(batches.sparkSession, folder).emptied()
    return _commit_batches(batches, database, credit_by_name)


def extend_database(
    batches: DataFrame,
    folder: str,
    seed_tables: Tables | None = None,
    batches_per_commit: int | None = None,
    credit_by_name: bool = False,
) -> Snapshot:
    """Incrementally load pending batches into the database in `folder`, leaving existing rows unchanged.

    A new database starts from a copy of `seed_tables`, or empty. Committing roughly every `batches_per_commit`
    batches limits the work lost on failure; rerun the job to resume.
    """
    database = open_store(batches.sparkSession, folder).seeded(seed_tables or {})
    batches = get_pending_batches(batches, database)
    num_pending = batches.count()
    log.info("%d batches to load into %s", num_pending, folder)
    if not num_pending and "load_log" in database:
        return database
    num_commits = (
        math.ceil(num_pending / batches_per_commit) if batches_per_commit else 1
    )
    for chunk in (
        split_by_range(batches, "batch_id", num_commits)
        if num_commits > 1
        else [batches]
    ):
        database = _commit_batches(chunk, database, credit_by_name)
    return database


def get_pending_batches(batches: DataFrame, database: Snapshot) -> DataFrame:
    """Return the batches not yet loaded. Reloading a batch would duplicate its authors and editions."""
    if "load_log" not in database:
        return batches
    loaded_ids = database["load_log"].select("batch_id")
    is_newer = f"batch_id > {highest(loaded_ids, 'batch_id')}L"
    late_batches = batches.filter(f"NOT {is_newer}").join(
        loaded_ids, "batch_id", "anti"
    )
    # Late-arriving batches are rare. Without them, a plain filter lets the scan skip already loaded response bodies.
    return (
        batches.filter(is_newer)
        if late_batches.isEmpty()
        else batches.filter(is_newer).unionByName(late_batches)
    )


def _commit_batches(
    batches: DataFrame, database: Snapshot, credit_by_name: bool
) -> Snapshot:
    with scratch_scope(database.spark):
        return BatchLoad(batches, database, credit_by_name).stage().publish()
