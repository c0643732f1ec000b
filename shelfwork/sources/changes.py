"""Change data feed: the rows inserted and deleted by a store's commits, for downstream consumers.

A consumer tracks the last version it processed and commits that version together with its own results.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Any

from pyspark.sql import DataFrame

from shelfwork.sources.files import Folder
from shelfwork.sources.store import Snapshot


@dataclass(frozen=True)
class ChangeSet:
    """Row-level changes to a table between two snapshots. An update appears as a delete and an insert.

    `after` equals `before` plus `inserted` minus `deleted`. Changes are normally read from the commits' change records,
    at a cost proportional to the number of changed rows. A full diff is needed only when `was_replaced` is true.
    """

    name: str
    before: Snapshot
    after: Snapshot
    records: Sequence[Mapping[str, Any]]

    @property
    def was_replaced(self) -> bool:
        return any(record.get("replaced", True) for record in self.records)

    @property
    def is_recorded(self) -> bool:
        """Whether the change records are usable: the table was not replaced and all change files still exist."""
        folder = Folder(self.after.spark, f"{self.after.folder}/{self.name}")
        return not self.was_replaced and all(
            map(folder.has, self._parts("inserted") + self._parts("deleted"))
        )

    @property
    def inserted(self) -> DataFrame:
        return (
            self.after[self.name].exceptAll(self._old_rows)
            if self.was_replaced
            else self._recorded("inserted")
        )

    @property
    def deleted(self) -> DataFrame:
        return (
            self._old_rows.exceptAll(self.after[self.name])
            if self.was_replaced
            else self._recorded("deleted")
        )

    @property
    def touched(self) -> DataFrame:
        return self.inserted.unionByName(self.deleted)

    @property
    def _old_rows(self) -> DataFrame:
        after_df = self.after[self.name]
        return (
            self.before[self.name].select(after_df.columns)
            if self.name in self.before
            else after_df.filter("false")
        )

    def _parts(self, change_type: str) -> list[str]:
        return [part for record in self.records for part in record[change_type]]

    def _recorded(self, change_type: str) -> DataFrame:
        parts = self._parts(change_type)
        return (
            self.after.read_parts(self.name, parts)
            if parts
            else self.after[self.name].filter("false")
        )


def get_changes_since(
    store: Snapshot, version: int, table_names: Iterable[str]
) -> dict[str, ChangeSet]:
    """Return a change set for each named table that changed after `version`, including changes staged in `store`.

    External tables have no change history, so they are treated as replaced.
    """
    snapshots = [*map(store.at, range(version, store.version + 1)), store]
    changes = {}
    for name in table_names:
        entries = [snapshot.tables.get(name, {}) for snapshot in snapshots]
        records = [
            after.get("change", {})
            for before, after in pairwise(entries)
            if after != before or not after
        ]
        if records:
            changes[name] = ChangeSet(name, snapshots[0], store, records)
    return changes


def get_synced_version(consumer: Snapshot, store: Snapshot) -> int:
    """Return the source version recorded by `consumer`. Raise ValueError if its source is not `store`."""
    source = consumer.state.get("source")
    if not isinstance(source, Mapping) or source["folder"] != store.origin["folder"]:
        raise ValueError(f"{consumer.folder} was not built from {store.folder}.")
    return source["version"]
