"""Cluster child tables by foreign key, so that deleting or looking up a parent's rows touches few files.

Rows are appended in arrival order, so a document's reports eventually span every file and deleting it would rewrite
them all. Clustering sorts a table by its foreign key, which acts as an index on that key. A table with two parents is
range-partitioned into slabs by the first key, and each slab is sorted by the second (Leutenegger, Lopez and Edgington,
"STR: A Simple and Efficient Algorithm for R-Tree Packing", 1997). A value of either key then spans about sqrt(n) of
the table's n files.

Each clustering pass writes one *sorted run*, merging the newly added rows with earlier runs that are no larger. Both
the number of runs and the number of times a row is sorted therefore grow only logarithmically with table size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.operators.counting import union_by_name
from shelfwork.operators.partitioning import estimate_size_bytes
from shelfwork.schema import TABLES, Table
from shelfwork.sources.store import FILE_NAME, Snapshot

# A file is the smallest unit that a delete rewrites.
TARGET_FILE_BYTES = 128 << 20
CHILD_TABLES = {name: table for name, table in TABLES.items() if table.foreign_keys}


def cluster_by_parent(
    database: Snapshot, file_bytes: int = TARGET_FILE_BYTES
) -> Snapshot:
    """Cluster the unsorted rows of each child table by foreign key, into files of about `file_bytes`.

    The data is unchanged, so downstream jobs that consume the database's commits have nothing to process. Duplicate
    and orphaned rows are preserved. If everything is already sorted, nothing is written or committed.
    """
    staged, runs = database.stage(replace=database.seed), dict(
        database.state.get("sorted_runs", {})
    )
    to_compact = {
        name: _select_parts_to_compact(staged, name, runs.get(name, ()))
        for name in CHILD_TABLES
        if name in staged
    }
    if not any(to_compact.values()):
        return database
    for name in filter(to_compact.get, to_compact):
        staged = staged.rearranged(
            name,
            to_compact[name],
            partial(_sort_by_foreign_keys, TABLES[name], file_bytes),
        )
        runs[name] = staged.tables[name]["parts"]
    return staged.stage(state={"sorted_runs": runs}).publish()


def get_clustering_stats(database: Snapshot) -> DataFrame:
    """Return parent counts, row counts and the number of files rewritten per parent delete, for each foreign key."""

    def get_key_stats(name: str, column: str) -> DataFrame:
        rows_per_file = (
            database[name].dropna(subset=column).groupBy(column, FILE_NAME).count()
        )
        parent_stats = rows_per_file.groupBy(column).agg(
            F.expr("sum(count) AS num_rows"), F.expr("count(*) AS num_files")
        )
        return parent_stats.selectExpr(
            f"'{name}' AS table_name",
            f"'{column}' AS column_name",
            "count(*) AS num_parents",
            "coalesce(sum(num_rows), 0) AS num_rows",
            "max(num_rows) AS max_rows",
            "avg(num_files) AS mean_files",
            "max(num_files) AS max_files",
        )

    return union_by_name(
        get_key_stats(name, key)
        for name in CHILD_TABLES
        if name in database
        for key in TABLES[name].foreign_keys
    )


def _select_parts_to_compact(
    database: Snapshot, name: str, runs: Sequence[str]
) -> list[str]:
    """Select the unsorted parts, then add sorted runs, smallest first, while each is no larger than the total so far.

    Return an empty list if there are no unsorted rows.
    """
    parts = database.tables[name]["parts"]
    to_compact = [part for part in parts if part not in runs]
    if (
        not to_compact
        or (unsorted_df := database.read_parts(name, to_compact)).isEmpty()
    ):
        return []
    total_bytes = estimate_size_bytes(unsorted_df)
    for run_bytes, run in sorted(
        (estimate_size_bytes(database.read_parts(name, [part])), part)
        for part in parts
        if part in runs
    ):
        if run_bytes > total_bytes:
            break
        to_compact.append(run)
        total_bytes += run_bytes
    return to_compact


def _sort_by_foreign_keys(table: Table, file_bytes: int, rows: DataFrame) -> DataFrame:
    """Range-partition and sort rows by foreign key.

    The original row index is the final sort key, so that even exact duplicates can be split across files.
    """
    num_files = max(math.ceil(estimate_size_bytes(rows) / file_bytes), 1)
    *other_keys, parent_key = table.foreign_keys
    slab_expr = (
        _slab(
            other_keys[0],
            _quantile_boundaries(rows, other_keys[0], math.isqrt(num_files)),
        )
        if other_keys
        else "0"
    )
    sort_keys = dict.fromkeys(["_slab", parent_key, *table.primary_key, "_place"])
    keyed_df = rows.selectExpr(
        "*", f"{slab_expr} AS _slab", "_metadata.row_index AS _place"
    )
    return (
        keyed_df.repartitionByRange(num_files, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(rows.columns)
    )


def _quantile_boundaries(rows: DataFrame, column: str, num_slabs: int) -> list[int]:
    """Return the approximate quantiles that split the rows into slabs of roughly equal size."""
    if num_slabs < 2:
        return []
    fractions = [i / num_slabs for i in range(1, num_slabs)]
    return sorted(
        set(rows.agg(F.percentile_approx(column, fractions)).first()[0] or ())
    )


def _slab(column: str, boundaries: Sequence[int], offset: int = 0) -> str:
    """Build SQL that finds a value's slab index by binary search over `boundaries`. Nulls map to the first slab."""
    if not boundaries:
        return str(offset)
    mid = len(boundaries) // 2
    lower = _slab(column, boundaries[:mid], offset)
    upper = _slab(column, boundaries[mid + 1 :], offset + mid + 1)
    return f"IF({column} > {boundaries[mid]:d}L, {upper}, {lower})"
