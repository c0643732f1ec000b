"""Partition sizing for transformations that need far more time or memory than reading their input."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Compressed bytes parsed or tokenized in about a quarter of a second. Anything less is not worth a separate task.
BYTES_PER_TASK = 256 << 10
# Spark's minimum file split size.
BYTES_PER_SPLIT = 4 << 20
# Target rows per grouping or sorting task. An id takes a few bytes in a file or shuffle, but around 100 in memory.
ROWS_PER_TASK = 1 << 20
# Skip counting a table if it would still be small at this many rows per byte of file size.
ROWS_PER_BYTE = 2
# Expected occurrences, in the skew detection sample, of a key large enough to fill a task.
SAMPLED_ROWS = 64

# Logical plan operators whose output is partitioned by key.
_KEYED_STEP = re.compile(
    r"(?m)^[ :+-]*(Aggregate|Deduplicate|Distinct|Except|Intersect|Join|Repartition|Window)"
)


def is_plain_scan(rows: DataFrame) -> bool:
    """Return whether the logical plan of `rows` has no aggregation, join or shuffle."""
    return not _KEYED_STEP.search(rows._jdf.queryExecution().analyzed().toString())


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for `rows`. For a stored table, this is its total file size."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_if_small(
    rows: DataFrame, *keys: str, source: DataFrame | None = None
) -> DataFrame:
    """Repartition `rows` if `source` (default: `rows`) has too few file splits to keep the available cores busy.

    A large input already has enough splits and is never shuffled here.
    """
    size_bytes = estimate_size_bytes(rows if source is None else source)
    num_partitions = min(
        rows.sparkSession.sparkContext.defaultParallelism, size_bytes // BYTES_PER_TASK
    )
    return (
        rows.repartition(num_partitions, *keys)
        if num_partitions > 1 + size_bytes // BYTES_PER_SPLIT
        else rows
    )


def estimate_num_partitions(rows: DataFrame, min_partitions: int) -> int:
    """Return the partition count that gives about `ROWS_PER_TASK` rows each, but at least `min_partitions`."""
    if estimate_size_bytes(rows) * ROWS_PER_BYTE <= min_partitions * ROWS_PER_TASK:
        return min_partitions
    return max(math.ceil(rows.count() / ROWS_PER_TASK), min_partitions)


def apply_partitioned_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[..., DataFrame],
    *tables: DataFrame,
    source: DataFrame | None = None,
) -> DataFrame:
    """Apply `transform(rows, *tables)`, an aggregation or join on `keys`, with a bounded row count per task.

    `transform` must process each key independently. Spark sizes tasks by compressed bytes, so a table of ids can put
    many millions of rows in one task. Here the partition count is derived from the row count of `source` (default:
    `rows`), provided it is a plain scan. Rows with a hot key, one that would fill a task, are not repartitioned;
    the few matching rows of `tables` are broadcast instead.
    """
    source = rows if source is None else source
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = (
        estimate_num_partitions(source, parallelism)
        if is_plain_scan(source)
        else parallelism
    )
    if num_partitions == parallelism:
        return transform(rows, *tables)
    key_hash = F.xxhash64(*keys)
    sample = source.select(*keys).sample(min(SAMPLED_ROWS / ROWS_PER_TASK, 1.0), seed=0)
    hot_hashes = [
        value
        for value, _ in sample.groupBy(key_hash)
        .count()
        .filter(f"count > {SAMPLED_ROWS // 2}")
        .collect()
    ]
    is_hot = F.xxhash64(
        *(F.col(key).try_cast(source.schema[key].dataType) for key in keys)
    ).isin(hot_hashes)
    cold_rows, *cold_tables = (
        df.filter(~is_hot).repartition(num_partitions, *keys) for df in (rows, *tables)
    )
    # Force a sort-merge join: the broadcast threshold also uses compressed bytes, so could admit millions of keys.
    result = transform(cold_rows, *(table.hint("merge") for table in cold_tables))
    if not hot_hashes:
        return result
    return result.unionByName(
        transform(
            rows.filter(is_hot),
            *(F.broadcast(table.filter(is_hot)) for table in tables),
        )
    )


def deduplicate_by_key(
    rows: DataFrame, *keys: str, source: DataFrame | None = None
) -> DataFrame:
    """Run `dropDuplicates` on `keys`, bounding task size with `apply_partitioned_by_key`."""
    return apply_partitioned_by_key(
        rows, keys, lambda df: df.dropDuplicates(list(keys)), source=source
    )
