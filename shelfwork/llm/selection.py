"""Sample and filter large tables without shuffling the unselected rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwork.sources.scratch import materialize_with_metric

# Broadcast id lists up to this size (32 MB). Larger lists use a shuffle join.
MAX_BROADCAST_IDS = 4_000_000


def seeded_uniform(seed: int, *keys: Column | str) -> Column:
    """Hash the seed and keys to a pseudorandom value in [0, 1) that is deterministic across retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(1 << 53)


def random_excerpt(value: Column, length: int, seed: int = 0) -> Column:
    """Return a random substring of `length` characters or bytes, or the whole value if it is shorter."""
    n_starts = F.greatest(F.length(value) - length + 1, F.lit(1))
    return F.substr(
        value, (seeded_uniform(seed, value) * n_starts).cast("int") + 1, F.lit(length)
    )


def bounded_sample(rows: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Return a uniform sample of at most `size` distinct rows, independent of row order and partitioning."""
    sample_key = seeded_uniform(seed, *rows.columns)
    return (
        rows.filter(sample_key < 1.25 * size / max(rows.count(), 1))
        .distinct()
        .orderBy(sample_key)
        .limit(size)
    )


def filter_by_ids(rows: DataFrame, ids: DataFrame, how: str = "semi") -> DataFrame:
    """Keep rows whose id is in the single-column DataFrame `ids`, or exclude them with `how="anti"`."""
    ids, n_ids = materialize_with_metric(ids, "ids")
    [id_col] = ids.columns
    return rows.join(
        F.broadcast(ids) if n_ids <= MAX_BROADCAST_IDS else ids,
        rows[id_col] == ids[id_col],
        how,
    )
