"""Bucketed table copies that use partition pruning and data skipping for single-column lookups."""

from __future__ import annotations

import re
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwork.operators.counting import content_digest, union_by_name
from shelfwork.operators.partitioning import estimate_size_bytes
from shelfwork.sources.arrangement import TableLayout
from shelfwork.sources.store import Snapshot, open_store

BUCKET_COLUMN = "lookup_bucket"
# Default target bucket size. The bucket count is bounded to keep both lookups and directory listings fast.
BUCKET_BYTES = 1 << 30
MIN_BUCKETS, MAX_BUCKETS = 16, 16_384


class BucketedLayout:
    """A full copy of a table, hash-partitioned on one column and sorted by that column within each bucket.

    A lookup reads one bucket directory and uses Parquet statistics to skip non-matching values. This works for both
    low- and high-cardinality columns.
    """

    def __init__(self, store: Snapshot):
        self.store = store
        self.column = store.state["column"]
        self._copy = store["rows"]

    @property
    def rows(self) -> DataFrame:
        return self._copy.drop(BUCKET_COLUMN)

    def rows_with(self, value: Any) -> DataFrame:
        """Return the rows whose lookup column equals `value` exactly. None matches nulls."""
        lookup_value = F.lit(value).cast(self._copy.schema[self.column].dataType)
        in_bucket = F.col(BUCKET_COLUMN) == _bucket(
            lookup_value, self.store.state["buckets"]
        )
        return self._copy.filter(
            in_bucket & F.col(self.column).eqNullSafe(lookup_value)
        ).drop(BUCKET_COLUMN)

    def probes(self) -> DataFrame:
        """Look up the 'lowest', 'highest', 'commonest' and 'missing' (null) values, tagging rows with `probe` and `value`."""
        counts = self._copy.groupBy(F.col(self.column).alias("value")).count().dropna()
        stats = counts.selectExpr(
            "min(value) AS lowest",
            "max(value) AS highest",
            "min(struct(-count, value)).value AS commonest",
        )
        probe_values = {
            probe: value
            for probe, value in stats.first().asDict().items()
            if value is not None
        }
        value_as_string = F.col(self.column).cast("string").alias("value")
        return union_by_name(
            self.rows_with(value).select(
                F.lit(probe).alias("probe"), value_as_string, "*"
            )
            for probe, value in {**probe_values, "missing": None}.items()
        )


def ensure_layout(
    df: DataFrame, column: str, folder: str, num_buckets: int | None = None
) -> BucketedLayout:
    """Return the layout of `df` bucketed by `column` in `folder`, writing it if it is missing or stale.

    A stored table is fingerprinted by its file names, sizes and modification times, without reading the data. Any
    other DataFrame is fingerprinted by its content.
    """
    store = open_store(df.sparkSession, folder)
    digest, size_bytes = _digest_and_size(df)
    num_buckets = num_buckets or min(
        max(size_bytes // BUCKET_BYTES, MIN_BUCKETS), MAX_BUCKETS
    )
    state = {
        "column": column,
        "buckets": num_buckets,
        "source": f"{df.schema.simpleString()} {digest}",
    }
    if store.state != state:
        # Unlike repartitioning, rebalancing splits a skewed bucket across several tasks.
        bucketed = df.withColumn(
            BUCKET_COLUMN, _bucket(F.col(column), num_buckets)
        ).hint("rebalance", BUCKET_COLUMN)
        sorted_df = bucketed.sortWithinPartitions(BUCKET_COLUMN, column)
        staged = store.emptied().stage(
            {"rows": sorted_df},
            state=state,
            arranged={"rows": TableLayout(BUCKET_COLUMN)},
        )
        store = staged.publish()
    return BucketedLayout(store)


def look_up(df: DataFrame, column: str, value: Any, folder: str) -> DataFrame:
    """Return the rows of `df` where `column` equals `value`, using the layout in `folder` and rebuilding it if stale."""
    return ensure_layout(df, column, folder).rows_with(value)


def _bucket(value: Column, num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(num_buckets)).cast("int")


def _digest_and_size(df: DataFrame) -> tuple[tuple[int, str], int]:
    if df._jdf.queryExecution().optimizedPlan().nodeName() == "LogicalRelation" and (
        files := df.inputFiles()
    ):
        escaped_paths = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file)) for file in files
        ]
        file_metadata = (
            df.sparkSession.read.format("binaryFile")
            .load(escaped_paths)
            .drop("content")
        )
        return content_digest(file_metadata), estimate_size_bytes(df)
    count, checksum = content_digest(df)
    return (count, checksum), count * df._jdf.schema().defaultSize()
