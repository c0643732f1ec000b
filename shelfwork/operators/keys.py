"""Id filters that use predicate pushdown to skip Parquet files and pages with no matching rows."""

from __future__ import annotations

import dataclasses
import heapq
from collections.abc import Collection, Sequence
from functools import cached_property
from itertools import batched, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.operators.joins import lookup_join
from shelfwork.sources.scratch import materialize, materialize_with_metric

# Maximum number of keys to collect into an IN list. Larger key sets use covering range predicates.
MAX_LISTED_KEYS = 200
# Longest IN list that Spark pushes down to Parquet value by value. Longer lists only allow range-based skipping.
EXACT_LIST = 10
# To find gaps between keys, their range is split into at most about 2**SPAN_BITS spans, whose bounds are collected.
SPAN_BITS = 12
# A predicate excludes only this many of the widest gaps, which keeps its generated code small enough to compile.
MAX_GAPS = 63
# Maximum number of keys to broadcast. Larger sets broadcast a Bloom filter and shuffle only the rows that pass it.
MAX_BROADCAST_KEYS = 1 << 18
# Bloom filter sizing: keys per 64-bit word, and the maximum number of words.
KEYS_PER_WORD, MAX_SCREEN_WORDS = 6, 1 << 20


def build_in_predicate(column: str, values: Collection[int]) -> str:
    """Build a SQL predicate that tests whether an integer column is in `values`."""
    literals = [f"{value:d}L" for value in sorted(set(values))]
    if not literals:
        return "false"
    in_predicate = f"{column} IN ({', '.join(literals)})"
    if not EXACT_LIST < len(literals) <= MAX_LISTED_KEYS:
        return in_predicate
    pushdown_predicates = (
        f"{column} IN ({', '.join(chunk)})" for chunk in batched(literals, EXACT_LIST)
    )
    return f"{in_predicate} AND ({' OR '.join(pushdown_predicates)})"


def build_covering_predicate(
    rows: DataFrame, column: str, bounds: Sequence[int] | None = None
) -> str:
    """Build a SQL IN list or range predicate that matches every value of an integer column, and few others.

    Excluding wide gaps avoids scanning everything between old and new ids. Only the min and max of each span are
    collected, regardless of row count. `bounds` is the column's min and max, if already known.
    """
    min_value, max_value = bounds or rows.agg(F.min(column), F.max(column)).first()
    if min_value is None:
        return "false"
    shift = max((max_value - min_value).bit_length() - SPAN_BITS, 0)
    span_bounds = (
        rows.dropna(subset=column)
        .groupBy(F.shiftright(column, shift))
        .agg(F.min(column), F.max(column))
    )
    spans = sorted((first, last) for _, first, last in span_bounds.collect())
    if len(spans) <= MAX_LISTED_KEYS and all(first == last for first, last in spans):
        return build_in_predicate(column, [first for first, _ in spans])
    gaps = (
        (start, end)
        for (_, start), (end, _) in pairwise(spans)
        if end - start > 2 << shift
    )
    widest_gaps = sorted(
        heapq.nlargest(MAX_GAPS, gaps, key=lambda gap: gap[1] - gap[0])
    )
    return f"{column} >= {min_value:d}L AND {column} <= {max_value:d}L AND {_exclude_gaps_sql(column, widest_gaps)}"


def _exclude_gaps_sql(column: str, gaps: Sequence[tuple[int, int]]) -> str:
    """Build a predicate that excludes the sorted `gaps`, as a binary search that Spark can push down to Parquet."""
    if not gaps:
        return "true"
    middle = len(gaps) // 2
    gap_start, gap_end = gaps[middle]
    lower_sql = _exclude_gaps_sql(column, gaps[:middle])
    upper_sql = _exclude_gaps_sql(column, gaps[middle + 1 :])
    return f"({column} <= {gap_start:d}L AND {lower_sql} OR {column} >= {gap_end:d}L AND {upper_sql})"


@dataclasses.dataclass(frozen=True)
class KeySet:
    """The distinct values of one or more id columns, materialized once and reused to filter any number of tables.

    Keys containing a null are dropped because they never match. An empty set is falsy.
    """

    table: DataFrame
    count: int
    # Per column: all values for a small key set, otherwise the min and max.
    values: Sequence[Sequence[int]]

    @classmethod
    def of(cls, rows: DataFrame, *columns: str) -> KeySet:
        bounds_sql = ", ".join(
            f"array(min({column}), max({column}))" for column in columns
        )
        distinct_keys = rows.select(*columns).dropna().distinct()
        table, (count, *values) = materialize_with_metric(
            distinct_keys, "keys", f"struct(count(*), {bounds_sql})"
        )
        return cls(
            table,
            count,
            list(zip(*table.collect())) if 2 < count <= MAX_LISTED_KEYS else values,
        )

    def __bool__(self) -> bool:
        return self.count > 0

    def named(self, *columns: str) -> KeySet:
        """Return a copy with the key columns renamed to match another table."""
        return dataclasses.replace(self, table=self.table.toDF(*columns))

    def found_in(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in this set (semi-join)."""
        if not self:
            return rows.filter("false")
        columns = self.table.columns
        rows = rows.filter(self._filter)
        if self.count <= MAX_LISTED_KEYS and len(columns) == 1:
            return rows
        if self.count <= MAX_BROADCAST_KEYS:
            return rows.join(F.broadcast(self.table), columns, "semi").select(
                rows.columns
            )
        return lookup_join(
            self._screened(rows, "semi"), self.table, *columns, how="semi"
        ).select(rows.columns)

    def removed_from(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in this set (anti-join)."""
        columns = self.table.columns
        if self.count <= MAX_BROADCAST_KEYS:
            return rows.join(F.broadcast(self.table), columns, "anti").select(
                rows.columns
            )
        false_positives = lookup_join(
            self._screened(rows, "semi"), self.table, *columns, how="anti"
        )
        return self._screened(rows, "anti").unionByName(false_positives)

    def _screened(self, rows: DataFrame, how: str) -> DataFrame:
        """Apply the Bloom filter without a shuffle, keeping possible matches ("semi") or definite misses ("anti")."""
        word_index, mask = self._probe
        return rows.join(
            F.broadcast(self._screen),
            F.expr(f"_word = {word_index} AND ({mask}) & ~_bits = 0"),
            how,
        )

    @cached_property
    def _screen(self) -> DataFrame:
        word_index, mask = self._probe
        bloom_filter = self.table.groupBy(F.expr(f"{word_index} AS _word")).agg(
            F.expr(f"bit_or({mask}) AS _bits")
        )
        return materialize(bloom_filter, "key-screen")

    @property
    def _probe(self) -> tuple[str, str]:
        """SQL expressions for a key's Bloom filter word index and its three-bit mask within that word."""
        key_hash = f"xxhash64({', '.join(f'bigint({column})' for column in self.table.columns)})"
        num_words = min(self.count // KEYS_PER_WORD + 1, MAX_SCREEN_WORDS)
        mask = " | ".join(
            f"shiftleft(1L, int(({key_hash} >>> {shift}) & 63))"
            for shift in (46, 52, 58)
        )
        return f"pmod({key_hash}, {num_words:d})", mask

    @cached_property
    def _filter(self) -> str:
        return " AND ".join(
            (
                build_in_predicate(column, values)
                if self.count <= MAX_LISTED_KEYS
                else build_covering_predicate(self.table, column, values)
            )
            for column, values in zip(self.table.columns, self.values)
        )


def filter_by_any_key(rows: DataFrame, key_sets: Sequence[KeySet]) -> DataFrame:
    """Return the rows that match any of `key_sets`, without duplicating rows that match several."""
    first, *rest = key_sets
    matched = first.found_in(rows)
    return (
        matched.unionByName(first.removed_from(filter_by_any_key(rows, rest)))
        if rest
        else matched
    )
