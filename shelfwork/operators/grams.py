"""An n-gram index for finding the texts that contain a search string of any length.

The index has one row per position in each text, holding the bytes that start there. It is sorted, so all occurrences of
a string form one contiguous range, as in a suffix array (Manber and Myers, 1993), and Parquet reads only the pages in
that range. A string longer than an n-gram is looked up by one of its n-grams, which may return false positives.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import batched

from pyspark.sql import DataFrame

from shelfwork.operators.counting import union_by_name

GRAM_BYTES = 16
# Maximum number of ranges per scan, which keeps the generated code small enough to compile.
PROBES_PER_SCAN = 128


def build_ngram_table(texts: DataFrame, id_column: str, text_sql: str) -> DataFrame:
    """Return the text id and `gram` at each position of the SQL expression `text_sql`, sorted by `in_gram_order`."""
    encoded = texts.selectExpr(id_column, f"CAST({text_sql} AS binary) AS bytes")
    positions = encoded.selectExpr(
        "*", "explode(sequence(1, greatest(length(bytes), 1))) AS start"
    )
    grams = positions.selectExpr(
        f"substring(bytes, start, {GRAM_BYTES}) AS gram", id_column
    )
    return in_gram_order(
        grams.selectExpr(
            "*", "int(conv('0' || hex(substring(gram, 1, 1)), 16, 10)) AS first_byte"
        )
    )


def in_gram_order(grams: DataFrame) -> DataFrame:
    """Range-partition and sort for a write partitioned by `first_byte`, spreading frequent n-grams across tasks."""
    sort_columns = [
        "first_byte",
        *(column for column in grams.columns if column != "first_byte"),
    ]
    return grams.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)


def select_probe_ngram(needle: bytes) -> bytes:
    """Select the n-gram of `needle` with the fewest spaces as its lookup key, since long words are more selective."""
    grams = (
        needle[start : start + GRAM_BYTES]
        for start in range(max(len(needle) - GRAM_BYTES, 0) + 1)
    )
    return min(grams, key=lambda gram: gram.count(b" "))


def find_probe_matches(grams: DataFrame, probes: Iterable[bytes]) -> DataFrame:
    """Return the index rows whose `gram` starts with any of the probes. Each matching row is returned once."""
    disjoint_probes: list[bytes] = []
    for probe in sorted(probes):
        if not disjoint_probes or not probe.startswith(disjoint_probes[-1]):
            disjoint_probes.append(probe)
    if not disjoint_probes or not disjoint_probes[0]:
        return grams.filter("true" if disjoint_probes else "false")
    return union_by_name(
        grams.filter(
            f"first_byte IN ({', '.join(str(probe[0]) for probe in batch)}) AND {_build_prefix_predicate(batch)}"
        )
        for batch in batched(disjoint_probes, PROBES_PER_SCAN)
    )


def _build_prefix_predicate(probes: Sequence[bytes]) -> str:
    """Build a binary-search predicate over sorted probes, using comparisons that Spark can push down to Parquet."""
    if len(probes) == 1:
        return f"gram >= X'{probes[0].hex()}' AND gram <= X'{probes[0].hex():f<{2 * GRAM_BYTES}}'"
    lower = probes[: len(probes) // 2]
    upper = probes[len(probes) // 2 :]
    pivot = f"X'{upper[0].hex()}'"
    return f"(gram < {pivot} AND {_build_prefix_predicate(lower)} OR gram >= {pivot} AND {_build_prefix_predicate(upper)})"
