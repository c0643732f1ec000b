"""An exact substring join that uses two equi-joins to avoid a cross join of search strings (*needles*) and texts.

1. A needle's *anchor* is a short byte prefix. Each position in each text is joined on the anchor to get
   the lengths of the needles that could start there.
2. A substring of each of those lengths is extracted at that position and joined against the full
   needles.

A position yields one candidate per distinct length, not per needle, so the cost is linear in the text size
even if a third of all needles share a prefix. Matching runs on UTF-8 bytes, which gives the same result as
matching on characters and allows substring extraction without scanning the text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.operators.joins import lookup_join
from shelfwork.sources.scratch import materialize_with_metric

# Each needle uses the widest anchor that fits. Width 0 is for the empty needle.
ANCHOR_WIDTHS = (0, 1, 3, 6, 12)
# Needles are broadcast, shortest first, while their measured size stays within this many bytes.
BROADCAST_BYTES = 64 << 20
# Per-needle overhead in bytes across the two broadcast tables.
ROW_OVERHEAD = 64
# Maximum size, in 64-bit words, of the Bloom filter that is broadcast for the remaining needles.
PREFILTER_WORDS = 1 << 21


class SubstringMatcher:
    """Searches texts for the distinct strings of a column, which are materialized once and reused across searches."""

    def __init__(
        self, rows: DataFrame, column: str, broadcast_bytes: int = BROADCAST_BYTES
    ):
        self._column = column
        sizes_sql = ", ".join(
            f"sum(IF(width = {width}, length(needle) + {ROW_OVERHEAD}, 0))"
            for width in ANCHOR_WIDTHS
        )
        self._needles, bytes_per_width = materialize_with_metric(
            rows.selectExpr(f"CAST({column} AS binary) AS needle")
            .distinct()
            .selectExpr("needle", f"{_anchor_width_sql('needle')} AS width"),
            "needles",
            f"array({sizes_sql})",
        )
        self._broadcast_widths: list[int] = []
        self._shuffled_widths: list[int] = []
        for width, size in zip(ANCHOR_WIDTHS, bytes_per_width):
            if size:
                broadcast_bytes -= size
                (
                    self._broadcast_widths
                    if broadcast_bytes >= 0
                    else self._shuffled_widths
                ).append(width)

    @property
    def is_empty(self) -> bool:
        return not (self._broadcast_widths or self._shuffled_widths)

    def find_in(self, texts: DataFrame, id_column: str, text_column: str) -> DataFrame:
        """Return one (text id, needle) row for each needle that a text contains. Text ids must be unique."""
        texts = texts.selectExpr(
            f"{id_column} AS text_id", f"CAST({text_column} AS binary) AS text"
        )
        matches = []
        if self._shuffled_widths:
            matches.append(self._match_shuffled(texts, self._shuffled_widths))
        if self._broadcast_widths or not matches:
            matches.append(self._match_in_place(texts, self._broadcast_widths or [0]))
        return (
            reduce(DataFrame.unionByName, matches)
            .distinct()
            .selectExpr(
                f"text_id AS {id_column}", f"CAST(needle AS string) AS {self._column}"
            )
        )

    def _match_in_place(self, texts: DataFrame, widths: list[int]) -> DataFrame:
        needles, anchors = self._with_widths(widths)
        hits = (
            _explode_anchor_positions(texts, widths)
            .join(F.broadcast(anchors), "anchor")
            .filter("size <= room")
        )
        return _extract_substrings(hits).join(F.broadcast(needles), "needle", "semi")

    def _match_shuffled(self, texts: DataFrame, widths: list[int]) -> DataFrame:
        needles, anchors = self._with_widths(widths)
        # Drop the text before shuffling positions, or the shuffle size would be quadratic in the text length.
        positions = _screened(
            _explode_anchor_positions(texts, widths).drop("text"), anchors
        )
        # Collect the candidate lengths so that each position joins back to its text as a single row.
        sizes = anchors.groupBy("anchor").agg(F.expr("collect_list(size) AS sizes"))
        # Spark's size estimates ignore the rows added by explode. The merge hints stop it from broadcasting positions.
        hits = lookup_join(positions, sizes.hint("merge"), "anchor").filter(
            "array_min(sizes) <= room"
        )
        hits = (
            texts.hint("merge")
            .join(hits, "text_id")
            .selectExpr("*", "explode(sizes) AS size")
        )
        # Most substrings match no needle. A second Bloom filter, on the full needle hash, drops them before the shuffle.
        hash_sql = "xxhash64(needle) AS anchor"
        candidates = _screened(
            _extract_substrings(hits.filter("size <= room")).selectExpr("*", hash_sql),
            needles.selectExpr(hash_sql),
        )
        return lookup_join(candidates.drop("anchor"), needles, "needle")

    def _with_widths(self, widths: list[int]) -> tuple[DataFrame, DataFrame]:
        needles = self._needles.filter(f"width IN ({', '.join(map(str, widths))})")
        anchors = needles.selectExpr(
            "xxhash64(substring(needle, 1, width)) AS anchor", "length(needle) AS size"
        )
        return needles.select("needle"), anchors.distinct()


def prefilter_substrings(
    rows: DataFrame, needle_sql: str, texts: DataFrame, text_sql: str
) -> DataFrame:
    """Return the `rows` whose needle occurs in some text, possibly with false positives, without shuffling `rows`.

    `needle_sql` and `text_sql` are SQL expressions. Use this to prune a large table of needles before building a
    `SubstringMatcher` to search a small set of texts.
    """
    anchors = _explode_anchor_positions(
        texts.selectExpr("0 AS text_id", f"CAST({text_sql} AS binary) AS text"),
        list(ANCHOR_WIDTHS),
    )
    anchored = rows.selectExpr(
        "*", f"CAST({needle_sql} AS binary) AS needle"
    ).selectExpr(
        *rows.columns,
        f"xxhash64(substring(needle, 1, {_anchor_width_sql('needle')})) AS anchor",
    )
    return _screened(anchored, anchors).drop("anchor")


def _anchor_width_sql(needle_sql: str) -> str:
    return f"CASE {' '.join(f'WHEN length({needle_sql}) >= {width} THEN {width}' for width in reversed(ANCHOR_WIDTHS))} END"


def _explode_anchor_positions(texts: DataFrame, widths: list[int]) -> DataFrame:
    """Return every position where a needle could start. Anchors are hashed; a collision only adds a candidate."""
    return (
        texts.selectExpr(
            "*",
            "length(text) AS bytes",
            f"explode(array({', '.join(map(str, widths))})) AS width",
        )
        .filter("width <= bytes")
        .selectExpr(
            "*", "explode(sequence(1, IF(width = 0, 1, bytes - width + 1))) AS start"
        )
        .selectExpr(
            "text_id",
            "text",
            "start",
            "bytes - start + 1 AS room",
            "xxhash64(substring(text, start, width)) AS anchor",
        )
    )


def _screened(positions: DataFrame, anchors: DataFrame) -> DataFrame:
    """Drop most rows whose `anchor` is not in `anchors`, using a fixed-size Bloom filter to avoid shuffling them."""
    word_sql = f"anchor & {PREFILTER_WORDS - 1} AS word"
    bit_sql = "shiftleft(1L, int(anchor >>> 58))"
    bloom_filter = anchors.groupBy(F.expr(word_sql)).agg(
        F.expr(f"bit_or({bit_sql}) AS bits")
    )
    joined = positions.selectExpr("*", word_sql).join(F.broadcast(bloom_filter), "word")
    return joined.filter(f"bits & {bit_sql} != 0").drop("word", "bits")


def _extract_substrings(hits: DataFrame) -> DataFrame:
    return hits.selectExpr("substring(text, start, size) AS needle", "text_id")
