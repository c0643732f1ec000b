"""Per-label frequent itemset mining over tokens, and an inverted index for itemset lookup.

FP-growth enumerates the frequent itemsets, and joins prune them level by level. They stay in DataFrames throughout.

FP-growth has no way to stop extending a given itemset, and a basket's itemset count doubles with each token, so long
baskets are excluded from its input. Their itemsets are counted during level-wise pruning instead, which stops once
extensions add no information. All counts are exact, and no basket is truncated.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.llm.strings import expand, lengths_to_offsets, portions
from shelfwork.operators.counting import union_by_name
from shelfwork.operators.joins import lookup_join
from shelfwork.sources.scratch import materialize, materialize_with_metric

# Number of postings to read from the index at a time.
POSTINGS_PER_PROBE = 1 << 20
# Sentinel items that represent the two labels in a basket. They must not collide with any token.
MARKED, UNMARKED = "+", "-"

# Distinct tokens sorted by code point.
Itemset = tuple[str, ...]
# An itemset is redundant if one of its subsets occurs under only one label, or in exactly the same baskets.
EXTENDABLE_CONDITION = "yes > 0 AND no > 0 AND yes + no < part_baskets"


class ItemsetIndex:
    """An inverted index from tokens to itemsets. A basket matches an itemset if it contains all of its tokens."""

    def __init__(self, wanted: Sequence[Itemset]):
        self._sizes = np.array([len(itemset) for itemset in wanted], np.int64)
        tokens = pa.array(
            list(chain.from_iterable(wanted)), pa.string()
        ).dictionary_encode()
        codes = tokens.indices.to_numpy()
        self._tokens = tokens.dictionary
        self._postings = expand(self._sizes)[0][np.argsort(codes)]
        # Unknown tokens map to an empty posting list at the end.
        self._offsets = lengths_to_offsets(
            np.bincount(codes, minlength=len(self._tokens) + 1)
        )

    def matches(self, baskets: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all matching (basket index, itemset index) pairs in chunks. Tokens in a basket must be distinct."""
        tokens = baskets.flatten().cast(pa.string())
        codes = (
            pc.index_in(tokens, self._tokens).fill_null(len(self._tokens)).to_numpy()
        )
        token_counts = baskets.value_lengths().fill_null(0).to_numpy()
        basket_ids = expand(token_counts)[0]
        offsets = lengths_to_offsets(token_counts)
        posting_counts = np.diff(self._offsets)[codes]
        for rows in portions(
            np.diff(lengths_to_offsets(posting_counts)[offsets]), POSTINGS_PER_PROBE
        ):
            chunk = slice(offsets[rows.start], offsets[rows.stop])
            token_indices, positions = expand(posting_counts[chunk])
            candidates = (
                basket_ids[chunk][token_indices] << 32
                | self._postings[self._offsets[codes[chunk][token_indices]] + positions]
            )
            pairs, hit_counts = np.unique(candidates, return_counts=True)
            full_matches = pairs[hit_counts == self._sizes[pairs & 0xFFFFFFFF]]
            yield full_matches >> 32, full_matches & 0xFFFFFFFF


def count_frequent_itemsets(
    baskets: DataFrame, n_baskets: int, min_count: int, basket_size: int
) -> DataFrame:
    """Count itemsets that occur in at least `min_count` baskets of a label and whose proper subsets are all extendable.

    `baskets` has `n_baskets` rows, each with distinct `tokens` and a boolean label `marked`. A basket is long if it
    has more than `basket_size` extendable tokens. Each output row has the sorted `tokens`, the marked and unmarked
    basket counts (`yes`, `no`), and each label's highest confidence among the proper subsets (`part_yes`, `part_no`).
    """
    baskets = baskets.withColumn("n", F.lit(1))
    is_frequent = f"greatest(yes, no) >= {min_count}"
    singletons = _count_support(
        baskets.withColumn("tokens", F.explode("tokens")).withColumn(
            "tokens", F.array("tokens")
        )
    )
    singletons = singletons.filter(is_frequent).selectExpr(
        "*", f"{n_baskets}L AS part_baskets", "0D AS part_yes", "0D AS part_no"
    )
    level, n_extendable = materialize_with_metric(
        singletons, "combinations", f"count_if({EXTENDABLE_CONDITION})"
    )
    if n_extendable < 2:
        return level

    # This list is bounded by the total token count divided by `min_count`, and FP-growth holds the same list anyway.
    extendable_tokens = [
        row.tokens[0] for row in level.filter(EXTENDABLE_CONDITION).collect()
    ]
    baskets = baskets.withColumn(
        "tokens",
        F.array_sort(F.filter("tokens", lambda token: token.isin(extendable_tokens))),
    )
    baskets = baskets.withColumn("is_long", F.size("tokens") > basket_size)
    n_long = baskets.filter("is_long").count()
    mined = _fp_growth(baskets.filter("NOT is_long"), n_baskets - n_long, min_count)
    occurrences = baskets.groupBy(F.expr("tokens AS rest"), "marked", "is_long").agg(
        F.sum("n").alias("n")
    )
    occurrences = _extend_itemsets(
        occurrences.selectExpr("*", "CAST(array() AS array<string>) AS tokens")
    )
    levels = [level]
    for size in count(2):
        candidates = mined.filter(F.size("tokens") == size)
        extendable = level.filter(EXTENDABLE_CONDITION)
        if n_long:
            occurrences = _extend_itemsets(
                materialize(
                    lookup_join(occurrences, extendable, "tokens", how="semi"),
                    "holders",
                )
            )
            in_long_baskets = (
                _count_support(occurrences, "bool_or(is_long) AS in_long")
                .filter("in_long")
                .drop("in_long")
            )
            candidates = (
                candidates.union(in_long_baskets)
                .groupBy("tokens")
                .agg(F.max("yes").alias("yes"), F.max("no").alias("no"))
            )
        level = _join_subsets(candidates.filter(is_frequent), extendable)
        level, n_extendable = materialize_with_metric(
            level, "combinations", f"count_if({EXTENDABLE_CONDITION})"
        )
        levels.append(level)
        if n_extendable <= size:
            return union_by_name(levels)


def _count_support(occurrences: DataFrame, *extra_aggs: str) -> DataFrame:
    aggs = ("sum(IF(marked, n, 0)) AS yes", "sum(IF(marked, 0, n)) AS no", *extra_aggs)
    return occurrences.groupBy("tokens").agg(*map(F.expr, aggs))


def _extend_itemsets(occurrences: DataFrame) -> DataFrame:
    """Generate every extension of each basket's `tokens` by one token from `rest`, preserving sort order."""
    extension_exprs = (
        "array_append(tokens, col) AS tokens",
        "slice(rest, pos + 2, size(rest)) AS rest",
    )
    return occurrences.select("*", F.posexplode("rest")).selectExpr(
        *extension_exprs, "marked", "is_long", "n"
    )


def _fp_growth(baskets: DataFrame, n_baskets: int, min_count: int) -> DataFrame:
    """Return per-label support counts for all itemsets that occur in at least `min_count` baskets of one label."""
    if n_baskets < min_count:
        return _count_support(baskets.filter("false"))
    label = F.when(F.col("marked"), MARKED).otherwise(UNMARKED)
    n_partitions = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / n_baskets, numPartitions=n_partitions
    )
    itemsets = fp_growth.fit(
        baskets.select(F.array_append("tokens", label).alias("items"))
    ).freqItemsets
    yes, no = (
        F.max(F.when(F.array_contains("items", label_item), F.col("freq")))
        for label_item in (MARKED, UNMARKED)
    )
    counts = itemsets.groupBy(
        F.array_sort(F.array_except("items", F.lit([MARKED, UNMARKED]))).alias("tokens")
    ).agg(
        F.coalesce(yes, F.max("freq") - no).alias("yes"),
        F.coalesce(no, F.max("freq") - yes).alias("no"),
    )
    return materialize(counts.filter("yes IS NOT NULL"), "itemsets")


def _join_subsets(candidates: DataFrame, extendable: DataFrame) -> DataFrame:
    """Keep the candidate k-itemsets whose (k-1)-subsets are all in `extendable`, and add aggregated subset stats."""
    extendable = extendable.selectExpr(
        "tokens AS part",
        "yes + no AS part_baskets",
        *(
            f"greatest(part_{label}, {label} / (yes + no)) AS part_{label}"
            for label in ("yes", "no")
        ),
    )
    subsets = candidates.selectExpr(
        "*", "explode(transform(tokens, token -> array_remove(tokens, token))) AS part"
    )
    subset_aggs = (
        "min(part_baskets) AS part_baskets",
        "max(part_yes) AS part_yes",
        "max(part_no) AS part_no",
    )
    joined = (
        lookup_join(subsets, extendable, "part")
        .groupBy(candidates.columns)
        .agg(F.count("*").alias("parts"), *map(F.expr, subset_aggs))
    )
    return joined.filter("parts = size(tokens)").drop("parts")
