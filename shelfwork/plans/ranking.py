"""BM25 scoring, with block-max upper bounds that let a search skip most of an index.

Documents are partitioned into *blocks* by id. For each term and block, the index stores the competitive *impacts*
(`shapes`): the per-field term frequency and length of the documents that could score highest. A search scores the
blocks with the highest bounds first and prunes those whose bound cannot change the top-k (Ding and Suel, "Faster Top-k
Document Retrieval Using Block-Max Indexes", 2011). In the remaining blocks, non-essential terms, which cannot produce a
hit by themselves, are looked up only for documents that score high enough on the other terms (Turtle and Flood, "Query
Evaluation: Strategies and Optimizations", 1995).

Unlike scores, impacts remain valid when the index statistics change. They cover both fields at once, so the bound for
a single term is exactly the score of the block's best document. The lowest document ids of each competitive impact are
stored with it as `leaders`. A single-term query is therefore answered directly from its bounds, and postings are read
only where a block's other documents (`runners_up`) can still reach the top-k, or where a refresh has updated the term.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from functools import cache, cached_property, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shelfwork.operators.joins import fan_out_join, lookup_join

INDEXED_FIELDS = ("title", "subject")
# Standard BM25 parameters: term frequency saturation and field length normalization.
K1 = 1.2
B = 0.75
SCORE_DECIMALS = 6
# Exceeds the combined error of two roundings to SCORE_DECIMALS.
ROUNDING_MARGIN = 2 * 10**-SCORE_DECIMALS
# Exceeds the floating-point difference between a sum in Python and the same sum in Spark.
FLOAT_TOLERANCE = 1e-11
# Maximum leader ids stored per impact, enough for a top-k query of the same size.
MAX_LEADERS = 10


class FieldStatistics(NamedTuple):
    num_docs: int
    mean_length: float

    def term_score(self, df: str, tf: str, dl: str) -> str:
        """Return SQL for one term's BM25 score in this field."""
        idf = f"ln(1 + ({self.num_docs} - {df} + 0.5D) / ({df} + 0.5D))"
        return f"{idf} * {tf} / ({tf} + {K1}D * ({1 - B}D + {B}D * {dl} / {self.mean_length!r}D))"


class RankKey(NamedTuple):
    """Sort key that ranks documents by descending score, then ascending id."""

    negated_score: float
    doc_id: int


class QueryBlock(NamedTuple):
    """A block's bounds for one query. `best_place` is the best rank key that a non-leader document can reach."""

    best_place: RankKey
    number: int
    # Each term's maximum score contribution in this block.
    highest: Counter[str]
    num_postings: int


def score(fields: Mapping[str, FieldStatistics], doc_freq_sql: str = "df") -> Column:
    """Return the aggregate expression that computes a document's rounded `score` from its postings."""
    cases = " ".join(
        f"WHEN '{field}' THEN {stats.term_score(doc_freq_sql, 'tf', 'dl')}"
        for field, stats in fields.items()
    )
    return F.expr(
        f"round(sum({f'CASE field {cases} END' if cases else '0D'}), {SCORE_DECIMALS}) AS score"
    )


def compute_score_bounds(postings: DataFrame) -> DataFrame:
    """Aggregate signed postings by `term` and `block` into `first_id`, per-field `df` deltas and impacts (`shapes`).

    `leaders` holds the lowest ids for each impact, and `runners_up` the best impacts of the other documents.
    For an updated document, the input must include all new postings, even those cancelled out by the old ones.
    """

    def field_impact_exprs(field: str) -> list[str]:
        is_added = f"field = '{field}' AND sign > 0"
        return [
            f"max(IF({is_added}, {name}, 0)) AS {field}_{name}" for name in ("tf", "dl")
        ]

    impact_sql = ", ".join(
        expr for field in INDEXED_FIELDS for expr in field_impact_exprs(field)
    )
    doc_freq_deltas = (
        F.expr(f"sum(IF(field = '{field}', sign, 0)) AS {field}_df")
        for field in INDEXED_FIELDS
    )
    documents = postings.repartition("term", "block").groupBy(
        "term", "block", F.col("doc_id").alias("first_id")
    )
    documents = documents.agg(
        *doc_freq_deltas, F.expr(f"struct({impact_sql}) AS shape")
    )
    ranked_docs = documents.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY term, block, shape ORDER BY first_id) AS n",
    )
    leader_candidates = F.expr(
        f"collect_list(IF(n <= {MAX_LEADERS}, struct(shape, first_id), NULL)) AS firsts"
    )
    derived_columns = {
        "leaders": F.expr(
            "transform(shapes, best -> sort_array(filter(firsts, own -> own.shape = best).first_id))"
        ),
        "runners_up": F.expr(_pareto_frontier_sql("others")),
    }
    blocks = _aggregate_block_impacts(ranked_docs, leader_candidates).withColumn(
        "others", F.array_except("firsts.shape", "shapes")
    )
    return blocks.withColumns(derived_columns).drop("firsts", "others")


def merged_bounds(bounds: DataFrame) -> DataFrame:
    """Merge the bounds written by multiple refreshes into one row per term and block, with empty `leaders`."""
    impacts = bounds.selectExpr("*", "posexplode(shapes) AS (place, shape)")
    deduplicated_freqs = {
        f"{field}_df": F.expr(f"IF(place = 0, {field}_df, 0)")
        for field in INDEXED_FIELDS
    }
    merged = _aggregate_block_impacts(impacts.withColumns(deduplicated_freqs))
    return merged.selectExpr(
        "*", "CAST(array() AS array<array<bigint>>) AS leaders", "shapes AS runners_up"
    )


def document_frequencies(bounds: DataFrame) -> DataFrame:
    """Return the document frequency `df` for each `field` and `term`."""
    return (
        _frequency_by_field(bounds)
        .unpivot("term", list(INDEXED_FIELDS), "field", "df")
        .filter("df > 0")
    )


def bounds_by_query(
    bounds: DataFrame, query_terms: DataFrame, fields: Mapping[str, FieldStatistics]
) -> DataFrame:
    """Compute `bound` and `first_id` per query and block: a batch `QueryBounds` for (`query`, `term`) rows."""
    score_sql = " + ".join(
        stats.term_score(name, f"shape.{name}_tf", f"shape.{name}_dl")
        for name, stats in fields.items()
    )
    max_score_sql = (
        f"array_max(transform(shapes, shape -> {score_sql or '0D'})) AS highest"
    )
    term_bounds = lookup_join(bounds, _frequency_by_field(bounds), "term").selectExpr(
        "term", "block", "first_id", max_score_sql
    )
    bound = F.expr(
        f"round(sum(highest) + {FLOAT_TOLERANCE}D, {SCORE_DECIMALS}) AS bound"
    )
    return (
        fan_out_join(term_bounds, query_terms, "term")
        .groupBy("query", "block")
        .agg(bound, F.expr("min(first_id) AS first_id"))
    )


class QueryBounds:
    """Collects the stored bounds of a query's terms into `frequencies` by field and term, and `blocks`, best first.

    A single-term query may also request `leaders`: the exact rank keys of the documents in the bounds, best first.
    """

    def __init__(
        self,
        bounds: DataFrame,
        fields: Mapping[str, FieldStatistics],
        with_leaders: bool,
    ):
        self._fields, self._score_of = fields, cache(self._shape_score)
        self.frequencies: Counter[tuple[str, str]] = Counter()
        rows_by_block = defaultdict(list)
        for row in (
            bounds if with_leaders else bounds.drop("leaders", "runners_up")
        ).collect():
            rows_by_block[row.block].append(row)
            for field in fields:
                self.frequencies[field, row.term] += row[f"{field}_df"]

        # A refresh appends a row wherever it updates a term, so a block with a single row still has valid leaders.
        unchanged_blocks = {
            block_id: rows[0]
            for block_id, rows in rows_by_block.items()
            if with_leaders and len(rows) == 1
        }
        self.leaders = sorted(
            rank_key
            for row in unchanged_blocks.values()
            for rank_key in self._leaders_of(row)
        )
        self.blocks = sorted(
            self._block(
                block_id,
                rows,
                "runners_up" if block_id in unchanged_blocks else "shapes",
            )
            for block_id, rows in rows_by_block.items()
            if block_id not in unchanged_blocks or rows[0].runners_up
        )

    @cached_property
    def score(self) -> Column:
        """The `score` aggregate for this query's postings. Terms are alphanumeric, so they need no SQL escaping."""
        entries = ", ".join(
            f"'{field} {term}', {df}L" for (field, term), df in self.frequencies.items()
        )
        return score(self._fields, f"map({entries})[field || ' ' || term]")

    def _leaders_of(self, row: Row) -> list[RankKey]:
        scores = (
            round(self._score_of(row.term, impact), SCORE_DECIMALS)
            for impact in row.shapes
        )
        return [
            RankKey(-impact_score, doc_id)
            for impact_score, doc_ids in zip(scores, row.leaders)
            for doc_id in doc_ids
        ]

    def _block(self, block_id: int, rows: list[Row], impacts_column: str) -> QueryBlock:
        max_scores: Counter[str] = Counter()
        for row in rows:
            max_scores[row.term] = max(
                max_scores[row.term],
                *(self._score_of(row.term, impact) for impact in row[impacts_column]),
            )
        best_rank_key = RankKey(
            -round(max_scores.total() + FLOAT_TOLERANCE, SCORE_DECIMALS),
            min(row.first_id for row in rows),
        )
        num_postings = sum(
            abs(row[f"{field}_df"]) for row in rows for field in INDEXED_FIELDS
        )
        return QueryBlock(best_rank_key, block_id, max_scores, num_postings)

    def _shape_score(self, term: str, impact: Row) -> float:
        total = 0.0
        for field, tf, dl in zip(INDEXED_FIELDS, impact[::2], impact[1::2]):
            if tf and (df := self.frequencies[field, term]):
                num_docs, mean_length = self._fields[field]
                idf = math.log(1 + (num_docs - df + 0.5) / (df + 0.5))
                total += idf * tf / (tf + K1 * (1 - B + B * dl / mean_length))
        return total


def find_non_essential_terms(
    blocks: Iterable[QueryBlock], threshold: float
) -> Counter[str]:
    """Return the lowest-scoring terms that together stay below `threshold` in all blocks, with their maximum scores."""
    non_essential: Counter[str] = Counter()
    for term, max_score in reversed(
        reduce(or_, (block.highest for block in blocks)).most_common()
    ):
        if non_essential.total() + max_score + ROUNDING_MARGIN < threshold:
            non_essential[term] = max_score
    return non_essential


def _frequency_by_field(bounds: DataFrame) -> DataFrame:
    return bounds.groupBy("term").agg(
        *(F.expr(f"sum({field}_df) AS {field}") for field in INDEXED_FIELDS)
    )


def _aggregate_block_impacts(documents: DataFrame, *extra_aggs: Column) -> DataFrame:
    doc_freq_deltas = (
        F.expr(f"sum({field}_df) AS {field}_df") for field in INDEXED_FIELDS
    )
    base_aggs = (
        F.expr("min(first_id) AS first_id"),
        *doc_freq_deltas,
        F.expr("collect_set(shape) AS shapes"),
    )
    blocks = documents.groupBy("term", "block").agg(*base_aggs, *extra_aggs)
    return blocks.withColumn("shapes", F.expr(_pareto_frontier_sql("shapes")))


def _pareto_frontier_sql(impacts_column: str) -> str:
    """Return SQL that drops impacts dominated on both `tf` and `tf / dl`, which cannot win under any statistics."""
    dominates_sql = " AND ".join(
        f"other.{field}_tf >= own.{field}_tf"
        f" AND bigint(other.{field}_tf) * own.{field}_dl >= bigint(own.{field}_tf) * other.{field}_dl"
        for field in INDEXED_FIELDS
    )
    return f"filter({impacts_column}, own -> NOT exists({impacts_column}, other -> other != own AND {dominates_sql}))"
