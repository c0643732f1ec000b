"""Search over document titles and subjects: substring matching, tag facets and indexed relevance ranking."""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.functions import text
from shelfwork.operators.joins import fan_out_join, lookup_join
from shelfwork.operators.keys import MAX_LISTED_KEYS, KeySet, build_in_predicate
from shelfwork.operators.ordering import first_per_key, top_per_group, top_rows
from shelfwork.plans import ranking
from shelfwork.plans.ranking import (
    INDEXED_FIELDS,
    QueryBlock,
    FieldStatistics,
    RankKey,
    QueryBounds,
)
from shelfwork.schema import Tables
from shelfwork.sources.scratch import materialize

# Maximum number of search terms or hits to collect and push down as a scan filter.
MAX_PUSHED_VALUES = 1_000
# Maximum number of blocks per index, which also caps a term's score bounds in each stored part.
MAX_BLOCKS = 4_096
# Maximum number of terms to collect bounds for. With more, the summed bounds would exceed any score and prune nothing.
MAX_BOUNDED_TERMS = 16
# Candidate selection reads some postings twice, so it only runs if it can skip at least this fraction of them.
MIN_SPARED_SHARE = 0.9
POSTINGS_PER_TASK = 1_000_000


def search_substring(
    documents: DataFrame,
    title_phrase: str = "history of ancient civilizations",
    subject_term: str = "history",
    limit: int = 10,
) -> DataFrame:
    """Return the first documents by title that contain the phrase or the term as a case-sensitive substring."""
    matches = F.col("title").contains(title_phrase) | F.col("subject").contains(
        subject_term
    )
    return top_rows(
        documents.filter(matches).selectExpr("doc_id", *INDEXED_FIELDS),
        ["title", "doc_id"],
        limit,
    )


def subject_facets(documents: DataFrame) -> DataFrame:
    """Return the document count and total downloads for each tag in the comma-separated subjects."""
    return (
        documents.selectExpr(f"explode({text.tags('subject')}) AS tag", "downloads")
        .groupBy("tag")
        .agg(
            F.expr("count(*) AS num_docs"),
            F.expr("coalesce(sum(downloads), 0) AS total_downloads"),
        )
    )


def term_frequencies(documents: DataFrame) -> DataFrame:
    """Return the term frequency `tf` and field length in tokens `dl` for each `field`, `term` and `doc_id`."""
    fields = ", ".join(f"'{field}', {field}" for field in INDEXED_FIELDS)
    return (
        documents.selectExpr(
            "doc_id", f"stack({len(INDEXED_FIELDS)}, {fields}) AS (field, text)"
        )
        .selectExpr("field", "doc_id", f"sort_array({text.tokens('text')}) AS tokens")
        .selectExpr(
            "field",
            "doc_id",
            "size(tokens) AS dl",
            f"{text.term_counts('tokens')} AS counts",
        )
        # inline_outer prevents Spark from inferring a filter that would tokenize every text a second time.
        .selectExpr("field", "doc_id", "dl", "inline_outer(counts)")
        .filter("term IS NOT NULL")
        .selectExpr("field", "term", "doc_id", "tf", "dl")
    )


@dataclass(frozen=True)
class TextIndexLayout:
    """Index storage layout: terms and documents are hashed into `buckets` directories and sorted within each.

    Each block covers `block_width` consecutive ids. Block numbers wrap around, so every id maps to a block.
    """

    buckets: int
    block_width: int

    def with_block(self, postings: DataFrame) -> DataFrame:
        return postings.withColumn(
            "block", F.expr(f"pmod(doc_id div {self.block_width:d}L, {MAX_BLOCKS})")
        )

    def arranged(self, rows: DataFrame, key: str, *sort_columns: str) -> DataFrame:
        """Bucket and sort rows by `key`. Unlike repartitioning, rebalancing splits skewed buckets across tasks."""
        bucketed = rows.withColumn("bucket", F.expr(self._bucket(key)))
        return bucketed.hint("rebalance", "bucket").sortWithinPartitions(
            "bucket", key, *sort_columns
        )

    def has_term(self, terms: Collection[str]) -> str:
        """Build a SQL predicate matching `terms`. Terms are alphanumeric, so they need no escaping."""
        quoted = [f"'{term}'" for term in sorted(terms)]
        return (
            f"{self._in_buckets(quoted)} AND term IN ({', '.join(quoted)})"
            if terms
            else "false"
        )

    def has_id(self, ids: Collection[int]) -> str:
        return (
            f"{self._in_buckets([f'{doc_id:d}L' for doc_id in ids])} AND {build_in_predicate('doc_id', ids)}"
            if ids
            else "false"
        )

    def _in_buckets(self, values: Sequence[str]) -> str:
        return f"bucket IN ({', '.join(map(self._bucket, values)) if self.buckets > 1 else 0})"

    def _bucket(self, value: str) -> str:
        return f"int(pmod(xxhash64({value}), {self.buckets:d}))"


def net_postings(postings: DataFrame) -> DataFrame:
    """Sum the signs of each posting and drop those whose additions and retractions cancel out."""
    totals = postings.groupBy("field", "term", "doc_id", "tf", "dl", "block").agg(
        F.expr("int(sum(sign)) AS sign")
    )
    return totals.filter("sign != 0")


def latest_texts(documents: DataFrame) -> DataFrame:
    """Return the latest `revision` of each document."""
    return first_per_key(
        documents.selectExpr("*", "-revision AS age"), ["doc_id"], ["age"]
    ).drop("age")


def field_statistics(
    postings: DataFrame, previous_stats: DataFrame | None = None
) -> DataFrame:
    """Compute each field's non-empty document count, token count and mean length, merging in any `previous_stats`."""
    lengths = postings.select("field", "doc_id", "dl", "sign").distinct()
    deltas = lengths.selectExpr("field", "sign AS num_docs", "sign * dl AS num_tokens")
    if previous_stats is not None:
        deltas = deltas.union(previous_stats.select(deltas.columns))
    totals = deltas.groupBy("field").agg(
        F.sum("num_docs").alias("num_docs"), F.sum("num_tokens").alias("num_tokens")
    )
    return totals.filter("num_docs > 0").selectExpr(
        "*", "num_tokens / num_docs AS mean_length"
    )


def frequency_changes(postings: DataFrame) -> DataFrame:
    """Return term frequencies that differ between retracted and added postings, using 0 for an absent term."""
    counts = (
        F.expr("max(IF(sign < 0, tf, 0)) AS old_tf"),
        F.expr("max(IF(sign > 0, tf, 0)) AS new_tf"),
    )
    return (
        postings.groupBy("field", "term", "doc_id")
        .agg(*counts)
        .filter("old_tf != new_tf")
    )


class TextIndex:
    """BM25 search over stored `postings`, `bounds`, `field_statistics` and `documents`.

    A document matches if either field contains any query term. Its score is summed over terms and
    fields and rounded to six decimals. Ties are broken by ascending `doc_id`.

    Refreshes are append-only: a changed document adds retractions of its old postings (`sign` -1), its new postings,
    their bounds, and its text as a later `revision`. When `is_refreshed` is set, these are merged on read.
    """

    def __init__(self, tables: Tables, layout: TextIndexLayout, is_refreshed: bool):
        self.tables = tables
        self.layout = layout
        self._is_refreshed = is_refreshed

    def postings(self, terms: Collection[str] | None = None) -> DataFrame:
        """Return the current postings with their document frequency `df`, reading only `terms` if given."""
        doc_freqs = ranking.document_frequencies(self._of_terms("bounds", terms))
        # With explicit terms there is only one row per term and field, which is small enough to broadcast.
        doc_freqs = doc_freqs if terms is None else F.broadcast(doc_freqs)
        joined = lookup_join(
            self._current(self._of_terms("postings", terms)), doc_freqs, "field", "term"
        )
        return joined.select("field", "term", "doc_id", "tf", "dl", "df")

    def texts(self, documents: DataFrame) -> DataFrame:
        """Return the indexed title and subject of each of the `documents` present in the index."""
        stored = KeySet.of(documents, "doc_id").found_in(self.tables["documents"])
        return self._latest(stored).select("doc_id", *INDEXED_FIELDS)

    def search(self, query: str, limit: int = 10) -> DataFrame:
        """Return the top matches with their texts, reading only the pages of candidate blocks and of the hits.

        With more than `MAX_BOUNDED_TERMS` terms or `MAX_PUSHED_VALUES` hits, all postings of the terms are scored.
        """
        terms = set(text.tokenize(query))
        if len(terms) > MAX_BOUNDED_TERMS or limit > MAX_PUSHED_VALUES:
            scores = (
                self.postings(terms).groupBy("doc_id").agg(ranking.score(self._fields))
            )
            hits = materialize(
                top_rows(scores, [F.desc("score"), "doc_id"], limit), "hits"
            )
            results = hits.join(self.texts(hits), "doc_id").selectExpr(
                "rank", "doc_id", *INDEXED_FIELDS, "score"
            )
        else:
            results = self._with_texts(self._best_places(terms, limit))
        return results.orderBy("rank").limit(limit)

    def search_many(self, queries: DataFrame, limit: int = 10) -> DataFrame:
        """Return the top matches for each distinct value of the `query` column, for any number of queries.

        Each query's top blocks set a score threshold. Only blocks that can beat that threshold are then scored.
        """
        terms = queries.select("query").distinct()
        terms = materialize(
            terms.selectExpr(
                "*", f"explode(array_distinct({text.tokens('query')})) AS term"
            ),
            "terms",
        )
        pushed_terms = [
            row.term
            for row in terms.select("term").distinct().take(MAX_PUSHED_VALUES + 1)
        ]
        pushed_terms = pushed_terms if len(pushed_terms) <= MAX_PUSHED_VALUES else None
        postings = self.layout.with_block(self.postings(pushed_terms))
        blocks = materialize(
            ranking.bounds_by_query(
                self._of_terms("bounds", pushed_terms), terms, self._fields
            ),
            "blocks",
        )

        def search_blocks(selected_blocks: DataFrame) -> DataFrame:
            block_terms = materialize(
                lookup_join(selected_blocks.select("query", "block"), terms, "query"),
                "asked",
            )
            scores = fan_out_join(postings, block_terms, "term", "block").groupBy(
                "query", "doc_id"
            )
            return top_per_group(
                scores.agg(ranking.score(self._fields)),
                "query",
                [F.desc("score"), "doc_id"],
                limit,
            )

        thresholds = search_blocks(
            top_per_group(blocks, "query", [F.desc("bound"), "first_id"], limit)
        ).filter(f"rank = {limit:d}")
        is_competitive = (
            "score IS NULL OR bound > score OR bound = score AND first_id <= doc_id"
        )
        ranked = search_blocks(
            lookup_join(blocks, thresholds, "query", how="left").filter(is_competitive)
        )
        return ranked.select("query", "rank", "doc_id", "score")

    def _of_terms(self, table: str, terms: Collection[str] | None) -> DataFrame:
        return (
            self.tables[table]
            if terms is None
            else self.tables[table].filter(self.layout.has_term(terms))
        )

    def _best_places(self, terms: set[str], limit: int) -> list[RankKey]:
        """Seed the top-k hits from `bounds.leaders` and the top blocks, then score all blocks that may improve them."""
        with_leaders = len(terms) == 1 and limit <= ranking.MAX_LEADERS
        bounds = QueryBounds(
            self._of_terms("bounds", terms), self._fields, with_leaders
        )
        top_k, batch_size = bounds.leaders[:limit], limit

        def prune_blocks(blocks: Sequence[QueryBlock]) -> list[QueryBlock]:
            return [
                block
                for block in blocks
                if len(top_k) < limit or top_k and block.best_place < top_k[-1]
            ]

        def merge_top_k(
            blocks: Sequence[QueryBlock], documents: str = "true"
        ) -> list[RankKey]:
            scores = self._scores(terms, blocks, bounds, documents).orderBy(
                F.desc("score"), "doc_id"
            )
            new_hits = {
                doc_id: RankKey(-score, doc_id) for doc_id, score in scores.take(limit)
            }
            return sorted(
                [
                    *new_hits.values(),
                    *(hit for hit in top_k if hit.doc_id not in new_hits),
                ]
            )[:limit]

        # Every block contains a match unless a refresh has retracted it, so one batch is usually enough.
        pending = prune_blocks(bounds.blocks)
        while pending and (batch_size == limit or len(top_k) < limit):
            top_k = merge_top_k(pending[:batch_size])
            pending = prune_blocks(pending[batch_size:])
            batch_size = 8 * batch_size
        return (
            merge_top_k(
                pending,
                self._candidates(terms, pending, bounds, -top_k[-1].negated_score),
            )
            if pending
            else top_k
        )

    def _candidates(
        self,
        terms: set[str],
        blocks: Sequence[QueryBlock],
        bounds: QueryBounds,
        threshold: float,
    ) -> str:
        """Build a SQL predicate for documents that can reach `threshold`, scoring only the essential terms."""
        non_essential = ranking.find_non_essential_terms(blocks, threshold)
        num_skipped = sum(
            doc_freq
            for (_, term), doc_freq in bounds.frequencies.items()
            if term in non_essential
        )
        if num_skipped < MIN_SPARED_SHARE * bounds.frequencies.total():
            return "true"
        scores = self._scores(terms - non_essential.keys(), blocks, bounds)
        candidates = scores.filter(
            F.col("score")
            >= threshold - non_essential.total() - ranking.ROUNDING_MARGIN
        ).take(MAX_LISTED_KEYS + 1)
        return (
            build_in_predicate("doc_id", [row.doc_id for row in candidates])
            if len(candidates) <= MAX_LISTED_KEYS
            else "true"
        )

    def _scores(
        self,
        terms: set[str],
        blocks: Sequence[QueryBlock],
        bounds: QueryBounds,
        doc_filter: str = "true",
    ) -> DataFrame:
        predicate = f"{self.layout.has_term(terms)} AND {build_in_predicate('block', [block.number for block in blocks])} AND {doc_filter}"
        num_tasks = math.ceil(
            sum(block.num_postings + 1 for block in blocks) / POSTINGS_PER_TASK
        )
        return (
            self._current(self.tables["postings"].filter(predicate).coalesce(num_tasks))
            .groupBy("doc_id")
            .agg(bounds.score)
        )

    def _with_texts(self, hits: Sequence[RankKey]) -> DataFrame:
        documents = self._latest(
            self.tables["documents"].filter(
                self.layout.has_id([hit.doc_id for hit in hits])
            )
        )
        rank = f"int(array_position(array({', '.join(f'{hit.doc_id:d}L' for hit in hits)}), doc_id))"
        score = f"double(get(array({', '.join(f'{-hit.negated_score!r}D' for hit in hits)}), {rank} - 1))"
        return documents.selectExpr(
            f"{rank} AS rank", "doc_id", *INDEXED_FIELDS, f"{score} AS score"
        )

    def _current(self, postings: DataFrame) -> DataFrame:
        return net_postings(postings) if self._is_refreshed else postings

    def _latest(self, documents: DataFrame) -> DataFrame:
        return latest_texts(documents) if self._is_refreshed else documents

    @cached_property
    def _fields(self) -> dict[str, FieldStatistics]:
        rows = self.tables["field_statistics"].collect()
        return {
            row.field: FieldStatistics(row.num_docs, row.mean_length) for row in rows
        }
