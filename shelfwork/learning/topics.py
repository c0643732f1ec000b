"""Cluster documents into topics with a mixture of multinomials, fitted by expectation-maximization.

For texts this short, one topic per document works better than a mixed-membership model (Nigam et al., "Text
Classification from Labeled and Unlabeled Documents using EM", 2000). The model covers all title and subject terms.

Documents are partitioned into blocks once, and each block stores the parameters for its own terms only, so the
vocabulary does not have to fit on one machine. An iteration shuffles only the counts of terms shared between blocks,
once per block that contains them. Only per-topic aggregates are collected to the driver.
"""

from __future__ import annotations

import math
import pickle
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.functions import text
from shelfwork.learning import topic_blocks
from shelfwork.operators.joins import lookup_join
from shelfwork.operators.ordering import top_per_group
from shelfwork.operators.partitioning import repartition_if_small
from shelfwork.sources.scratch import materialize, materialize_with_metric

# Weight of terms that appear only in titles. Subjects describe the content, while titles add boilerplate phrases.
TITLE_ONLY_WEIGHT = 0.03
# Document frequency at which a term gets half its full weight. Rarer terms would mostly overfit to their own document.
HALF_WEIGHT_DOCUMENTS = 10
DESCRIBING_TERMS = 8
# Minimum and target (document, term) pairs per block. Blocks are made smaller only to give every core one.
MIN_BLOCK_POSTINGS = 1 << 17
BLOCK_POSTINGS = 1 << 20
# Maximum document frequency for a term to co-locate its documents in one block, which avoids shuffling its counts.
RARE_DOCUMENTS = 256


@dataclass(frozen=True)
class TopicModel:
    # Blocks keyed by block id. Each block's `counts` holds the expected weight of its terms in each topic.
    blocks: RDD
    # Per-topic sums of those weights over all terms.
    totals: np.ndarray
    # The RDD that `blocks` is computed from, tracked so that it can be unpersisted.
    kept: RDD

    def improved(self) -> TopicModel:
        """Run one EM iteration and return the updated model. Unpersists this model's RDD."""
        local_blocks = self.blocks.mapValues(
            partial(topic_blocks.recounted, totals=self.totals)
        )
        local_blocks, num_partitions = (
            local_blocks.persist(StorageLevel.MEMORY_AND_DISK),
            local_blocks.getNumPartitions(),
        )
        totals = (
            local_blocks.values()
            .map(lambda block: block.counts.sum(axis=1))
            .fold(0 * self.totals, np.add)
        )
        self.kept.unpersist()
        shared = local_blocks.values().flatMap(
            partial(topic_blocks.shared_counts, owners=num_partitions)
        )
        sums = (
            shared.groupByKey(num_partitions)
            .values()
            .flatMap(topic_blocks.summed_counts)
            .partitionBy(num_partitions)
        )
        # Both RDDs are co-partitioned, so the cogroup does not shuffle the blocks.
        blocks = local_blocks.cogroup(sums, num_partitions).mapValues(
            lambda groups: topic_blocks.apply_summed_counts(*groups)
        )
        return TopicModel(blocks, _replace_zeros(totals), local_blocks)

    def merged(self, topics: int) -> TopicModel:
        """Return the model after merging the two closest topics, by Ward's criterion, until `topics` remain."""
        members = np.diag(self.totals)
        partial_products = self.blocks.values().map(
            partial(topic_blocks.lift_products, totals=self.totals)
        )
        products = partial_products.fold(0 * members, np.add)
        while len(members) > topics:
            sizes = members.sum(axis=1, keepdims=True)
            gram = (members / sizes) @ products @ (members / sizes).T
            merge_costs = (gram.diagonal() + gram.diagonal()[:, None] - 2 * gram) / (
                1 / sizes + 1 / sizes.T
            )
            np.fill_diagonal(merge_costs, np.inf)
            # Costs are symmetric up to rounding error. Sort the pair so that rounding cannot affect topic ids.
            target, source = sorted(
                np.unravel_index(merge_costs.argmin(), merge_costs.shape)
            )
            members[target] += members[source]
            members = np.delete(members, source, axis=0)
        blocks = self.blocks.mapValues(
            lambda block: topic_blocks.with_counts(block, (members > 0) @ block.counts)
        )
        return TopicModel(blocks, members.sum(axis=1), self.kept)

    def assignments(self, spark: SparkSession) -> DataFrame:
        """Return the most likely `topic_id` and its `probability` for each `doc_id`."""
        block_assignments = self.blocks.values().map(
            partial(topic_blocks.assignments, totals=self.totals)
        )
        block_assignments = spark.createDataFrame(
            block_assignments,
            "doc_id array<bigint>, topic_id array<int>, share array<double>",
            verifySchema=False,
        )
        exploded = block_assignments.select(
            F.inline(F.arrays_zip(*block_assignments.columns))
        )
        return exploded.selectExpr(
            "doc_id", "topic_id", "round(share, 6) AS probability"
        )

    def descriptions(self, spark: SparkSession) -> DataFrame:
        """Return the `topic_terms` for each `topic_id`: terms that are frequent in the topic and rare in others."""
        block_top_terms = self.blocks.values().flatMap(
            partial(
                topic_blocks.telling_terms, totals=self.totals, limit=DESCRIBING_TERMS
            )
        )
        candidates = spark.createDataFrame(
            block_top_terms, "topic_id int, term string, score double"
        ).distinct()
        order = [F.desc("score"), "term"]
        terms_sql = "array_join(sort_array(collect_list(struct(rank, term))).term, ', ') AS topic_terms"
        return (
            top_per_group(candidates, "topic_id", order, DESCRIBING_TERMS)
            .groupBy("topic_id")
            .agg(F.expr(terms_sql))
        )


def discover_topics(
    documents: DataFrame, topics: int = 16, iterations: int = 12, seed: int = 0
) -> DataFrame:
    """Fit a topic model and return each document's `topic_id`, `probability` and descriptive `topic_terms`.

    All three are null only for documents with no tokens in either the title or the subject.
    """
    spark = documents.sparkSession
    # With random initialization, one topic often gets stuck covering two themes. Starting with extra topics avoids that.
    model = _init_random_model(documents, 2 * topics, seed)
    for iteration in range(iterations):
        if iteration == iterations * 2 // 3:
            model = model.merged(topics)
        model = model.improved()

    # Small enough to broadcast: one row per topic.
    descriptions = F.broadcast(materialize(model.descriptions(spark), "topic-terms"))
    doc_topics = materialize(model.assignments(spark), "topics").join(
        descriptions, "topic_id"
    )
    model.kept.unpersist()
    return documents.select("doc_id").join(doc_topics, "doc_id", "left")


def _init_random_model(documents: DataFrame, topics: int, seed: int) -> TopicModel:
    tokens_sql = text.tokens("concat_ws(' ', title, subject)")
    columns = (
        "doc_id",
        f"array_distinct({tokens_sql}) AS terms",
        f"{text.tokens('subject')} AS tags",
    )
    tokenized = materialize(
        repartition_if_small(documents, "doc_id").selectExpr(*columns), "terms"
    )
    vocabulary, num_postings = materialize_with_metric(
        _build_vocabulary(tokenized), "vocabulary", "coalesce(sum(holders), 0)"
    )
    totals = (
        vocabulary.select(_random_counts(topics, seed))
        .selectExpr(_elementwise_sum_sql("counts", topics))
        .first()[0]
    )

    num_cores = documents.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        math.ceil(num_postings / BLOCK_POSTINGS),
        min(num_cores, num_postings // MIN_BLOCK_POSTINGS),
        1,
    )
    partitioned = _assign_blocks(tokenized, vocabulary, num_blocks).repartition(
        num_blocks, "block"
    )
    terms = lookup_join(
        partitioned.selectExpr("block AS number", "explode(terms) AS term").distinct(),
        vocabulary,
        "term",
    )
    terms = terms.repartition(num_blocks, "number").select(
        "*", _random_counts(topics, seed)
    )

    def serialize_block(block_documents, block_terms):
        block_id = block_terms["number"][0].as_py()
        block = topic_blocks.build_block(block_id, block_documents, block_terms)
        return pa.table({"number": [block_id], "block": [pickle.dumps(block)]})

    serialized = (
        partitioned.groupBy("block")
        .cogroup(terms.groupBy("number"))
        .applyInArrow(serialize_block, "number bigint, block binary")
    )
    blocks = serialized.rdd.map(tuple).partitionBy(num_blocks).mapValues(pickle.loads)
    return TopicModel(blocks, _replace_zeros(totals), blocks)


def _build_vocabulary(tokenized: DataFrame) -> DataFrame:
    """Return each term's `term_id`, `weight` (at most 1) and document counts: `uses` (all), `holders` (non-null id)."""
    terms = tokenized.selectExpr("doc_id", "tags", "explode(terms) AS term")
    relevance_sql = f"least({TITLE_ONLY_WEIGHT}D + 2 * count_if(array_contains(tags, term)) / count(*), 1D)"
    weight = F.expr(
        f"{relevance_sql} * count(*) / (count(*) + {HALF_WEIGHT_DOCUMENTS}) AS weight"
    )
    vocabulary = terms.groupBy("term").agg(
        weight, F.expr("count(*) AS uses"), F.expr("count(doc_id) AS holders")
    )
    return vocabulary.withColumn("term_id", F.monotonically_increasing_id())


def _assign_blocks(
    tokenized: DataFrame, vocabulary: DataFrame, num_blocks: int
) -> DataFrame:
    """Assign each non-empty document a `block` by hashing its rarest shared term, or its id if none is rare enough."""
    documents = tokenized.filter("doc_id IS NOT NULL AND size(terms) > 0")
    rare_terms = vocabulary.filter(f"holders BETWEEN 2 AND {RARE_DOCUMENTS}")
    postings = lookup_join(
        documents.selectExpr("doc_id", "explode(terms) AS term"),
        rare_terms.hint("merge"),
        "term",
    )
    partition_keys = postings.groupBy("doc_id").agg(
        F.expr("xxhash64(min(struct(holders, term)).term) AS home")
    )
    block_sql = f"pmod(coalesce(home, xxhash64(doc_id)), {num_blocks:d}) AS block"
    return materialize(
        documents.join(partition_keys, "doc_id", "left").selectExpr(
            block_sql, "doc_id", "terms"
        ),
        "blocks",
    )


def _replace_zeros(totals: np.ndarray | list[float | None]) -> np.ndarray:
    return np.array([total or 1e-300 for total in totals])


def _random_counts(topics: int, seed: int) -> Column:
    """Scale a term's total weight by an exponential sample per topic. Deterministic for a given seed and term."""
    uniform_sql = (
        f"((xxhash64({seed:d}, term, topic) >>> 11) + 1) / {float(1 << 53)!r}D"
    )
    return F.expr(
        f"transform(sequence(1, {topics:d}), topic -> -uses * weight * ln({uniform_sql})) AS counts"
    )


def _elementwise_sum_sql(array_col: str, length: int) -> str:
    """Build a SQL aggregate that sums arrays element-wise."""
    return f"array({', '.join(f'sum({array_col}[{i}])' for i in range(length))})"
