"""Assign a search subject to every stored document using naive Bayes trained on harvested records.

The model is a distributed table of term weights, so neither the vocabulary nor the subjects have to fit in memory.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.functions import text
from shelfwork.operators.counting import union_by_name
from shelfwork.operators.joins import lookup_join
from shelfwork.plans import records
from shelfwork.sources.scratch import materialize, materialize_with_metric

# Smoothing weight of a subject's own term distribution. The remainder goes to the distribution over all subjects.
OWN_SHARE = 0.3
# Weights are stored as integer multiples of this unit, so that sums do not depend on the order of addition.
WEIGHT_UNIT = 1e-6
# Limit on the measured size, in bytes, of the weights broadcast for the most frequent terms.
BROADCAST_BYTES = 16 << 20
# Bytes per row of the broadcast table, excluding the term and label.
ROW_OVERHEAD = 96
# Approximate maximum number of scores aggregated per task, with one score per (document, label) pair.
SCORES_PER_TASK = 1 << 20

_TERMS = "array_distinct({})".format(text.tokens("concat_ws(' ', title, subject)"))


def get_labelled_records(batches: DataFrame) -> DataFrame:
    """Return the archive records that have an identifier, with their batch's subject as `label`."""
    archive_records = records.scan(batches, records.ARCHIVE).filter(
        "identifier IS NOT NULL"
    )
    labelled = lookup_join(
        archive_records, batches.selectExpr("batch_id", "subject AS label"), "batch_id"
    )
    return labelled.select("identifier", "title", "subject", "label")


def term_weights(examples: DataFrame) -> DataFrame:
    """Compute a weight for each observed (`term`, `label`) pair. `of_term` is the term's document frequency.

    With Jelinek-Mercer smoothing, a term contributes equally to all labels it never occurs with, so only the
    excess over that baseline is stored for the observed labels (Zhai and Lafferty, 2001).
    """
    pairs = examples.selectExpr("label", f"explode({_TERMS}) AS term").groupBy(
        "term", "label"
    )
    pair_counts = materialize(pairs.agg(F.expr("count(*) AS of_pair")), "term-counts")
    term_counts = pair_counts.groupBy("term").agg(F.expr("sum(of_pair) AS of_term"))
    label_counts = pair_counts.groupBy("label").agg(F.expr("sum(of_pair) AS of_label"))
    # Adding 1 to the count down-weights terms seen only once or twice.
    lift_sql = "(of_pair / of_label) / ((of_term + 1) / total)"
    weight_sql = f"log1p({OWN_SHARE} / (1 - {OWN_SHARE}) * {lift_sql})"
    return (
        lookup_join(
            lookup_join(pair_counts, term_counts, "term"), label_counts, "label"
        )
        .withColumn("total", pair_counts.selectExpr("sum(of_pair)").scalar())
        .selectExpr(
            "term",
            "label",
            f"bigint({weight_sql} / {WEIGHT_UNIT}) AS weight",
            "of_term",
        )
    )


def score_labels(documents: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute a `score` for each `doc_id` and every `label` that has a weight for one of the document's terms.

    Common terms have a weight for nearly every label, so joining on them causes row fan-out. Their weights are
    broadcast and aggregated within the document's partition. All other weights go through a shuffle join.
    """
    weights, num_labels = materialize_with_metric(
        weights, "term-weights", "approx_count_distinct(label)"
    )
    tokenized, num_docs = materialize_with_metric(
        documents.selectExpr("doc_id", f"{_TERMS} AS terms"), "terms"
    )
    is_common = _common_terms_sql(weights)
    common_weights = weights.filter(is_common).selectExpr(
        "term", "label AS common_label", "weight AS common_weight"
    )

    terms = tokenized.selectExpr("doc_id", "explode(terms) AS term")
    rare_terms = terms.join(F.broadcast(common_weights.select("term")), "term", "anti")
    rare_weights = lookup_join(
        rare_terms, weights.filter(f"NOT {is_common}").hint("merge"), "term"
    )
    num_partitions = max(
        math.ceil(num_docs * num_labels / SCORES_PER_TASK),
        documents.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        union_by_name([tokenized, rare_weights.select("doc_id", "label", "weight")])
        .repartition(num_partitions, "doc_id")
        .selectExpr("doc_id", "label", "weight", "explode_outer(terms) AS term")
        .join(F.broadcast(common_weights), "term", "left")
        .groupBy("doc_id", F.coalesce("label", "common_label").alias("label"))
        .agg(F.expr("sum(coalesce(weight, common_weight)) AS score"))
        .filter("score IS NOT NULL")
    )


def _common_terms_sql(weights: DataFrame) -> str:
    """Build a predicate for the most frequent terms that fit in `BROADCAST_BYTES`. Collects one sum per log2 bucket."""
    size_bytes = F.expr(
        f"sum(octet_length(concat_ws('', term, term, label)) + {ROW_OVERHEAD})"
    )
    bucket_sizes = (
        weights.groupBy(F.expr("length(bin(of_term))")).agg(size_bytes).collect()
    )
    remaining_bytes = BROADCAST_BYTES
    for bit_length, bucket_bytes in sorted(bucket_sizes, reverse=True):
        remaining_bytes -= bucket_bytes
        if remaining_bytes < 0:
            return f"of_term >= {1 << bit_length}L"
    return "true"


def classify(labelled: DataFrame, documents: DataFrame) -> DataFrame:
    """Return each document's `predicted_subject`, training only on records that are not in `documents`.

    Documents with no known terms fall back to the most common label, or to null if there are no training examples.
    """
    examples = lookup_join(
        labelled, documents.select("identifier").distinct(), "identifier", how="anti"
    )
    scores = score_labels(documents, term_weights(examples))
    best_labels = scores.groupBy("doc_id").agg(
        F.expr("min(struct(-score, label)).label AS label")
    )
    default_label = (
        examples.groupBy("label")
        .count()
        .selectExpr("min(struct(-count, label)).label")
        .scalar()
    )
    predictions = documents.select("doc_id").join(best_labels, "doc_id", "left")
    return predictions.select(
        "doc_id", F.coalesce("label", default_label).alias("predicted_subject")
    )


def compute_accuracy(
    predictions: DataFrame, labelled: DataFrame, documents: DataFrame
) -> DataFrame:
    """Compute the fraction of harvested documents whose prediction matches the subject of any batch containing them."""
    true_labels = lookup_join(
        labelled.select("identifier", "label").distinct(), documents, "identifier"
    )
    by_document = true_labels.join(predictions, "doc_id").groupBy("doc_id")
    return by_document.agg(
        F.expr("bool_or(label <=> predicted_subject) AS is_right")
    ).selectExpr("count(*) AS num_tested", "avg(int(is_right)) AS accuracy")
