"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All stages but the last
return only the `documents` columns, with their values unchanged. Every stage accepts empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.llm.jaccard_join import drop_near_duplicates, jaccard_join
from shelfwork.llm.language_id import identify_languages, train_language_model
from shelfwork.llm.mixing import mix_sources, repeat_rows, word_count
from shelfwork.llm.pieces import round_trip
from shelfwork.llm.quality import evaluate_quality, build_reference_table
from shelfwork.llm.queries import (
    PIECE_MODEL_FILE,
    SOURCE_WEIGHTS,
    piece_digests,
    read_table,
    tokenizer_file,
)
from shelfwork.operators.partitioning import repartition_if_small
from shelfwork.session import configure_session
from shelfwork.sources.scratch import new_scratch_path, scratch_scope

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# The score is roughly the fraction of text in the dominant language. Documents with long foreign quotes still pass.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out texts that are null, contain no letters, or are not mainly in one of the labeled languages.

    A null `lang` only excludes a document from training. If there are no labels, every text with a letter is kept.
    Long texts are scored over all their windows, duplicate rows get the same result, and ties between languages do
    not affect the score.
    """
    docs = _documents(spark, docs)
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return (
        identify_languages(docs, model)
        .filter(F.col("score") >= MIN_LANGUAGE_SCORE)
        .select(*DOCUMENT_COLUMNS)
    )


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out texts that are null, short, repetitive, or unlike prose in their language (any, if unlabeled).

    Long texts are evaluated in full, and duplicate rows get the same result. A text exactly at a threshold is kept.
    """
    docs = _documents(spark, docs)
    return (
        evaluate_quality(docs, build_reference_table(docs))
        .filter("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def keep_first_of_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest `doc_id` in each cluster of exact and near duplicates.

    Long texts are compared on all their shingles. Duplicate rows with the same id are reduced to one. Texts without
    words and rows with a null id are kept.
    """
    docs = _documents(spark, docs)
    return drop_near_duplicates(docs, jaccard_join(docs))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, emitting each zero to three times. Texts without words are dropped.

    A null source is treated like any other source. Long texts are never truncated and are sampled with the same
    probability as short ones. Duplicate rows count as separate documents, and a seeded hash of `doc_id` breaks ties.
    """
    sized_docs = _documents(spark, docs).withColumn("size", word_count("text"))
    return repeat_rows(mix_sources(sized_docs, SOURCE_WEIGHTS)).select(
        *DOCUMENT_COLUMNS
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece `ids`, with digests of the ids and the decoded text. Null texts have no ids.

    Long texts are not truncated, duplicate rows are each encoded, and ties between merges go to the leftmost.
    """
    encoded = round_trip(_documents(spark, docs), tokenizer_file(PIECE_MODEL_FILE))
    return encoded.select("doc_id", *piece_digests(), "lang", "source", "ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_prose),
    ("jaccard_join", keep_first_of_duplicates),
    ("source_mixing", mix_to_weights),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def _documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    configure_session(spark)
    return repartition_if_small(docs).select(*DOCUMENT_COLUMNS)
