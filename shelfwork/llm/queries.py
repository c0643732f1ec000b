"""Predefined `(spark, data_dir) -> DataFrame` queries that run each operator over a full table.

`data_dir` contains `documents.parquet`, `pages.parquet`, `embeddings.parquet` and `benchmark.parquet`. Tokenizer files
are resolved against the `TOKENIZER_DIR` environment variable on the driver.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.llm.bpe_tree import encode_and_decode
from shelfwork.llm.embedding_dedup import link_embeddings
from shelfwork.llm.html_text import extract_main_text, train_content_model
from shelfwork.llm.jaccard_join import jaccard_join
from shelfwork.llm.language_id import identify_languages, train_language_model
from shelfwork.llm.lexical_search import rank_documents
from shelfwork.llm.mixing import mix_sources, word_count
from shelfwork.llm.pieces import round_trip
from shelfwork.llm.quality import evaluate_quality, build_reference_table
from shelfwork.llm.token_counts import count_tokens
from shelfwork.llm.token_files import read_token_files, write_token_files
from shelfwork.llm.url_filter import (
    ALLOW,
    BLOCK,
    ListedRule,
    filter_urls,
    match_listed_rule,
    mine_rules,
)
from shelfwork.llm.whitening import QuantizationGrid, fit_whitening, whiten
from shelfwork.operators.partitioning import repartition_if_small
from shelfwork.session import configure_session
from shelfwork.sources.scratch import materialize, new_scratch_path

BYTE_BPE_FILE = "byte_bpe_50k.json"
BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 1024
SOURCE_WEIGHTS = (5, 2, 1)
WHITENING_GRID = QuantizationGrid(scale=64, offset=1_000_000)
WHITENED_COMPONENTS = 16
URL_RULES = (
    ListedRule(ALLOW, "org", "/"),
    ListedRule(BLOCK, "example.org", "/es/"),
    ListedRule(BLOCK, "example.org", "/en/1"),
    ListedRule(ALLOW, "com", "/fr/"),
    ListedRule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return configure_session(spark).read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> Column:
    """Flag the 25% of documents held out of training to evaluate the language identification model."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, distances from the nearest language and `kept` flag."""
    docs = repartition_if_small(read_table(spark, data_dir, "documents"))
    return evaluate_quality(
        docs.select("doc_id", "text", "lang"), build_reference_table(docs)
    ).drop("text", "lang")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    docs = repartition_if_small(read_table(spark, data_dir, "documents")).select(
        "doc_id", "text"
    )
    counts = count_tokens(docs, tokenizer_file(BYTE_BPE_FILE)).drop("text")
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and read back each one's start offset, token count and token id checksum."""
    output_dir = new_scratch_path(spark, "token_files")
    write_token_files(
        repartition_if_small(read_table(spark, data_dir, "documents")),
        output_dir,
        tokenizer_file(BYTE_BPE_FILE),
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a model trained on the pages with explicit article markup."""
    pages = repartition_if_small(read_table(spark, data_dir, "pages"))
    extracted = extract_main_text(pages, train_content_model(pages))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL with `URL_RULES`, falling back to rules mined from the URLs they label."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    mined_rules = mine_rules(
        pages.withColumn("verdict", match_listed_rule(F.col("url"), URL_RULES).verdict)
    )
    return filter_urls(pages, URL_RULES, mined_rules).select(
        "page_id", "host", "path", "rule", "verdict", "mined_rule"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, its probability and whether it was held out of training."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        repartition_if_small(docs), train_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its token ids and decoded text."""
    docs = repartition_if_small(read_table(spark, data_dir, "documents"))
    return round_trip(docs, tokenizer_file(PIECE_MODEL_FILE)).select(
        "doc_id", *piece_digests()
    )


def piece_digests() -> list[Column]:
    return [
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links (same label, cosine similarity >= 0.93) and connected component."""
    return link_embeddings(read_table(spark, data_dir, "embeddings"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate links (Jaccard similarity >= 0.8 on five-word shingles) and class."""
    return jaccard_join(
        repartition_if_small(read_table(spark, data_dir, "documents"))
    ).drop("n_rows")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words taken from each document for a corpus-sized mixture, capped at three epochs."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size")), "sizes"
    )
    mixture = mix_sources(doc_sizes, SOURCE_WEIGHTS)
    return mixture.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "repeats"
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per valid vector and leading component, with the whitened value and fit diagnostics."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    fit = fit_whitening(vectors, WHITENED_COMPONENTS, WHITENING_GRID)
    # Use posexplode_outer so Spark does not infer a filter that would whiten every vector a second time.
    exploded = whiten(vectors, fit.model).select(
        "vec_id", "deviation", F.posexplode_outer("whitened")
    )
    return exploded.filter("pos IS NOT NULL").select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(fit.model.n).cast("long").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.lit(fit.model.explained.tolist())
        .cast("array<double>")[F.col("pos")]
        .alias("explained"),
        F.lit(fit.identity_error).alias("identity_error"),
    )


def byte_bpe_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its token ids and decoded bytes."""
    encoded = encode_and_decode(
        repartition_if_small(read_table(spark, data_dir, "documents")),
        tokenizer_file(BYTE_RANKS_FILE),
    )
    digests = (F.sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded"))
    return encoded.select("doc_id", "n_tokens", *digests)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents for each benchmark item as candidates for benchmark contamination."""
    return rank_documents(
        repartition_if_small(read_table(spark, data_dir, "documents")),
        read_table(spark, data_dir, "benchmark"),
    )
