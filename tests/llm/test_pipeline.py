from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.by_hand import compute_water_filling_targets, words_of
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_corpus,
    replace_random_words,
    generate_prose,
)


def run_stages(spark, docs, output_dir):
    """Run each stage with conflicting columns added to its input and return the output rows by stage name."""
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = docs.withColumns(
            {
                column: F.lit("extra")
                for column in ("score", "kept", "size", "id", "ids", "row")
            }
        )
        stage(spark, docs, output_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
        results[name] = docs.collect()
        assert (
            name == "sentencepiece"
            or tuple(docs.columns) == corpus_pipeline.DOCUMENT_COLUMNS
        )
    return results


@pytest.mark.usefixtures("losing_shuffle_output")
def test_each_stage_drops_exactly_the_expected_rows(spark, folder, processor):
    clean = [
        *generate_corpus(150),
        (150, generate_prose("ka", 30_000, seed=150), None, None, None),
        (None, generate_prose("sv", 90, seed=151), "sv", "x", 1),
    ]
    no_language = [
        (200, None, "ka", "src0", 0),
        (201, "", "ka", "src0", 0),
        (202, "12 34 " * 40, "ka", "src0", 0),
    ]
    low_quality = [
        (300, generate_prose("ka", 20, seed=300), "ka", "src0", 0),
        (301, (generate_prose("sv", 20, seed=301) + " ") * 9, "sv", "src0", 0),
        (302, generate_prose("ka", 200, seed=302).upper(), "ka", "src0", 0),
    ]
    duplicates = [
        clean[0],
        (400, *clean[1][1:]),
        (401, replace_random_words(clean[150][1], 50, seed=0), "ka", "src1", 0),
    ]
    results = run_stages(
        spark,
        spark.createDataFrame(
            clean + no_language + low_quality + duplicates, DOCUMENT_SCHEMA
        ),
        folder,
    )

    assert Counter(results["language_id"]) == Counter(clean + low_quality + duplicates)
    assert Counter(results["quality_rules"]) == Counter(clean + duplicates)
    assert Counter(results["jaccard_join"]) == Counter(clean)

    repeats = Counter(results["source_mixing"])
    source_sizes = Counter()
    sampled_sizes = Counter()
    for row in clean:
        source_sizes[row[3]] += len(words_of(row[1]))
        sampled_sizes[row[3]] += len(words_of(row[1])) * repeats[row]
    assert set(repeats) <= set(clean) and max(repeats.values()) == 3
    targets = compute_water_filling_targets(source_sizes)
    assert all(
        sampled_sizes[source] == pytest.approx(float(targets[source]), rel=0.02)
        for source in source_sizes
        if source
    )

    encoded = Counter((row.doc_id, tuple(row.ids)) for row in results["sentencepiece"])
    assert encoded == {
        (row.doc_id, tuple(processor.encode(row.text))): count
        for row, count in repeats.items()
    }


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS])
def test_input_without_valid_documents_returns_no_rows(spark, folder, texts):
    docs = spark.createDataFrame(
        [(1, text, None, None, None) for text in texts], DOCUMENT_SCHEMA
    )
    assert run_stages(spark, docs, folder)["sentencepiece"] == []


def test_end_to_end_run_produces_tokenized_mix(spark, data_root):
    rows = corpus_pipeline.run(spark, str(data_root / "sf0.001")).collect()
    repeats = Counter(row.doc_id for row in rows)
    assert (
        len(repeats) == len({row.decoded_sha256 for row in rows}) > 80
        and max(repeats.values()) <= 3
    )
    assert all(row.n_tokens == len(row.ids) >= 50 for row in rows)
