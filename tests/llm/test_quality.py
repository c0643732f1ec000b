import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwork.llm.quality import (
    jensen_shannon,
    evaluate_quality,
    collect_language_references,
    build_reference_table,
)
from tests.llm.by_hand import base_measures, compute_quality_verdict, words_of
from tests.llm.samples import LANGUAGES, generate_corpus, make_texts_df, generate_prose

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


@pytest.fixture(scope="module")
def references(clean_docs):
    return collect_language_references(clean_docs.repartition(3))


def collect_quality_results(spark, texts, references):
    return (
        evaluate_quality(make_texts_df(spark, texts), references, lang=None)
        .drop("text")
        .collect()
    )


def test_jensen_shannon_distance_matches_known_values():
    distances = jensen_shannon(
        np.array([[2, 2, 0], [0, 0, 7], [5, 0, 0]]), np.array([1, 1, 0])
    )
    assert distances == pytest.approx([0, 1, (1.5 - 0.75 * np.log2(3)) ** 0.5])


def test_base_metrics_match_naive_implementation(spark, references, odd_texts):
    repeated_ngram = [f"r{i}" for i in range(13)]
    half_repeated = " ".join(
        [*repeated_ngram, *(f"u{i}" for i in range(26)), *repeated_ngram]
    )
    texts = [
        *odd_texts,
        half_repeated,
        half_repeated.replace("u0 ", ""),
        "a b",
        "c a b",
        "c",
    ]
    rows = collect_quality_results(spark, texts, references)
    assert [tuple(row[name] for name in BASE_COLUMNS) for row in rows] == list(
        map(base_measures, texts)
    )
    assert [row.base_failed for row in rows[-5:-3]] == [False, True]
    assert not any(row.kept for row in rows if row.base_failed)
    assert rows[0].reference_lang is None and rows[0].char_distance is None


def test_reference_word_counts_cover_all_documents(references):
    for reference in references:
        texts = (
            text
            for _, text, lang, _, _ in generate_corpus(240)
            if lang == reference.lang
        )
        counts = Counter(word.strip(".,") for text in texts for word in words_of(text))
        top_words = sorted(counts.items(), key=lambda entry: (-entry[1], entry[0]))[:24]
        top_words = [
            (word, count) for word, count in top_words if count >= counts.total() / 1000
        ]
        assert list(zip(reference.words, reference.word_counts)) == top_words
        assert reference.word_counts.sum() == counts.total()


def test_count_is_exact_for_word_that_is_rare_in_most_batches(spark):
    texts = [
        "often " * count + " ".join(f"w{i}" for i in range(9000))
        for count in (40, 2, 3)
    ]
    docs = (
        make_texts_df(spark, texts)
        .repartitionByRange(3, "doc_id")
        .withColumn("lang", F.lit("x"))
    )
    [reference] = collect_language_references(docs)
    assert (reference.words, reference.word_counts.tolist()) == (
        ["often"],
        [45, 27_000],
    )


def test_unseen_prose_is_kept_and_scored_against_matching_language(spark, references):
    seeds = range(900, 920)
    cases = [
        (lang, generate_prose(lang, n_words, seed))
        for lang in LANGUAGES
        for n_words in (50, 80, 900)
        for seed in seeds
    ]
    rows = collect_quality_results(spark, [text for _, text in cases], references)
    assert [(row.reference_lang, row.kept) for row in rows] == [
        (lang, True) for lang, _ in cases
    ]


def test_low_quality_text_passing_base_rules_is_rejected_by_distance(spark, references):
    words = generate_prose("ka", 400, seed=5).split()
    rng = random.Random(0)
    low_quality = [
        " ".join(word + "###" for word in words),
        " ".join(word.upper() for word in words),
        " ".join(word for word in words if len(word) > 5),
        " ".join(str(rng.getrandbits(20)) for _ in words),
    ]
    assert [
        (row.base_failed, row.kept)
        for row in collect_quality_results(spark, low_quality, references)
    ] == [(False, False)] * 4


def test_references_are_robust_to_30_percent_noisy_documents(clean_docs):
    noisy_text = F.when(
        F.col("doc_id") % 10 < 3, F.replace("text", F.lit(" "), F.lit("$$$ "))
    ).otherwise(F.col("text"))
    docs = clean_docs.withColumn("text", noisy_text)
    assert all(
        row.kept == (row.doc_id % 10 >= 3)
        for row in evaluate_quality(docs, collect_language_references(docs)).collect()
    )


def test_language_without_reference_uses_only_character_distance(
    clean_docs, references
):
    other_references = [reference for reference in references if reference.lang != "sv"]
    swedish_docs = clean_docs.filter("lang = 'sv' AND n_chars > 900")
    for lang_col, expected_kept in (("lang", True), (None, False)):
        assert evaluate_quality(swedish_docs, other_references, lang=lang_col).select(
            "kept"
        ).distinct().collect() == [(expected_kept,)]


def test_language_without_common_words_is_kept_while_keyword_lists_are_rejected(
    spark, clean_docs
):
    keywords = " ".join(
        word for word in generate_prose("ka", 400, seed=5).split() if len(word) > 5
    )
    unique_words = " ".join(
        "".join(letters) for letters in product("kamitosu", repeat=4)
    )
    extra_docs = spark.createDataFrame(
        [(-1, keywords, "ka", "", 0), (-2, unique_words, "zz", "", 0)],
        clean_docs.schema,
    )
    result = evaluate_quality(
        extra_docs, collect_language_references(clean_docs.union(extra_docs))
    ).select("lang", "kept")
    assert result.collect() == [("ka", False), ("zz", True)]


def test_handles_null_languages_conflicting_columns_and_empty_input(
    clean_docs, no_docs
):
    docs = clean_docs.withColumns(
        {"lang": F.lit(None), "kept": F.lit("stale"), "word": F.lit(1), "n": F.lit(2)}
    )
    [reference] = collect_language_references(docs)
    assert reference.lang is None
    assert evaluate_quality(docs, [reference]).select(
        "kept", "word", "n"
    ).distinct().collect() == [(True, 1, 2)]
    assert (
        collect_language_references(no_docs)
        == collect_language_references(clean_docs.withColumn("text", F.lit(" ")))
        == []
    )
    assert evaluate_quality(no_docs, []).collect() == []
    assert evaluate_quality(clean_docs, []).select(
        "kept", "word_distance"
    ).distinct().collect() == [(True, None)]


def generate_keyword_list(lang, seed):
    """Generate a synthetic keyword list by removing short words from prose."""
    return " ".join(
        word for word in generate_prose(lang, 300, seed).split() if len(word) > 5
    )


def labelled(spark, rows):
    return spark.createDataFrame(rows, "text string, lang string, good boolean")


def test_rare_language_filtering_is_independent_of_other_languages(spark):
    rng = random.Random(0)
    # Synthetic sentences in a script that does not separate words with spaces.
    cjk_texts = [
        "\n".join(
            "".join(rng.choices("山川田中かなのはに", k=90)) + "！" for _ in range(60)
        )
        for _ in range(21)
    ]
    rare_rows = [(generate_prose("sv", 150, seed), "sv", True) for seed in range(8)] + [
        (generate_keyword_list("sv", 9), "sv", False)
    ]
    rare_rows += [(text, "ja" if i else "zh", True) for i, text in enumerate(cjk_texts)]
    majority_docs = spark.range(400).select(
        F.lit(generate_prose("ka", 5000, seed=0)), F.lit("ka"), F.lit(True)
    )
    assert (
        sum(len(words_of(text)) for text, lang, _ in rare_rows if lang == "sv")
        < 0.001 * 400 * 5000
    )
    docs = labelled(spark, rare_rows)
    full_corpus_result = evaluate_quality(
        docs, collect_language_references(docs.union(majority_docs))
    )
    assert all(row.kept == row.good for row in full_corpus_result.collect())
    assert (
        evaluate_quality(docs, build_reference_table(docs)).collect()
        == full_corpus_result.collect()
    )


def test_keyword_list_is_rejected_regardless_of_language_sample_size(spark):
    rows = [
        (generate_keyword_list("sv", 9), f"of {count}", False)
        for count in (2, 5, 8, 40)
    ]
    rows += [
        (generate_prose("sv", 150, seed), f"of {count}", True)
        for count in (1, 2, 5, 8, 40)
        for seed in range(count)
    ]
    result = evaluate_quality(
        labelled(spark, rows), build_reference_table(labelled(spark, rows))
    ).collect()
    assert all(row.kept == row.good and row.words_judged for row in result)


def test_distances_and_verdicts_match_naive_implementation(spark, references):
    words = generate_prose("sv", 300, 7).split()
    rng = random.Random(0)
    [swedish_ref] = [reference for reference in references if reference.lang == "sv"]
    # Progressively uppercase more words or drop more short words so that both distance thresholds are crossed.
    texts = [
        " ".join(word.upper() if rng.random() < step / 40 else word for word in words)
        for step in range(20)
    ]
    texts += [
        " ".join(word for word in words if len(word) > 4 or rng.random() > step / 19)
        for step in range(20)
    ]
    rows = evaluate_quality(
        labelled(spark, [(text, "sv", None) for text in texts]), references
    ).collect()
    expected = [
        compute_quality_verdict(
            text, swedish_ref.class_shares, swedish_ref.words, swedish_ref.word_counts
        )
        for text in texts
    ]
    assert [(row.char_distance, row.word_distance, row.kept) for row in rows] == list(
        map(pytest.approx, expected)
    )
    assert (
        {row.kept for row in rows[:20]}
        == {row.kept for row in rows[20:]}
        == {True, False}
    )


def test_preserves_extra_columns_and_plans_single_join(cluster_like, references):
    extra_columns = {
        name: F.lit(name)
        for name in ("_label", "_own", "_every", "_lacks_own", "json", "own", "a.b")
    }
    docs = labelled(
        cluster_like,
        [(generate_prose("ka", 90, 0), lang, True) for lang in ("ka", None, "other")],
    )
    result = evaluate_quality(docs.withColumns(extra_columns), references)
    assert all(
        row.kept and [row[name] for name in extra_columns] == list(extra_columns)
        for row in result.collect()
    )
    assert result._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1


def test_keyword_lists_without_language_label_are_rejected(spark, references):
    rows = [
        (generate_prose(lang, 200, seed), None, True)
        for lang in LANGUAGES
        for seed in range(8)
    ]
    docs = labelled(
        spark,
        rows + [(generate_keyword_list(lang, 9), None, False) for lang in LANGUAGES],
    )
    for reference_set in (references, collect_language_references(docs)):
        assert all(
            row.kept == row.good
            for row in evaluate_quality(docs, reference_set).collect()
        )


def test_uses_matching_reference_for_over_a_thousand_languages(cluster_like):
    docs = cluster_like.range(1100).select(
        F.col("id").alias("lang"),
        F.lit(generate_prose("ka", 1000, seed=0)).alias("text"),
    )
    assert (
        evaluate_quality(docs, build_reference_table(docs))
        .filter("kept AND reference_lang = string(lang)")
        .count()
        == 1100
    )
