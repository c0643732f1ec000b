import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shelfwork.llm import mixing
from shelfwork.llm.mixing import mix_sources, repeat_rows, word_count
from tests.llm.by_hand import compute_water_filling_targets, words_of
from tests.llm.samples import make_texts_df

SCHEMA = "doc_id long, source string, size long"
WEIGHTS = (5, 2, 1)


def mixed(docs, **options):
    return mix_sources(docs, WEIGHTS, **options)


@pytest.fixture(scope="module")
def rows():
    """Skewed rows with edge-case source names and sizes. Capping one small source pushes the next over its cap."""
    rng = random.Random(0)
    counts = {
        "B": 30,
        "a": 6000,
        "b": 250,
        "c": 1000,
        "z": 900,
        "é": 400,
        "😀": 5,
        "\uffff": 700,
        "": 40,
        None: 300,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    base_rows = [
        (doc_id, source, int(rng.lognormvariate(5, 1)))
        for doc_id, source in enumerate(sources)
    ]
    return [
        *base_rows,
        (-1, "empty", 0),
        (-2, "a", None),
        (None, "a", 7),
        (-3, "b", 9),
        (-3, "b", 9),
    ]


def test_word_count_splits_on_ascii_whitespace(spark, odd_texts):
    counts = make_texts_df(spark, odd_texts).select(word_count("text")).collect()
    assert counts == [(len(words_of(text)),) for text in odd_texts]


def test_mix_meets_exact_water_filling_targets(spark, rows):
    source_sizes = Counter()
    for _, source, size in rows:
        source_sizes[source] += size or 0
    result = mixed(spark.createDataFrame(rows, SCHEMA)).collect()
    assert Counter(row[:3] for row in result) == Counter(rows)
    targets = {row.source: row.target for row in result}
    assert targets == pytest.approx(
        {
            source: float(target)
            for source, target in compute_water_filling_targets(source_sizes).items()
        }
    )
    assert (
        2
        < sum(targets[source] == 3 * size for source, size in source_sizes.items())
        < len(source_sizes)
    )

    sampled_sizes = Counter()
    repeats = defaultdict(set)
    for row in result:
        assert row.source_size == source_sizes[
            row.source
        ] and row.taken == row.repeats * (row.size or 0)
        sampled_sizes[row.source] += row.taken
        repeats[row.source] |= {row.repeats} if row.size else set()
    assert all(
        abs(sampled_sizes[source] - target) <= 0.001 * target
        for source, target in targets.items()
    )
    assert all(
        max(counts) <= 3 and max(counts) - min(counts) <= 1
        for counts in repeats.values()
        if counts
    )


def test_sampling_depends_on_seed_but_not_partitioning(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    baseline = Counter(mixed(docs).collect())
    assert (
        baseline
        == Counter(mixed(docs.repartition(7)).collect())
        != Counter(mixed(docs, seed=1).collect())
    )


def test_named_weights_and_budget_exceeding_all_caps(spark):
    docs = spark.createDataFrame(
        [(1, "a", 10), (2, None, 30), (3, "unnamed", 60)], SCHEMA
    )
    for share, expected in (
        (0.2, {"a": 15, None: 5, "unnamed": 0}),
        (9, {"a": 20, None: 60, "unnamed": 0}),
    ):
        result = mix_sources(docs, {"a": 3, None: 1}, max_epochs=2, budget_share=share)
        assert {row.source: row.target for row in result.collect()} == pytest.approx(
            expected
        )
    repeated_df = repeat_rows(result).select("doc_id", "epoch")
    assert sorted(repeated_df.collect()) == [(1, 0), (1, 1), (2, 0), (2, 1)]
    with pytest.raises(ValueError, match="weight"):
        mix_sources(docs, [1, -1])


def test_handles_ties_conflicting_columns_and_empty_input(spark):
    extra_columns = {
        name: F.lit("extra")
        for name in ("row", "draw", "gap", "extra", "n_docs", "a.b", "Target", "taken")
    }
    docs = spark.createDataFrame(
        [(1, "a", 10)] * 7 + [(2, "b", 10)] * 7, SCHEMA
    ).withColumns(extra_columns)
    result = mixed(docs)
    assert sorted(
        result.groupBy("source", "row", "gap", "`a.b`").sum("taken").collect()
    ) == [
        ("a", "extra", "extra", "extra", 100),
        ("b", "extra", "extra", "extra", 40),
    ]
    assert mixed(spark.createDataFrame([], SCHEMA)).collect() == []
    assert mixed(spark.createDataFrame([(1, None, None)], SCHEMA)).collect() == [
        (1, None, None, 0, 0.0, 0, 0)
    ]


def test_skewed_source_sorts_only_boundary_rows_in_small_strata_without_python_udfs(
    cluster_like, monkeypatch
):
    boundary_dfs, original_fill = [], mixing._filled
    monkeypatch.setattr(
        mixing,
        "_filled",
        lambda df: boundary_dfs.append(original_fill(df)) or boundary_dfs[-1],
    )
    monkeypatch.setattr(mixing, "SLICES", 8)
    monkeypatch.setattr(mixing, "STRATUM_SIZE", 50)
    docs = cluster_like.range(9000).selectExpr(
        "id AS doc_id", "IF(id < 8000, 'a', 'b') AS source", "id % 50 AS size"
    )
    result = mixed(docs)
    totals = result.groupBy("source", "target").sum("taken").collect()
    assert all(
        sampled_size == pytest.approx(target, rel=0.001)
        for _, target, sampled_size in totals
    )
    stratum_sizes = [
        size
        for _, _, size in boundary_dfs[0].groupBy("source", "stratum").count().collect()
    ]
    assert max(stratum_sizes) < 150 and sum(stratum_sizes) < 1500
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "SinglePartition")
    )


@pytest.mark.parametrize(
    ("long_size", "share"), [(300_000, 0.3), (300_000, 0.8), (25_000, 0.6)]
)
def test_short_documents_fill_remaining_budget_despite_size_outlier(
    spark, long_size, share
):
    rng = random.Random(0)
    sizes = [*(rng.randint(20, 400) for _ in range(40_000)), *[long_size] * 20]
    docs = spark.createDataFrame(
        [(doc_id, f"s{doc_id % 20}", size) for doc_id, size in enumerate(sizes)], SCHEMA
    )
    totals = mix_sources(docs, [1], budget_share=share).groupBy("source", "target")
    totals = totals.agg(
        F.sum("taken"), F.expr("min(IF(repeats = 0, size, NULL))")
    ).collect()
    assert all(
        abs(sampled_size - target) <= min(min_unsampled_size / 2, 20)
        for _, target, sampled_size, min_unsampled_size in totals
    )


@pytest.mark.parametrize(("share", "seed"), [(0.1, 0), (0.6, 1)])
def test_sampling_rate_is_independent_of_document_length(spark, share, seed):
    # Each of the 25 sources has 4,000 short documents and 20 very long ones that account for a sixth of its words.
    size_expr = "IF(id < 500, 8000, 20 + pmod(xxhash64(id), 360)) AS size"
    docs = spark.range(100_500).selectExpr(
        "id AS doc_id", "string(id % 25) AS source", size_expr
    )
    rates = (
        mix_sources(docs, [1], budget_share=share, seed=seed)
        .groupBy(F.col("size") == 8000)
        .avg("repeats")
    )
    assert [rate for _, rate in rates.collect()] == pytest.approx([share] * 2, abs=0.05)


def test_final_plan_counts_words_once_and_does_not_shuffle_text(spark, folder):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "string(id % 3) AS source", "repeat('a ', id % 40) AS text"
    )
    docs.write.parquet(f"{folder}/docs")
    result = repeat_rows(
        mixed(
            spark.read.parquet(f"{folder}/docs").withColumn("size", word_count("text"))
        )
    )
    plan = (
        result.select("doc_id", "text")._jdf.queryExecution().executedPlan().toString()
    )
    assert plan.count("regexp_extract_all") == 1
    assert "Window" not in plan and "Exchange hashpartitioning" not in plan


def test_mix_is_unchanged_when_broadcast_limit_is_exceeded(spark, rows, monkeypatch):
    docs = spark.createDataFrame(rows, SCHEMA)
    broadcast_result = Counter(mixed(docs).collect())
    monkeypatch.setattr(mixing, "MAX_BROADCAST_BYTES", 0)
    assert Counter(mixed(docs).collect()) == broadcast_result


def test_ties_on_id_and_size_are_broken_independently_of_input_order(spark):
    rows = [(None, "a", 10, letter) for letter in "abcdefghij"]
    mixes = [
        mix_sources(
            spark.createDataFrame(ordered_rows, f"{SCHEMA}, text string"),
            [1],
            budget_share=0.47,
        )
        for ordered_rows in (rows, rows[::-1])
    ]
    forward, backward = (
        {row.text for row in mix.collect() if row.repeats} for mix in mixes
    )
    assert forward == backward and len(forward) == 5
