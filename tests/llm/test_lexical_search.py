import numpy as np
import pytest
from hypothesis import given, strategies
from pyspark.sql import functions as F

from shelfwork.llm.lexical_search import (
    IMPACT_SCALE,
    TopKDocuments,
    Bm25,
    ItemTile,
    TilingConfig,
    rank_documents,
)
from tests.llm.by_hand import ranking
from tests.llm.samples import generate_corpus, make_texts_df, generate_prose


def make_items_df(spark, rows, id_type="long"):
    return spark.createDataFrame(rows, f"item_id {id_type}, text string")


@pytest.mark.parametrize(
    "tiling",
    [TilingConfig(), TilingConfig(items=3, terms=7, documents=16, block_bytes=4000)],
)
def test_ranking_matches_brute_force_regardless_of_tiling(spark, tiling):
    texts = [row[1] for row in generate_corpus(200)]
    # A third of the documents are duplicates, so their scores tie.
    texts += [texts[5]] * 100
    items = [
        (item_id, " ".join(texts[item_id].upper().split()[10:40]))
        for item_id in range(20)
    ]
    ranked_df = rank_documents(
        make_texts_df(spark, texts).repartition(5),
        make_items_df(spark, items),
        tiling=tiling,
    )
    assert sorted(ranked_df.collect()) == ranking(enumerate(texts), items)


def test_handles_edge_case_and_long_texts_as_documents_and_items(spark, odd_texts):
    docs_df = make_texts_df(spark, odd_texts, first_id=-3).withColumns(
        {"score": F.lit("x"), "item_id": F.lit(1)}
    )
    items = [*enumerate(odd_texts), (99, "snake_case, ONE İstanbul [absent]")]
    items_df = make_items_df(spark, items).withColumns(
        {"rank": F.lit(0), "doc_id": F.lit(1), "item": F.lit(2)}
    )
    assert sorted(rank_documents(docs_df, items_df, limit=3).collect()) == ranking(
        enumerate(odd_texts, -3), items, 3
    )


def test_handles_duplicate_and_null_ids(spark):
    docs = [
        (1, "red fox"),
        (1, "red fox"),
        (None, "red"),
        (2, "blue fox"),
        (3, "green"),
    ]
    items = [("a", "red"), ("a", "red"), ("a", "green"), (None, "blue")]
    ranked_df = rank_documents(
        spark.createDataFrame(docs, "doc_id long, text string"),
        make_items_df(spark, items, "string"),
    )
    expected = ranking(
        [doc for doc in docs if doc[0]], [("a", "red green"), (None, "blue")]
    )
    assert (
        len(expected) == 4
        and sorted(ranked_df.collect(), key=lambda row: (row.item_id or "b", row.rank))
        == expected
    )


def test_empty_inputs_return_no_rows(spark, no_docs, clean_docs):
    single_item = [(1, generate_prose("ka", 20, 0))]
    for docs_df, items in (
        (no_docs, single_item),
        (clean_docs, []),
        (clean_docs, [(1, None)]),
        (make_texts_df(spark, ["?"]), single_item),
    ):
        ranked_df = rank_documents(docs_df, make_items_df(spark, items))
        assert (ranked_df.columns, ranked_df.collect()) == (
            ["item_id", "rank", "doc_id", "score"],
            [],
        )


def test_scores_are_exact_beyond_double_precision():
    terms = np.arange(400_001)
    tile = ItemTile(
        range(1), terms, np.full(len(terms), 29_999), np.zeros_like(terms), terms
    )
    impacts = np.full(len(terms), IMPACT_SCALE - 1)
    expected = len(terms) * 29_999 * (IMPACT_SCALE - 1)
    assert int(float(expected)) != expected
    assert tile.scores(
        terms, np.zeros_like(terms), impacts, TilingConfig(terms=10**6)
    ).tolist() == [[expected]]


def test_length_factors_do_not_overflow_for_large_corpus():
    assert Bm25().length_factors(10**11, 10**14, np.array([10**8])).tolist() == [
        10 + 9_000_000
    ]


@given(
    strategies.lists(strategies.integers(0, 3), min_size=1, max_size=30),
    strategies.randoms(),
)
def test_top_k_breaks_ties_by_lowest_id_regardless_of_tile_order(scores, rng):
    doc_ids = np.array(rng.sample(range(-50, 50), len(scores)))
    top_k = TopKDocuments(1, 4)
    for start in range(0, len(scores), 7):
        top_k.offer(range(1), np.array([scores[start : start + 7]]), doc_ids[start:])
    actual = [
        (-score, doc_id)
        for score, doc_id in zip(top_k.scores[0], top_k.ids[0])
        if score
    ]
    assert (
        actual
        == sorted((-score, doc_id) for score, doc_id in zip(scores, doc_ids) if score)[
            :4
        ]
    )
