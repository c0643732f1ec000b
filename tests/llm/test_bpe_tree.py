import random
import time

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from shelfwork.llm import bpe_tree
from shelfwork.llm.bpe_tree import TreeBpe, decode_ids, encode_and_decode, encode_texts
from shelfwork.llm.queries import BYTE_RANKS_FILE, tokenizer_file
from shelfwork.llm.strings import Strings
from tests.llm.samples import EDGE_CASE_TEXT_STRATEGY, make_texts_df

SINGLE_BYTES = [bytes([byte]) for byte in range(256)]


@pytest.fixture(scope="module", params=[BYTE_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def both(request, rank_library):
    path = tokenizer_file(request.param)
    return TreeBpe.load(path), rank_library(path)


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(Strings.of(pa.array([text]))).data.view("<u4").tolist()


def ranked(tokens):
    return {token: rank for rank, token in enumerate([*SINGLE_BYTES, *tokens])}


def reference_bpe_encode(data, ranks):
    parts = [data[index : index + 1] for index in range(len(data))]
    while merges := [
        (ranks[a + b], index)
        for index, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        index = min(merges)[1]
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return tuple(ranks[part] for part in parts)


def two_letter_bytes_strategy(min_size, max_size):
    return strategies.text("ab", min_size=min_size, max_size=max_size).map(str.encode)


@settings(deadline=None, max_examples=300)
@given(EDGE_CASE_TEXT_STRATEGY)
def test_token_ids_match_tiktoken(both, text):
    tokenizer, reference = both
    assert encode_token_ids(tokenizer, text) == reference.encode_ordinary(text)


def test_tokenization_matches_tiktoken_across_unicode_planes(both):
    tokenizer, reference = both
    text = "".join(
        f"a{chr(code)}'s{chr(code)}1 "
        for code in range(0, 0x34000, 7)
        if not 0xD800 <= code < 0xE000
    )
    assert encode_token_ids(tokenizer, text) == reference.encode_ordinary(text)


@settings(deadline=None, max_examples=400)
@given(
    strategies.lists(two_letter_bytes_strategy(2, 5), unique=True, max_size=25),
    *[two_letter_bytes_strategy(0, 30)] * 3,
)
def test_join_is_associative_and_matches_reference_bpe_for_any_ranks(
    tokens, bytes_a, bytes_b, bytes_c
):
    tokenizer = TreeBpe(ranked(tokens))
    ids_a, ids_b, ids_c = map(tokenizer.encode_bytes, (bytes_a, bytes_b, bytes_c))
    expected = reference_bpe_encode(bytes_a + bytes_b + bytes_c, ranked(tokens))
    assert tokenizer.join(tokenizer.join(ids_a, ids_b), ids_c) == expected
    assert tokenizer.join(ids_a, tokenizer.join(ids_b, ids_c)) == expected


def test_join_window_expands_when_merges_cascade_through_entire_string():
    ranks = ranked([b"aa"])
    tokenizer = TreeBpe(ranks)
    assert tokenizer.join((ranks[b"a"],), (ranks[b"aa"],) * 500) == (
        ranks[b"aa"],
    ) * 500 + (ranks[b"a"],)


def test_pretoken_in_vocabulary_is_one_token_even_if_unreachable_by_merges():
    assert encode_token_ids(TreeBpe(ranked([b"abcd"])), "abcd,abcdx") == [
        256,
        *b",abcdx",
    ]


def test_very_long_words_encode_in_roughly_linear_time(both):
    tokenizer, reference = both
    random_word = "".join(random.Random(0).choices("etaoinshr", k=60_000))
    for word in (
        " " + "a" * 60_001,
        "=-+" * 20_000,
        "0" * 60_003,
        "漢" * 20_000,
        random_word,
    ):
        start_time = time.process_time()
        ids = encode_token_ids(tokenizer, word)
        assert time.process_time() - start_time < 10
        assert ids == reference.encode_ordinary(word)


def test_unseen_words_match_tiktoken_with_small_chunks_and_full_window_cache(
    ranks_path, rank_library, monkeypatch
):
    monkeypatch.setattr(bpe_tree, "PORTION_BYTES", 1000)
    monkeypatch.setattr(bpe_tree, "REMEMBERED_WINDOWS", 100)
    rng = random.Random(1)
    text = " ".join(
        "".join(rng.choices("etaoin漢é", k=rng.choice([1, 2, 3, 9, 17, 700])))
        for _ in range(150)
    )
    assert encode_token_ids(TreeBpe.load(ranks_path), text) == rank_library(
        ranks_path
    ).encode_ordinary(text)


def test_round_trip_handles_edge_cases_and_column_collisions_without_shuffle(
    spark, odd_texts, ranks_path, rank_library
):
    docs_df = make_texts_df(spark, odd_texts).withColumns(
        {"ids": F.lit(1), "decoded": F.lit(2), "n_tokens": F.lit("x")}
    )
    decoded_df = decode_ids(encode_texts(docs_df, ranks_path), ranks_path)
    rows = decoded_df.collect()
    reference = rank_library(ranks_path)
    for row, text in zip(rows, odd_texts, strict=True):
        assert np.frombuffer(row.ids, "<u4").tolist() == reference.encode_ordinary(
            text or ""
        )
        assert (row.n_tokens, row.decoded) == (len(row.ids) // 4, (text or "").encode())
    assert encode_and_decode(docs_df, ranks_path).collect() == rows
    assert "Exchange" not in decoded_df._jdf.queryExecution().executedPlan().toString()


def test_decode_handles_partial_characters_and_invalid_ids(
    spark, ranks_path, rank_library
):
    prefix_ids = rank_library(ranks_path).encode_ordinary("😀")[:1]
    # The last two values are deliberately invalid: an out-of-vocabulary id and a truncated id.
    packed = [
        None,
        b"",
        np.array(prefix_ids, "<u4").tobytes(),
        np.array([5, 50_256], "<u4").tobytes(),
        b"\x01\x00",
    ]
    ids_df = spark.createDataFrame([(ids,) for ids in packed], "ids binary")
    assert [row.decoded for row in decode_ids(ids_df, ranks_path).collect()] == [
        b"",
        b"",
        "😀".encode()[:3],
        None,
        None,
    ]


def test_accepts_empty_input_and_rejects_incomplete_vocabulary(no_docs, ranks_path):
    assert decode_ids(encode_texts(no_docs, ranks_path), ranks_path).collect() == []
    with pytest.raises(ValueError, match="single byte"):
        TreeBpe({b"a": 0})
