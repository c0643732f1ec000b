import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from shelfwork.llm.pieces import PieceModel, decode_pieces, encode_pieces, round_trip
from shelfwork.llm.strings import Strings
from tests.llm.samples import EDGE_CASE_TEXT_STRATEGY, make_texts_df


@pytest.fixture(scope="module")
def encode(piece_path):
    model = PieceModel(Path(piece_path).read_bytes())
    return lambda texts: model.encode(Strings.of(pa.array(texts))).to_pylist()


@settings(deadline=None, max_examples=200)
@given(texts=strategies.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=8))
def test_token_ids_match_sentencepiece(encode, processor, texts):
    assert encode(texts) == processor.encode(texts)


def test_concatenated_pieces_requiring_backtracking_match_sentencepiece(
    encode, processor
):
    rng = random.Random(0)
    pieces = [
        processor.id_to_piece(piece_id)
        for piece_id in range(259, processor.get_piece_size())
    ]
    texts = [
        *pieces,
        *(
            "".join(rng.choices(pieces[:4000], k=5)).replace("▁", "")
            for _ in range(5000)
        ),
    ]
    assert encode(texts) == processor.encode(texts)


def test_equal_score_merges_apply_left_to_right(encode, processor):
    texts = [
        " " * count + suffix for count in range(100) for suffix in ("", "the", "\n")
    ]
    assert encode(texts) == processor.encode(texts)


def test_rejects_non_bpe_model(piece_path):
    # Append a protobuf message that overrides the model type to unigram.
    with pytest.raises(ValueError, match="merge-type"):
        PieceModel(Path(piece_path).read_bytes() + b"\x12\x02\x18\x01")


def test_edge_case_round_trips_match_sentencepiece(
    spark, piece_path, processor, odd_texts
):
    docs = make_texts_df(spark, odd_texts).withColumns(
        {"ids": F.lit("stale"), "decoded": F.lit(0)}
    )
    expected = [
        (ids, processor.decode(ids))
        for ids in processor.encode([text or "" for text in odd_texts])
    ]
    assert round_trip(docs, piece_path).select("ids", "decoded").collect() == expected
    assert (
        decode_pieces(encode_pieces(docs, piece_path), piece_path)
        .select("ids", "decoded")
        .collect()
        == expected
    )


def test_handles_arbitrary_token_ids_and_empty_input(
    spark, piece_path, processor, no_docs
):
    ids_df = spark.createDataFrame(
        [([1, 272, 0, 200, 2],), (None,), ([None, 272],), ([],)], "ids array<long>"
    )
    decoded = [row.decoded for row in decode_pieces(ids_df, piece_path).collect()]
    assert decoded == [processor.decode([1, 272, 0, 200, 2]), "", "the", ""]
    assert round_trip(no_docs, piece_path).collect() == []
