"""Exact backtracking encoding, and decoding, for SentencePiece BPE models.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is the BPE encoding of its own
text. The encoder therefore scans left to right and tries the longest piece first. A piece is accepted if re-encoding
it with its predecessor gives the same two pieces. Otherwise the encoder tries shorter pieces and then backtracks over
the predecessor. Dead-end positions are recorded in a bitset and never revisited, which keeps the running time linear
in the text length.

The `sentencepiece` library is used to load the model, normalize and decode, but never to encode.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shelfwork.llm.string_table import IdCache
from shelfwork.llm.strings import Strings, portions
from shelfwork.llm.tasks import (
    PORTION_BYTES,
    Columns,
    with_computed_columns,
    with_computed_text_columns,
)

# Per-worker cache capacities for encoded segments and pair compatibility checks, about 30 MB each.
RUN_CACHE_SIZE = 1 << 19
PAIR_CACHE_SIZE = 340_000
# Delimits segments that are encoded in one pass. This byte never occurs in valid UTF-8.
SEPARATOR = 0xFF


def encode_pieces(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """Add `ids`, the token ids of each text under the SentencePiece model at `model_path`, without BOS or EOS.

    Raises `ValueError` unless the model is a BPE model with byte fallback and no user-defined or unused pieces. Null
    or empty text gives an empty array. Texts are never truncated, merges with equal scores apply left to right, and
    duplicate rows are each encoded. Empty input gives empty output, and an existing `ids` column is replaced.
    """
    model = _broadcast_model(docs, model_path)
    return with_computed_text_columns(
        docs, text, "ids array<int>", lambda texts: [model.value.encode(texts)]
    )


def decode_pieces(df: DataFrame, model_path: str, ids: str = "ids") -> DataFrame:
    """Add or replace `decoded`, the text of each token id array. Null arrays count as empty; null ids are skipped."""
    model = _broadcast_model(df, model_path)

    def decode(id_lists: pa.ListArray) -> Iterator[Columns]:
        for chunk in portions(id_lists.value_lengths().to_numpy(), PORTION_BYTES):
            yield [model.value.decode(id_lists[chunk])]

    non_null_ids = F.array_compact(F.coalesce(F.col(ids), F.array()).cast("array<int>"))
    return with_computed_columns(df, non_null_ids, "decoded string", decode)


def round_trip(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """Add `ids` and `decoded` in a single Python pass, equivalent to `encode_pieces` followed by `decode_pieces`."""
    model = _broadcast_model(docs, model_path)

    def encode_and_decode(texts: Strings) -> Columns:
        ids = model.value.encode(texts)
        return ids, model.value.decode(ids)

    return with_computed_text_columns(
        docs, text, "ids array<int>, decoded string", encode_and_decode
    )


def _broadcast_model(df: DataFrame, model_path: str) -> Broadcast[PieceModel]:
    """Broadcast the model. Workers retain it, along with its caches, for as long as their tasks use it."""
    return df.sparkSession.sparkContext.broadcast(
        PieceModel(Path(model_path).read_bytes())
    )


class PieceModel:
    """A serialized SentencePiece model. Each worker lazily builds its own encoder and segment cache."""

    def __init__(self, proto: bytes):
        _validate_bpe_model(proto)
        self._proto = proto

    def encode(self, texts: Strings) -> pa.ListArray:
        """Normalize the texts, split them into segments that no merge crosses, and encode the uncached segments."""
        normalized = map(self.processor.normalize, texts.as_binary().to_pylist())
        texts = Strings.of(pa.array(list(normalized), pa.large_binary()))
        packed = self._cache.encode(*texts.cut(self._encoder.safe_cuts(texts.data)))
        return pa.ListArray.from_arrays(
            (packed.offsets // 4).astype(np.int32), packed.data.view(np.int32)
        )

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        return [self.processor.decode(ids.values.to_numpy()) for ids in id_lists]

    @cached_property
    def processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._proto)

    @cached_property
    def _encoder(self) -> BacktrackingEncoder:
        return BacktrackingEncoder(self.processor)

    @cached_property
    def _cache(self) -> IdCache:
        return IdCache(self._encoder.encode, RUN_CACHE_SIZE)


class BacktrackingEncoder:
    """BPE encoder for normalized UTF-8. Out-of-vocabulary characters fall back to byte pieces, which never merge."""

    def __init__(self, processor: SentencePieceProcessor):
        self._size = processor.get_piece_size()
        special_checks = (processor.is_byte, processor.is_control, processor.is_unknown)
        self._spelling = [
            (
                ""
                if any(check(piece) for check in special_checks)
                else processor.id_to_piece(piece)
            )
            for piece in range(self._size)
        ]
        self._cost = {
            text: -processor.get_score(piece)
            for piece, text in enumerate(self._spelling)
            if text
        }
        self._byte_pieces = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self._fitting: dict[int, bool] = {}

        bytes_to_id = {
            text.encode(): piece for piece, text in enumerate(self._spelling) if text
        }
        self._length = [len(text.encode()) or 1 for text in self._spelling]
        self._shorter = [-1] * self._size
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self._joined = np.zeros((256, 256), bool)
        self._joined[:, 0x80:0xC0] = True
        for piece_bytes, piece in bytes_to_id.items():
            prefixes = (
                piece_bytes[:stop] for stop in range(len(piece_bytes) - 1, 0, -1)
            )
            self._shorter[piece] = next(
                (bytes_to_id[prefix] for prefix in prefixes if prefix in bytes_to_id),
                -1,
            )
            self._automaton.add_word(piece_bytes.decode("latin-1"), piece)
            self._joined[list(piece_bytes[:-1]), list(piece_bytes[1:])] = True
        self._automaton.make_automaton()

    def safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of character boundaries that no merge can cross because no piece contains their byte pair."""
        return ~self._joined.take(np.roll(data, 1).astype(np.uint16) << 8 | data)

    def encode(self, segments: Strings) -> Strings:
        """Return the piece ids of each segment, packed as int32."""
        pieces = np.array(
            self._backtrack(np.insert(segments.data, segments.offsets, SEPARATOR)),
            np.int32,
        )
        is_sep = pieces == self._byte_pieces[SEPARATOR]
        return Strings(
            pieces[~is_sep].view(np.uint8),
            4 * (np.flatnonzero(is_sep) - np.arange(len(segments) + 1)),
        )

    def _backtrack(self, data: np.ndarray) -> list[int]:
        """Encode bytes as piece ids. `data` must start with a separator."""
        vocab_size = self._size
        lengths = self._length
        next_prefix = self._shorter
        pair_cache = self._fitting
        longest_match = self._byte_pieces[data].tolist() + [0]
        # Matches are ordered by end offset, so the last match for each start offset is the longest.
        for end, piece in self._automaton.iter(data.tobytes().decode("latin-1")):
            longest_match[end + 1 - lengths[piece]] = piece

        dead_ends = bytearray(len(data) // 8 + 1)
        pieces = [longest_match[0]]
        position = 1
        piece = longest_match[1]
        n_bytes = len(data)
        while position < n_bytes:
            stop = position + lengths[piece]
            is_valid = not dead_ends[stop >> 3] >> (stop & 7) & 1 and pair_cache.get(
                pieces[-1] * vocab_size + piece
            )
            if is_valid or (is_valid is None and self._check(pieces[-1], piece)):
                pieces.append(piece)
                position, piece = stop, longest_match[stop]
                continue
            while next_prefix[piece] < 0:
                dead_ends[position >> 3] |= 1 << (position & 7)
                piece = pieces.pop()
                position -= lengths[piece]
            piece = next_prefix[piece]
        return pieces

    def _check(self, left: int, right: int) -> bool:
        """Check whether re-encoding the text of two pieces gives the same pair, and cache the result."""
        if len(self._fitting) >= PAIR_CACHE_SIZE:
            self._fitting.clear()
        expected = [
            text for text in (self._spelling[left], self._spelling[right]) if text
        ]
        is_valid = self._fitting[left * self._size + right] = (
            self._merge("".join(expected)) == expected
        )
        return is_valid

    def _merge(self, text: str) -> list[str]:
        """Merge the highest-scoring adjacent pair, leftmost on ties, until no merge applies."""
        get_cost, inf = self._cost.get, math.inf
        symbols = list(text)
        costs = [
            get_cost(text[index : index + 2], inf) for index in range(len(text) - 1)
        ]
        while costs and (min_cost := min(costs)) < inf:
            index = costs.index(min_cost)
            merged = symbols[index] = symbols[index] + symbols.pop(index + 1)
            del costs[index]
            if index:
                costs[index - 1] = get_cost(symbols[index - 1] + merged, inf)
            if index < len(costs):
                costs[index] = get_cost(merged + symbols[index + 1], inf)
        return symbols


# SentencePiece protobuf field numbers and enum values used to check whether a model is supported.
_PIECE, _TRAINER = 1, 2
_PIECE_TEXT, _PIECE_TYPE, _USER_DEFINED, _UNUSED = 1, 3, 4, 5
_MODEL_TYPE, _MERGE_TYPE, _BYTE_FALLBACK = 3, 2, 35


def _validate_bpe_model(proto: bytes) -> None:
    messages = [
        (number, dict(_fields(body)))
        for number, body in _fields(proto)
        if number in (_PIECE, _TRAINER)
    ]
    trainer_spec = dict(messages).get(_TRAINER, {})
    pieces = [fields for number, fields in messages if number == _PIECE]
    normal_pieces = {
        fields[_PIECE_TEXT].decode()
        for fields in pieces
        if fields.get(_PIECE_TYPE, 1) == 1
    }
    if (
        trainer_spec.get(_MODEL_TYPE) != _MERGE_TYPE
        or not trainer_spec.get(_BYTE_FALLBACK)
        or any(fields.get(_PIECE_TYPE) in (_USER_DEFINED, _UNUSED) for fields in pieces)
        or not normal_pieces.issuperset("".join(normal_pieces))
    ):
        raise ValueError(
            "Only merge-type models with byte fallback and without user-defined pieces are supported."
        )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a protobuf message.

    The model is parsed directly because `sentencepiece` does not expose its type.
    """
    position = 0

    def read_varint() -> int:
        nonlocal position
        start = position
        while message[position] >= 0x80:
            position += 1
        position += 1
        return sum(
            (byte & 0x7F) << 7 * index
            for index, byte in enumerate(message[start:position])
        )

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            position += size
            yield field_number, message[position - size : position]
