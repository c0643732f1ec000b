"""Rank-based byte-level BPE, with encoding and decoding implemented as tree reductions.

Encodings form a monoid: the empty encoding is the identity, and joining the encodings of two byte strings gives the
encoding of their concatenation. A string is therefore halved down to single bytes, and the encodings joined bottom-up.

A token sequence is the encoding of its bytes if and only if the same holds for every adjacent pair (Berglund and van
der Merwe, "Formalizing BPE Tokenization", 2023). A join therefore re-encodes only a window around the boundary. If the
window's outermost tokens are unchanged, every adjacent pair is valid and the tokens outside the window cannot change.
Otherwise the window doubles on the side that changed.

No token spans two matches of the split pattern, so a join between matches is plain concatenation. The trees of all
matches in a chunk of text are reduced together, one level at a time. Each worker encodes a distinct match or window
once and caches the result. No shuffle is required.
"""

from __future__ import annotations

import heapq
from base64 import b64decode
from collections.abc import Mapping, Sequence
from functools import cache, cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tiktoken import Encoding

from shelfwork.llm.split_pattern import LETTER, NUMBER, SIGN, SPACE, split_matches
from shelfwork.llm.string_table import IdCache
from shelfwork.llm.strings import (
    CharacterClasses,
    Strings,
    expand,
    lengths_to_offsets,
    portions,
)
from shelfwork.llm.tasks import (
    PORTION_BYTES,
    Columns,
    iter_text_chunks,
    with_computed_columns,
    with_computed_text_columns,
)

ID_TYPE = np.dtype("<u4")
# During reduction, each byte position holds the id of the token that starts there, or this sentinel if none does.
NO_TOKEN = -1
# Size of the per-worker window cache. The same windows recur in many words.
REMEMBERED_WINDOWS = 1 << 18
# Rank files are broadcast, so files above this size are rejected. The largest public ones are a few megabytes.
MAX_FILE_BYTES = 64 << 20

TokenIds = tuple[int, ...]


def encode_texts(docs: DataFrame, ranks_path: str, text_col: str = "text") -> DataFrame:
    """Add `ids`, each text's token ids packed as little-endian uint32 values, and the token count `n_tokens`.

    `ranks_path` is a rank file with one base64-encoded token and its rank per line. There are no special tokens, so
    their strings are encoded as ordinary text. Merges of equal rank are applied left to right.

    Null text is treated as empty and produces no ids. Texts and words are never truncated, duplicate rows are each
    encoded, empty input gives empty output, and existing columns with the result names are overwritten.
    """
    bpe_broadcast = docs.sparkSession.sparkContext.broadcast(TreeBpe.load(ranks_path))
    return with_computed_text_columns(
        docs,
        text_col,
        "ids binary, n_tokens long",
        lambda texts: _with_token_counts(bpe_broadcast.value.encode(texts)),
    )


def decode_ids(rows: DataFrame, ranks_path: str, ids: str = "ids") -> DataFrame:
    """Add `decoded`, the bytes decoded from the packed token ids. A partial id sequence may end mid-character.

    Null ids are treated as empty. Truncated or out-of-vocabulary ids produce null. Duplicate rows are each decoded,
    empty input gives empty output, and an existing `decoded` column is overwritten.
    """
    bpe_broadcast = rows.sparkSession.sparkContext.broadcast(TreeBpe.load(ranks_path))

    def decode_batch(array: pa.Array):
        return (
            (bpe_broadcast.value.decode(packed),)
            for _, packed in iter_text_chunks(array)
        )

    return with_computed_columns(rows, F.col(ids), "decoded binary", decode_batch)


def encode_and_decode(
    docs: DataFrame, ranks_path: str, text_col: str = "text"
) -> DataFrame:
    """Run the equivalent of `encode_texts` followed by `decode_ids`, using one Python worker per task instead of two."""
    bpe_broadcast = docs.sparkSession.sparkContext.broadcast(TreeBpe.load(ranks_path))

    def round_trip(texts: Strings) -> Columns:
        packed = bpe_broadcast.value.encode(texts)
        return *_with_token_counts(packed), bpe_broadcast.value.decode(packed)

    return with_computed_text_columns(
        docs, text_col, "ids binary, n_tokens long, decoded binary", round_trip
    )


class TreeBpe:
    """BPE tokenizer in which a token's id is also its merge rank. Caches are built lazily."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = dict(ranks)
        self._spellings = {rank: token for token, rank in ranks.items()}
        if len(self._spellings) < len(ranks) or any(
            bytes([byte]) not in ranks for byte in range(256)
        ):
            raise ValueError(
                "Every single byte needs a rank, and no two tokens may share one."
            )

    @classmethod
    def load(cls, path: str) -> TreeBpe:
        if Path(path).stat().st_size > MAX_FILE_BYTES:
            raise ValueError(f"{path} is too large to be sent to every executor.")
        fields = Path(path).read_bytes().split()
        return cls(
            dict(zip(map(b64decode, fields[::2]), map(int, fields[1::2]), strict=True))
        )

    def __reduce__(self):
        return TreeBpe, (self._ranks,)

    def encode(self, texts: Strings) -> Strings:
        """Encode each text in full and return its token ids packed as `ID_TYPE`."""
        return self._matches.encode(*split_matches(texts, _character_classes()))

    def encode_bytes(self, data: bytes) -> TokenIds:
        """Encode arbitrary bytes using merges only, without applying the split pattern."""
        return tuple(
            self._reduced(Strings.of(pa.array([data]))).data.view(ID_TYPE).tolist()
        )

    def join(self, left: TokenIds, right: TokenIds) -> TokenIds:
        """Combine two encodings into the encoding of their concatenated bytes."""
        if not (left and right):
            return left or right
        token_bytes = self._leaves.take(np.array(left + right))
        tokens = self._by_byte(np.array(left + right))
        self._join_all(
            token_bytes.data, tokens, token_bytes.offsets[[0, len(left), -1], None]
        )
        return tuple(tokens[tokens != NO_TOKEN].tolist())

    def decode(self, packed: Strings) -> pa.Array:
        """Decode each sequence of packed ids to bytes, or to null if any id is truncated or out of vocabulary."""
        is_aligned = packed.lengths % ID_TYPE.itemsize == 0
        packed = packed.take(pa.array(np.arange(len(packed)), mask=~is_aligned))
        id_offsets = packed.offsets // ID_TYPE.itemsize
        token_bytes = self._leaves.take(
            np.minimum(packed.data.view(ID_TYPE), len(self._leaves) - 1)
        )
        in_vocabulary = (
            np.diff(lengths_to_offsets(token_bytes.lengths == 0)[id_offsets]) == 0
        )
        decoded = _concat_groups(token_bytes, np.diff(id_offsets)).as_binary()
        return decoded.take(
            pa.array(np.arange(len(packed)), mask=~(is_aligned & in_vocabulary))
        )

    def _reduced(self, strings: Strings) -> Strings:
        """Encode each string by bottom-up tree reduction from single bytes, and return the packed ids.

        The left half's length is always a power of two, matching the token lengths in a long run of one character.
        """
        tokens = self._byte_ids[strings.data]
        lengths = strings.lengths
        for level in range(int(lengths.max(initial=1) - 1).bit_length()):
            half_size = 1 << level
            string_indices, pair_indices = expand(
                (lengths + half_size - 1) // (2 * half_size)
            )
            starts = strings.offsets[string_indices] + 2 * half_size * pair_indices
            bounds = np.stack(
                [
                    starts,
                    starts + half_size,
                    np.minimum(
                        starts + 2 * half_size, strings.offsets[string_indices + 1]
                    ),
                ]
            )
            for chunk in portions(bounds[2] - starts, PORTION_BYTES // 4):
                span = slice(starts[chunk.start], bounds[2, chunk.stop - 1])
                self._join_all(
                    strings.data[span], tokens[span], bounds[:, chunk] - span.start
                )
        starts = np.flatnonzero(tokens != NO_TOKEN)
        offsets = np.searchsorted(starts, strings.offsets) * ID_TYPE.itemsize
        return Strings(tokens[starts].astype(ID_TYPE).view(np.uint8), offsets)

    def _join_all(
        self, data: np.ndarray, tokens: np.ndarray, bounds: np.ndarray
    ) -> None:
        """Join pairs of encodings in place. Each column of `bounds` is a pair's start, middle and stop byte offsets."""
        token_offsets = np.append(np.flatnonzero(tokens != NO_TOKEN), len(data))
        start, middle, stop = np.searchsorted(token_offsets, bounds)
        low, high = middle - 1, middle + 1
        while len(middle):
            lengths = token_offsets[high] - token_offsets[low]
            window_indices, byte_indices = expand(lengths)
            positions = token_offsets[low][window_indices] + byte_indices
            windows = self._windows.encode(
                Strings(data[positions], lengths_to_offsets(lengths)),
                np.arange(len(lengths) + 1),
            )
            ids = windows.data.view(ID_TYPE)
            id_offsets = windows.offsets // ID_TYPE.itemsize

            left_is_stable = (low == start) | (
                ids[id_offsets[:-1]] == tokens[token_offsets[low]]
            )
            right_is_stable = (high == stop) | (
                ids[id_offsets[1:] - 1] == tokens[token_offsets[high - 1]]
            )
            is_stable = left_is_stable & right_is_stable
            tokens[positions] = np.where(
                is_stable[window_indices], self._by_byte(ids), tokens[positions]
            )

            low = np.where(left_is_stable, low, np.maximum(2 * low - middle, start))
            high = np.where(right_is_stable, high, np.minimum(2 * high - middle, stop))
            start, middle, stop, low, high = np.stack([start, middle, stop, low, high])[
                :, ~is_stable
            ]

    def _by_byte(self, ids: np.ndarray) -> np.ndarray:
        """Expand ids to one entry per decoded byte: the id of the token that starts there, or `NO_TOKEN`."""
        offsets = lengths_to_offsets(
            self._leaves.offsets[ids + 1] - self._leaves.offsets[ids]
        )
        tokens = np.full(offsets[-1], NO_TOKEN)
        tokens[offsets[:-1]] = ids
        return tokens

    def _merge(self, data: bytes) -> TokenIds:
        """Encode a window with standard BPE: merge the lowest-ranked adjacent pair until no merge applies."""
        size, get_rank = len(data), self._ranks.get
        # Linked list indexed by each token's start offset: its end offset (0 once merged) and the previous token's start.
        ends = list(range(1, size + 2))
        prev_starts = list(range(-1, size))
        pairs = (
            (get_rank(data[start : start + 2]), start, start + 2)
            for start in range(size - 1)
        )
        merge_heap = sorted(pair for pair in pairs if pair[0] is not None)
        while merge_heap:
            _, start, stop = heapq.heappop(merge_heap)
            middle = ends[start]
            if not middle or ends[middle] != stop:
                continue
            ends[start], ends[middle], prev_starts[stop] = stop, 0, start
            if (
                start
                and (rank := get_rank(data[prev_starts[start] : stop])) is not None
            ):
                heapq.heappush(merge_heap, (rank, prev_starts[start], stop))
            if stop < size and (rank := get_rank(data[start : ends[stop]])) is not None:
                heapq.heappush(merge_heap, (rank, start, ends[stop]))
        return tuple(
            [
                self._ranks[data[start : ends[start]]]
                for start in range(size)
                if ends[start]
            ]
        )

    def _encode_matches(self, matches: Strings) -> Strings:
        """Encode split-pattern matches. A match in the vocabulary becomes one token, even if merges cannot reach it."""
        ranks = (
            pc.index_in(matches.as_binary(), self._leaves.as_binary())
            .fill_null(NO_TOKEN)
            .to_numpy()
        )
        hits = np.flatnonzero(ranks != NO_TOKEN)
        misses = np.flatnonzero(ranks == NO_TOKEN)
        encoded = (
            Strings.of_rows(ranks[hits, None].astype(ID_TYPE)),
            self._reduced(matches.take(misses)),
        )
        return Strings.of(
            pa.concat_arrays([part.as_binary() for part in encoded]).take(
                np.argsort(np.r_[hits, misses])
            )
        )

    @cached_property
    def _matches(self) -> IdCache:
        return IdCache(self._encode_matches)

    @cached_property
    def _windows(self) -> IdCache:
        return IdCache(
            lambda windows: _pack_ids(
                list(map(self._merge, windows.as_binary().to_pylist()))
            ),
            REMEMBERED_WINDOWS,
        )

    @cached_property
    def _byte_ids(self) -> np.ndarray:
        return np.array([self._ranks[bytes([byte])] for byte in range(256)])

    @cached_property
    def _leaves(self) -> Strings:
        """Token bytes indexed by id. Unused ids are empty, and the last entry is a sentinel for out-of-range ids."""
        return Strings.of(
            pa.array(
                [self._spellings.get(rank) for rank in range(max(self._spellings) + 2)]
            )
        )


def _concat_groups(parts: Strings, counts: np.ndarray) -> Strings:
    """Concatenate consecutive parts into one string per group by tree reduction, with group sizes given by `counts`.

    Siblings are contiguous in a single buffer, so each level only removes the offsets between them.
    """
    starts = parts.offsets[:-1]
    group_positions = expand(counts)[1]
    while group_positions.any():
        left_siblings = np.flatnonzero(group_positions & 1 == 0)
        starts = starts[left_siblings]
        group_positions = group_positions[left_siblings] >> 1
    return Strings(
        parts.data, np.append(starts, len(parts.data))[lengths_to_offsets(counts > 0)]
    )


def _pack_ids(encoded: Sequence[TokenIds]) -> Strings:
    ids = np.fromiter(chain.from_iterable(encoded), ID_TYPE)
    return Strings(
        ids.view(np.uint8),
        lengths_to_offsets(np.fromiter(map(len, encoded), np.int64)) * ID_TYPE.itemsize,
    )


def _with_token_counts(packed: Strings) -> Columns:
    return packed.as_binary(), packed.lengths // ID_TYPE.itemsize


@cache
def _character_classes() -> CharacterClasses:
    """Build character classes using the regex engine in `tiktoken`. The library is not used for any BPE merges."""
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    matchers = {
        char_class: Encoding(
            pattern, pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        ).encode_ordinary
        for char_class, pattern in (
            (LETTER, r"\p{L}"),
            (NUMBER, r"\p{N}"),
            (SPACE, r"\s"),
        )
    }
    return CharacterClasses(
        lambda char: next(
            (char_class for char_class in matchers if matchers[char_class](char)), SIGN
        )
    )
