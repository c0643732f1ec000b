"""Byte strings in a contiguous buffer, so tasks can split, compare and hash text without a Python object per word."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def expand(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(lengths)[run_indices],
    )


def portions(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most `max_size`. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def salted_hash(values: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Hash 64-bit values, with each integer salt selecting a different hash function."""
    return mix64(values + (salts.astype(np.uint64) + 1) * np.uint64(0x9E3779B97F4A7C15))


def factorize_rows(matrix: np.ndarray) -> np.ndarray:
    """Assign each matrix row a zero-based code. Two rows share a code if and only if they are equal."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    rows = pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    )
    return rows.dictionary_encode().indices.to_numpy()


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


@dataclass(frozen=True)
class Strings:
    """Packed byte strings. String `i` is `data[offsets[i]:offsets[i + 1]]`, and the offsets span all of `data`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, array: pa.Array) -> Strings:
        """Create a view of an Arrow string or binary array, treating nulls as empty strings."""
        array = array.cast(pa.large_binary())
        if array.null_count:
            array = array.fill_null(b"")
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_rows(cls, matrix: np.ndarray) -> Strings:
        """Create one string from the raw bytes of each matrix row."""
        data = np.ascontiguousarray(matrix).view(np.uint8)
        return cls(data.ravel(), np.arange(len(data) + 1) * data.shape[1])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, rows: slice) -> Strings:
        offsets = self.offsets[rows.start : rows.stop + 1]
        return Strings(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def as_binary(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def as_text(self) -> pa.Array:
        return self.as_binary().view(pa.large_string())

    def take(self, indices: np.ndarray) -> Strings:
        return Strings.of(self.as_binary().take(indices))

    def distinct(self) -> tuple[Strings, np.ndarray]:
        """Dictionary-encode the strings, returning the distinct values and each string's index into them."""
        encoded = self.as_binary().dictionary_encode()
        return Strings.of(encoded.dictionary), encoded.indices.to_numpy()

    def cut(self, start_mask: np.ndarray) -> tuple[Strings, np.ndarray]:
        """Split before each byte set in `start_mask`. Return the segments and each string's offsets into them."""
        boundaries = np.append(start_mask, True)
        boundaries[self.offsets] = True
        boundaries = np.flatnonzero(boundaries)
        return Strings(self.data, boundaries), np.searchsorted(boundaries, self.offsets)

    def words(self) -> tuple[Strings, np.ndarray]:
        """Split on whitespace. Return the words and each string's offsets into them."""
        space_mask = is_space(self.data)
        runs, offsets = self.cut(space_mask != np.roll(space_mask, 1))
        word_indices = np.flatnonzero(~space_mask[runs.offsets[:-1]])
        return runs.take(word_indices), np.searchsorted(word_indices, offsets)

    def octets(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read a little-endian uint64 at each start offset, zeroing the bytes beyond the corresponding length."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        windows = np.ndarray(len(self.data) + 1, "<u8", padded, strides=1)
        return windows[np.minimum(starts, len(self.data))] & _LOW_BYTE_MASKS.take(
            lengths, mode="clip"
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full string, deterministic across processes."""
        lengths = self.lengths
        block_counts = lengths // 8 + 1
        rows, positions = expand(block_counts)
        block_hashes = salted_hash(
            self.octets(
                self.offsets[rows] + 8 * positions, lengths[rows] - 8 * positions
            ),
            positions,
        )
        return salted_hash(
            np.add.reduceat(block_hashes, lengths_to_offsets(block_counts)[:-1]),
            lengths,
        )


class CharacterClasses:
    """Maps characters to small integer class IDs. `classify` is called once per code point seen and cached."""

    _UNSEEN = 255

    def __init__(self, classify: Callable[[str], int]):
        self._classify = classify
        self._of_point = np.full(0x110000, self._UNSEEN, np.uint8)
        self._of_ascii = bytes(
            classify(chr(code_point)) for code_point in range(128)
        ) + bytes(128)

    def of_bytes(self, data: np.ndarray) -> np.ndarray:
        """Return the class of the character that each byte belongs to. `data` must be valid UTF-8."""
        classes = np.frombuffer(bytearray(data).translate(self._of_ascii), np.uint8)
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        for code_point in np.unique(
            code_points[self._of_point[code_points] == self._UNSEEN]
        ):
            self._of_point[code_point] = self._classify(chr(code_point))
        classes[non_ascii] = self._of_point[code_points][
            np.cumsum(data[non_ascii] >= 0xC0) - 1
        ]
        return classes
