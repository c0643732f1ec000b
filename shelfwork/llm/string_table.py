"""Compact hash tables for short strings, used to cache the token ids of frequent words on each worker."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from shelfwork.llm.strings import Strings, mix64

# Keys store the string and its length inline in three 64-bit words, so hash collisions cannot cause false matches.
MAX_KEY_BYTES = 23
# Cache capacity per worker. Each entry takes about 64 bytes, including its token ids.
CACHE_ENTRIES = 1 << 20


def pack_keys(strings: Strings) -> np.ndarray:
    """Pack each string into three 64-bit words. Strings longer than `MAX_KEY_BYTES` never match a valid table key."""
    starts = strings.offsets[:-1]
    lengths = np.minimum(strings.lengths, MAX_KEY_BYTES + 1)
    stored_lengths = np.minimum(lengths, MAX_KEY_BYTES)
    keys = np.column_stack(
        [
            strings.octets(starts + offset, stored_lengths - offset)
            for offset in (0, 8, 16)
        ]
    )
    keys[:, 2] |= lengths.astype(np.uint64) << 56
    return keys


class StringTable:
    """Open-addressing hash table mapping up to `capacity` keys to their insertion index, with load factor <= 0.5."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.size = 0
        self._keys = np.zeros((capacity + 1, 3), np.uint64)
        self._slots = np.full(1 << (2 * capacity - 1).bit_length(), -1, np.int32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key, or -1 if it is not in the table."""
        indices = np.empty(len(keys), np.int32)
        pending = np.arange(len(keys))
        slots = self._first_slots(keys)
        while len(pending):
            indices[pending] = entries = self._slots[slots]
            key_diffs = self._keys.take(entries, axis=0) ^ keys.take(pending, axis=0)
            is_collision = (entries >= 0) & (
                (key_diffs[:, 0] | key_diffs[:, 1] | key_diffs[:, 2]) != 0
            )
            pending = pending[is_collision]
            slots = (slots[is_collision] + 1) & (len(self._slots) - 1)
        return indices

    def add(self, keys: np.ndarray) -> slice:
        """Insert keys and return their index range. Keys must be distinct and not already in the table."""
        inserted = slice(self.size, self.size + len(keys))
        self._keys[: self.capacity][inserted] = keys
        self.size = inserted.stop
        pending = np.arange(inserted.start, inserted.stop)
        slots = self._first_slots(keys)
        while len(pending):
            is_free = self._slots[slots] < 0
            self._slots[slots[is_free]] = pending[is_free]
            is_collision = self._slots[slots] != pending
            pending = pending[is_collision]
            slots = (slots[is_collision] + 1) & (len(self._slots) - 1)
        return inserted

    def clear(self) -> None:
        self.size = 0
        self._slots.fill(-1)

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        hashes = mix64(keys[:, 0] + mix64(keys[:, 1] + 31 * keys[:, 2]))
        return hashes.view(np.int64) & (len(self._slots) - 1)


class IdCache:
    """Cache of the packed token ids that `encode` returns for short strings. All entries are evicted when full."""

    def __init__(
        self, encode: Callable[[Strings], Strings], capacity: int = CACHE_ENTRIES
    ):
        self._encode = encode
        self._table = StringTable(capacity)
        self._ids = np.zeros(24 * capacity, np.uint8)
        self._offsets = np.zeros(capacity + 1, np.int64)

    def encode(self, segments: Strings, offsets: np.ndarray) -> Strings:
        """Return packed token ids per text, given the pre-tokenized segments and each text's offsets into them."""
        distinct, codes = segments.distinct()
        ids = self.ids(distinct).take(codes)
        return Strings(ids.data, ids.offsets[offsets])

    def ids(self, distinct: Strings) -> Strings:
        """Return packed token ids for distinct strings, encoding only the cache misses."""
        keys = pack_keys(distinct)
        entries = self._table.find(keys)
        hits = np.flatnonzero(entries >= 0)
        misses = np.flatnonzero(entries < 0)
        new_ids = self._encode(distinct.take(misses))
        all_ids = pa.concat_arrays(
            [self._remembered().as_binary().take(entries[hits]), new_ids.as_binary()]
        )
        positions = np.empty(len(distinct), np.int32)
        positions[np.concatenate([hits, misses])] = np.arange(len(distinct))
        cacheable = np.flatnonzero(distinct.lengths[misses] <= MAX_KEY_BYTES)
        self._remember(keys[misses[cacheable]], new_ids.take(cacheable))
        return Strings.of(all_ids.take(positions))

    def _remembered(self) -> Strings:
        offsets = self._offsets[: self._table.size + 1]
        return Strings(self._ids[: offsets[-1]], offsets)

    def _has_room(self, ids: Strings) -> bool:
        cached = self._remembered()
        return len(cached) + len(ids) <= self._table.capacity and len(
            cached.data
        ) + len(ids.data) <= len(self._ids)

    def _remember(self, keys: np.ndarray, ids: Strings) -> None:
        if not self._has_room(ids):
            self._table.clear()
        if self._has_room(ids):
            inserted = self._table.add(keys)
            write_offset = self._offsets[inserted.start]
            self._offsets[inserted.start : inserted.stop + 1] = (
                write_offset + ids.offsets
            )
            self._ids[write_offset : write_offset + len(ids.data)] = ids.data
