"""Byte-aligned variable-length integers with separate control bytes (Lemire, Kurz and Rupp, "Stream VByte", 2018).

Each value takes one to four little-endian data bytes. Each control byte stores the sizes of four values in two bits
each, so the decoder gets all sizes from a lookup table without inspecting the data.
"""

from __future__ import annotations

import numpy as np

from shelfwork.llm.strings import lengths_to_offsets

# Lookup table from a control byte to the byte sizes of its four values.
SIZES = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1).astype(np.uint8)
# Value bit masks, indexed by size in bytes.
MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned 32-bit integers and return the control bytes and data bytes."""
    values = np.ascontiguousarray(values, "<u4")
    size_codes = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    byte_mask = np.ones((len(values), 4), bool)
    for size in (1, 2, 3):
        byte_mask[:, size] = exceeds_size = values > MASKS[size]
        size_codes[: len(values)] += exceeds_size
    control = (
        size_codes[0::4]
        | size_codes[1::4] << 2
        | size_codes[2::4] << 4
        | size_codes[3::4] << 6
    )
    return control, values.view(np.uint8).compress(byte_mask.ravel())


def unpack(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode `count` values encoded by `pack`. Raise `ValueError` if the control and data bytes are inconsistent."""
    sizes = SIZES.take(control, axis=0).ravel()[:count]
    offsets = lengths_to_offsets(sizes)
    if (len(sizes), offsets[-1]) != (count, len(data)):
        raise ValueError("The control bytes do not describe these data bytes.")
    unaligned_view = np.ndarray(
        len(data), "<u4", np.concatenate([data, np.zeros(4, np.uint8)]), strides=1
    )
    return unaligned_view[offsets[:-1]] & MASKS.take(sizes)
