"""Vectorized pre-tokenization with the standard byte-level BPE split pattern.

    's|'t|'re|'ve|'m|'ll|'d| ?letters| ?numbers| ?other symbols|whitespace not followed by a word|whitespace

Match boundaries depend only on the classes of adjacent characters. Libraries use different Unicode versions, so the
caller supplies the character classification.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from shelfwork.llm.strings import CharacterClasses, Strings

LETTER, NUMBER, SIGN, SPACE = range(4)
# Contraction suffixes that the split pattern matches together with a leading apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def split_matches(
    texts: Strings,
    char_classes: CharacterClasses,
    special_spans: Sequence[tuple[int, int]] = (),
) -> tuple[Strings, np.ndarray]:
    """Return all pattern matches and each text's offsets into them. Byte ranges in `special_spans` are not split."""
    data = texts.data
    # Matches and lookaheads never cross a text or special token boundary.
    is_boundary = np.zeros(len(data) + 3, bool)
    is_boundary[texts.offsets] = True
    is_boundary[np.array(special_spans, np.int64)] = True

    byte_classes = char_classes.of_bytes(data)
    is_start = is_boundary[: len(data)].copy()
    is_start[1:] |= byte_classes[1:] != byte_classes[:-1]

    # Split off the last whitespace character before a word. If it is an ASCII space, attach it to that word.
    is_space = byte_classes == SPACE
    is_last_space = is_space[:-1] & ~is_space[1:] & ~is_boundary[1 : len(data)]
    is_start[1:] &= ~(is_last_space & (data[:-1] == 0x20))
    is_start[:-1] |= is_last_space & (data[:-1] < 0x80)
    multibyte_ends = np.flatnonzero(is_last_space & (data[:-1] >= 0x80))
    is_start[
        np.where(
            data[multibyte_ends - 1] >= 0xC0, multibyte_ends - 1, multibyte_ends - 2
        )
    ] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_start)
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[
                ~is_boundary[matches + offset]
                & (data.take(matches + offset, mode="clip") == letter)
            ]
        is_start[matches + 1] = False
        match_ends = matches + 1 + len(suffix)
        is_start[match_ends[match_ends < len(data)]] = True

    for start, stop in special_spans:
        is_start[start + 1 : stop] = False
    return texts.cut(is_start)
