"""Byte-level BPE tokenizer that separates pre-tokenization from merging, so each distinct pre-token is merged once.

Merges never cross pre-token boundaries, which the `split_pattern` module finds.
Character classification and merging are delegated to the `tokenizers` library.
"""

from __future__ import annotations

import json
import re
from functools import cached_property, partial
from itertools import chain
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

from shelfwork.llm.split_pattern import LETTER, NUMBER, SIGN, SPACE, split_matches
from shelfwork.llm.string_table import IdCache
from shelfwork.llm.strings import (
    CharacterClasses,
    Strings,
    lengths_to_offsets,
    portions,
)

# Approximate input size per call at which `tokenizers` is fastest while using little memory.
BYTES_PER_CALL = 4096


def _character_class(character: str) -> int:
    """Classify a character by the sample it forms a single pre-token with, defaulting to `SPACE`."""
    pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    samples = {LETTER: "a", NUMBER: "1", SIGN: "!"}
    matches = (
        kind
        for kind, sample in samples.items()
        if len(pre_tokenizer.pre_tokenize_str(sample + character)) == 1
    )
    return next(matches, SPACE)


class ByteBpe:
    """Tokenizer loaded from a `tokenizers` JSON file. Cached properties are initialized lazily in each process.

    Special tokens in the text map to their ids, matching the library's default, and no extra tokens are added.
    Raises `ValueError` for unsupported configurations, such as a tokenizer with a normalizer.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_bytes()
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        model = config["model"]
        added_tokens = config["added_tokens"]
        if (
            (pre_tokenizer.get("type"), model.get("type", "BPE"))
            != ("ByteLevel", "BPE")
            or config["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(
                model.get(option)
                for option in (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                )
            )
            or any(
                token[option]
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip")
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
        special_tokens = {
            token["id"]: token["content"].encode() for token in added_tokens
        }
        self._specials = sorted(special_tokens.values(), key=len, reverse=True)
        id_to_token = {
            token_id: token for token, token_id in model["vocab"].items()
        } | special_tokens
        self.vocabulary_size = max(id_to_token) + 1
        self.id_type = np.dtype("<u2" if self.vocabulary_size <= 1 << 16 else "<u4")
        self._token_bytes = np.array(
            [
                len(id_to_token.get(token_id, ""))
                for token_id in range(self.vocabulary_size)
            ]
        )

    def pre_tokens(self, texts: Strings) -> tuple[Strings, np.ndarray]:
        """Split the texts into pre-tokens and special tokens, and return them with per-text offsets."""
        special_spans = [
            match.span()
            for match in self._special_pattern.finditer(texts.data.tobytes())
        ]
        return split_matches(texts, self._classes, special_spans)

    def merge(self, pre_tokens: Strings) -> Strings:
        """Apply BPE merges and return the token ids of each pre-token, packed as `id_type`."""
        batches = (
            pre_tokens[chunk].as_text().to_pylist()
            for chunk in portions(pre_tokens.lengths, BYTES_PER_CALL)
        )
        encode = partial(
            self._merger.encode_batch_fast,
            is_pretokenized=True,
            add_special_tokens=False,
        )
        ids = np.fromiter(
            chain.from_iterable(encode([batch])[0].ids for batch in batches),
            self.id_type,
        )
        offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), pre_tokens.offsets
        )
        return Strings(ids.view(np.uint8), offsets * ids.itemsize)

    def encode(self, texts: Strings) -> Strings:
        """Return the token ids of each text, packed as `id_type`."""
        return self.cache.encode(*self.pre_tokens(texts))

    @cached_property
    def cache(self) -> IdCache:
        """Per-process cache of token ids, keyed by pre-token."""
        return IdCache(self.merge)

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if not hasattr(ByteBpe, name)
        }

    @cached_property
    def _merger(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _special_pattern(self) -> re.Pattern[bytes]:
        return re.compile(b"|".join(map(re.escape, self._specials)) or b"\xff")

    @cached_property
    def _classes(self) -> CharacterClasses:
        return CharacterClasses(_character_class)
