"""Exact token counts using a two-tier map-side lookup.

A text's token count is the sum of its pre-tokens' token counts. Frequent pre-tokens are looked up in a compact
hash table that is broadcast to all workers. The rest are encoded through a per-worker cache. Neither texts
nor pre-tokens are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.llm.byte_bpe import ByteBpe
from shelfwork.llm.selection import bounded_sample, random_excerpt
from shelfwork.llm.string_table import MAX_KEY_BYTES, StringTable, pack_keys
from shelfwork.llm.strings import Strings, lengths_to_offsets
from shelfwork.llm.tasks import iter_text_chunks, with_computed_text_columns

# Length in characters of the excerpts sampled to build the lookup table.
EXCERPT_LENGTH = 1024


class TokenLengthTable:
    """Lookup table of token counts for the most frequent pre-tokens in `texts`. Uses about 40 bytes per entry."""

    def __init__(self, tokenizer: ByteBpe, texts: pa.Array, size: int):
        counts = pa.chunked_array(
            self._short_pre_tokens(tokenizer, texts), pa.large_binary()
        ).value_counts()
        frequent = Strings.of(
            counts.sort("descending", by="counts")[:size].field("values")
        )
        self._table = StringTable(max(len(frequent), 1))
        self._table.add(pack_keys(frequent))
        # The trailing 0 is the sentinel for pre-tokens missing from the table.
        self._lengths = np.append(
            tokenizer.merge(frequent).lengths // tokenizer.id_type.itemsize, 0
        ).astype(np.uint8)

    def lengths(self, pre_tokens: Strings) -> np.ndarray:
        """Return the token count of each pre-token, or 0 if it is not in the table."""
        return self._lengths[self._table.find(pack_keys(pre_tokens))]

    @staticmethod
    def _short_pre_tokens(tokenizer: ByteBpe, texts: pa.Array) -> Iterator[pa.Array]:
        for _, chunk in iter_text_chunks(texts):
            pre_tokens, _ = tokenizer.pre_tokens(chunk)
            yield pre_tokens.as_binary().filter(pre_tokens.lengths <= MAX_KEY_BYTES)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    text: str = "text",
    table_size: int = 65_536,
    sample_size: int = 8192,
) -> DataFrame:
    """Add `n_bytes` and `n_tokens` for each text, using the byte-level BPE tokenizer at `tokenizer_path`.

    The broadcast table holds the `table_size` most frequent pre-tokens from at most `sample_size` excerpts. These
    limits only affect which tier serves a lookup; the counts are always exact.

    Null text is treated as empty, so both counts are 0. Texts are never truncated, duplicate rows are each
    counted, empty input produces empty output, and existing columns with the output names are overwritten.
    """
    tokenizer = ByteBpe(tokenizer_path)
    excerpts = docs.select(
        F.make_valid_utf8(random_excerpt(F.col(text), EXCERPT_LENGTH)).alias("excerpt")
    )
    sample = pa.array(
        [row.excerpt for row in bounded_sample(excerpts, sample_size).collect()],
        pa.string(),
    )
    # Workers retain a broadcast value while their tasks use it, so the tokenizer's cache persists across tasks.
    tiers_bc = docs.sparkSession.sparkContext.broadcast(
        (TokenLengthTable(tokenizer, sample, table_size), tokenizer)
    )
    return with_computed_text_columns(
        docs,
        text,
        "n_bytes long, n_tokens long",
        lambda texts: _count_bytes_and_tokens(texts, *tiers_bc.value),
    )


def _count_bytes_and_tokens(
    texts: Strings, table: TokenLengthTable, tokenizer: ByteBpe
) -> tuple[np.ndarray, np.ndarray]:
    pre_tokens, offsets = tokenizer.pre_tokens(texts)
    distinct, codes = pre_tokens.distinct()
    lengths = table.lengths(distinct).astype(np.int64)
    misses = np.flatnonzero(lengths == 0)
    lengths[misses] = (
        tokenizer.cache.ids(distinct.take(misses)).lengths // tokenizer.id_type.itemsize
    )
    return texts.lengths, np.diff(lengths_to_offsets(lengths[codes])[offsets])
