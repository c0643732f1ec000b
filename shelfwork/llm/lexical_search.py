"""Exact BM25 ranking of all documents against many query items, using dense matrix multiplication.

A score is an integer sum over an item's terms: the term's weight times its impact in the document. A tile of items
has few distinct terms, so its weights and the impacts of a document tile form small dense matrices over that local
vocabulary, which BLAS multiplies. float64 represents integers below 2^53 exactly. The terms are split into chunks
whose sums stay below that limit in any summation order, and the per-chunk results are accumulated as integers.

Each task keeps its local top-k documents per item, and only those are shuffled. Items are broadcast in size-bounded
blocks. Each block scans the documents twice: once for term statistics and once for scoring.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.llm.strings import Strings, expand, portions
from shelfwork.llm.tasks import ROW_BYTES, Columns, map_batches, iter_text_chunks
from shelfwork.operators.counting import union_by_name
from shelfwork.operators.ordering import top_per_group
from shelfwork.sources.scratch import materialize, materialize_with_metric

# Fixed-point scale of term impacts, and their upper bound.
IMPACT_SCALE = 1_000_000
# float64 represents all integers below this exactly.
FLOAT64_EXACT_LIMIT = 1 << 53

# Lowercases A-Z and maps non-alphanumeric ASCII to spaces.
_CASE_FOLD_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in range(256)
).translate(bytes.maketrans(ascii_uppercase.encode(), ascii_lowercase.encode()))


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: term frequency saturation (k1, in tenths) and length normalization (b, in percent)."""

    k1_tenths: int = 8
    b_percent: int = 90

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError("k1 must not be negative, and b must be a percentage.")

    def weights(self, n_docs: int, doc_freqs: np.ndarray) -> np.ndarray:
        """Return each term's inverse document frequency, scaled by 1000 and rounded down."""
        return np.array(
            [
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                for df in doc_freqs.tolist()
            ]
        )

    def length_factors(
        self, n_docs: int, n_terms: int, lengths: np.ndarray
    ) -> np.ndarray:
        """Return length normalization factors, in percent.

        Uses Python integers because the intermediate product can overflow 64 bits on a large corpus.
        """
        relative_lengths = (
            lengths.astype(object) * (self.b_percent * n_docs) // max(n_terms, 1)
        )
        return 100 - self.b_percent + relative_lengths.astype(np.int64)

    def impacts(self, term_freqs: np.ndarray, length_factors: np.ndarray) -> np.ndarray:
        return (
            1000
            * IMPACT_SCALE
            * term_freqs
            // (1000 * term_freqs + self.k1_tenths * length_factors)
        )


@dataclass(frozen=True)
class TilingConfig:
    """Matrix tile dimensions and the maximum size in bytes of each broadcast block of items.

    These settings do not affect results. A block exceeds `block_bytes` only if a single item does.
    """

    items: int = 64
    terms: int = 2048
    documents: int = 512
    block_bytes: int = 16 << 20


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    limit: int = 10,
    scoring: Bm25 = Bm25(),
    tiling: TilingConfig = TilingConfig(),
    doc_id: str = "doc_id",
    item_id: str = "item_id",
    text: str = "text",
    item_text: str = "text",
) -> DataFrame:
    """Return the top `limit` documents per item: item id, 1-based `rank`, document id and a positive `score`.

    Texts are tokenized in full into runs of digits, letters and non-ASCII characters, with A-Z lowercased. An item's
    terms are deduplicated. Corpus statistics cover every document with at least one term. Ties are broken by
    ascending document id.

    Null text has no terms, so such an item produces no rows and such a document never matches. Item rows with the same
    id, including null, are merged into one item with all their terms. Document rows with the same id are scored
    separately, and those with a null id are dropped. If either input is empty, so is the result. Other columns are
    ignored.
    """
    corpus = docs.select(
        F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text")
    ).filter("doc IS NOT NULL")
    queries = items.select(
        F.col(item_id).alias("item"), F.col(item_text).alias("text")
    ).distinct()
    ranked = union_by_name(
        _rank_block(corpus, block, limit, scoring, tiling)
        for block in _blocks(queries, tiling.block_bytes)
    )
    return ranked.select(
        F.col("item").alias(item_id), "rank", F.col("doc").alias(doc_id), "score"
    )


@dataclass(frozen=True)
class TermCounts:
    """Text `lengths` in terms, and sparse `counts` of in-vocabulary terms sorted by row and then term."""

    lengths: np.ndarray
    rows: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: Strings, vocabulary: pa.Array) -> TermCounts:
        terms, offsets = extract_terms(texts)
        term_ids = pc.index_in(terms.as_binary(), vocabulary).fill_null(-1).to_numpy()
        lengths = np.diff(offsets)
        in_vocabulary = term_ids >= 0
        rows = np.repeat(np.arange(len(texts)), lengths)
        pairs, counts = np.unique(
            rows[in_vocabulary] << 32 | term_ids[in_vocabulary], return_counts=True
        )
        return cls(lengths, pairs >> 32, pairs & 0xFFFFFFFF, counts)


@dataclass(frozen=True)
class ItemTile:
    """A sparse item-term matrix for a contiguous range of `items` over their local vocabulary, `terms`.

    Entries are sorted by `places`, their indices into that vocabulary.
    """

    items: range
    terms: np.ndarray
    weights: np.ndarray
    rows: np.ndarray
    places: np.ndarray

    def scores(
        self,
        terms: np.ndarray,
        columns: np.ndarray,
        impacts: np.ndarray,
        tiling: TilingConfig,
    ) -> np.ndarray:
        """Return the item-by-document score matrix for a document tile.

        `terms`, `columns` (document indices) and `impacts` are parallel arrays of postings, sorted by term.
        """
        starts = np.searchsorted(terms, self.terms)
        stops = np.searchsorted(terms, self.terms, "right")
        scores = np.zeros((len(self.items), columns.max() + 1), np.int64)
        for chunk in split_exact_chunks(self.weights, tiling.terms):
            term_indices, offsets = expand(stops[chunk] - starts[chunk])
            posting_indices = starts[chunk][term_indices] + offsets
            impact_matrix = np.zeros((chunk.stop - chunk.start, scores.shape[1]))
            impact_matrix[term_indices, columns[posting_indices]] = impacts[
                posting_indices
            ]

            entries = slice(*np.searchsorted(self.places, [chunk.start, chunk.stop]))
            weight_matrix = np.zeros((len(self.items), len(impact_matrix)))
            weight_matrix[self.rows[entries], self.places[entries] - chunk.start] = (
                self.weights[self.places[entries]]
            )
            scores += (weight_matrix @ impact_matrix).astype(np.int64)
        return scores


class TopKDocuments:
    """Running top-k `scores` and document `ids` per item, highest score first. Empty slots have a score of 0."""

    def __init__(self, items: int, limit: int):
        self.scores, self.ids = np.zeros((2, items, limit), np.int64)

    def offer(self, items: range, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        """Merge a tile into the top k. Ties at the cutoff are broken by id, so tile order does not matter."""
        item_slice = slice(items.start, items.stop)
        limit = self.scores.shape[1]
        thresholds = np.maximum(self.scores[item_slice, -1], 1)
        if scores.shape[1] > limit:
            thresholds = np.maximum(
                thresholds, np.partition(scores, -limit, axis=1)[:, -limit]
            )
        rows, columns = np.nonzero(scores >= thresholds[:, None])
        candidate_scores = np.append(scores[rows, columns], self.scores[item_slice])
        doc_ids = np.append(doc_ids[columns], self.ids[item_slice])
        rows = np.append(rows, np.repeat(np.arange(len(items)), limit))
        order = np.lexsort((doc_ids, -candidate_scores, rows))
        top_indices = order[expand(np.bincount(rows))[1] < limit].reshape(-1, limit)
        self.scores[item_slice], self.ids[item_slice] = (
            candidate_scores[top_indices],
            doc_ids[top_indices],
        )


def extract_terms(texts: Strings) -> tuple[Strings, np.ndarray]:
    """Tokenize the texts and return the flattened terms with per-text offsets."""
    return Strings(
        np.frombuffer(texts.data.tobytes().translate(_CASE_FOLD_TABLE), np.uint8),
        texts.offsets,
    ).words()


def split_exact_chunks(weights: np.ndarray, max_terms: int) -> Iterator[slice]:
    """Split terms into chunks of at most `max_terms` whose scores always stay below `FLOAT64_EXACT_LIMIT`."""
    max_weight_sum = (FLOAT64_EXACT_LIMIT - 1) // IMPACT_SCALE
    return portions(np.maximum(weights, max_weight_sum // max_terms), max_weight_sum)


def _blocks(items: DataFrame, block_bytes: int) -> Iterator[DataFrame]:
    """Hash-partition items into blocks by id, recursively splitting any block larger than `block_bytes`."""
    metrics = f"struct(sum({ROW_BYTES} + coalesce(octet_length(text), 0)), min(xxhash64(item)) < max(xxhash64(item)))"
    pending = [(items, 0)]
    while pending:
        block, depth = pending.pop()
        block, (n_bytes, is_splittable) = materialize_with_metric(
            block, "items", metrics
        )
        if not is_splittable or n_bytes <= block_bytes:
            yield block
            continue
        n_buckets = math.ceil(1.25 * n_bytes / block_bytes)
        bucket = F.pmod(F.xxhash64("item", F.lit(depth)), F.lit(n_buckets))
        pending += [
            (block.filter(bucket == bucket_id), depth + 1)
            for bucket_id in range(n_buckets)
        ]


def _rank_block(
    corpus: DataFrame, block: DataFrame, limit: int, scoring: Bm25, tiling: TilingConfig
) -> DataFrame:
    """Rank one block, materializing the result so its broadcast can be destroyed before the next is created."""
    item_ids, vocabulary, entries = _item_terms(block.toArrow())
    n_docs, n_terms, doc_freqs = _compute_corpus_stats(corpus, vocabulary)
    tiles = list(
        _build_item_tiles(
            len(item_ids), entries, scoring.weights(n_docs, doc_freqs), tiling.items
        )
    )
    block_broadcast = corpus.sparkSession.sparkContext.broadcast(
        (item_ids, vocabulary, tiles)
    )

    def rank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        local_item_ids, local_vocabulary, item_tiles = block_broadcast.value
        top_k = TopKDocuments(len(local_item_ids), limit)
        for batch in batches:
            for rows, chunk in iter_text_chunks(batch["text"]):
                postings = TermCounts.of(chunk, local_vocabulary)
                doc_ids = batch["doc"].to_numpy()[rows]
                norms = scoring.length_factors(n_docs, n_terms, postings.lengths)[
                    postings.rows
                ]
                for start, *doc_tile in _build_document_tiles(
                    postings, scoring.impacts(postings.counts, norms), tiling
                ):
                    for item_tile in item_tiles:
                        top_k.offer(
                            item_tile.items,
                            item_tile.scores(*doc_tile, tiling),
                            doc_ids[start:],
                        )
        is_match = top_k.scores > 0
        yield local_item_ids.take(np.nonzero(is_match)[0]), top_k.ids[
            is_match
        ], top_k.scores[is_match]

    schema = (
        f"item {block.schema['item'].dataType.simpleString()}, doc long, score long"
    )
    candidates = map_batches(corpus, schema, rank_partition)
    ranked = materialize(
        top_per_group(candidates, "item", [F.desc("score"), "doc"], limit), "ranked"
    )
    block_broadcast.destroy()
    return ranked


def _item_terms(items: pa.Table) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """Return a block's distinct item ids, its vocabulary, and sorted (item index, term id) pairs packed as int64."""
    item_ids = items["item"].combine_chunks().dictionary_encode(null_encoding="encode")
    terms, offsets = extract_terms(Strings.of(items["text"].combine_chunks()))
    vocabulary, term_ids = terms.distinct()
    item_indices = np.repeat(
        item_ids.indices.to_numpy().astype(np.int64), np.diff(offsets)
    )
    return (
        item_ids.dictionary,
        vocabulary.as_binary(),
        np.unique(item_indices << 32 | term_ids),
    )


def _build_item_tiles(
    n_items: int, entries: np.ndarray, weights: np.ndarray, tile_size: int
) -> Iterator[ItemTile]:
    for start in range(0, n_items, tile_size):
        pairs = entries[
            slice(*np.searchsorted(entries, [start << 32, (start + tile_size) << 32]))
        ]
        terms, term_indices = np.unique(pairs & 0xFFFFFFFF, return_inverse=True)
        order = np.argsort(term_indices)
        items = range(start, min(start + tile_size, n_items))
        yield ItemTile(
            items,
            terms,
            weights[terms].astype(np.int64),
            (pairs[order] >> 32) - start,
            term_indices[order],
        )


def _build_document_tiles(
    postings: TermCounts, impacts: np.ndarray, tiling: TilingConfig
) -> Iterator[tuple]:
    """Yield (first row, terms, columns, impacts) for each non-empty document tile, with postings sorted by term."""
    for first_row in range(0, len(postings.lengths), tiling.documents):
        start, stop = np.searchsorted(
            postings.rows, [first_row, first_row + tiling.documents]
        )
        if start < stop:
            order = start + np.argsort(postings.terms[start:stop])
            yield first_row, postings.terms[order], postings.rows[
                order
            ] - first_row, impacts[order]


def _compute_corpus_stats(
    corpus: DataFrame, vocabulary: pa.Array
) -> tuple[int, int, np.ndarray]:
    """Return the number of documents with terms, the total term count, and the vocabulary's document frequencies."""
    vocab_broadcast = corpus.sparkSession.sparkContext.broadcast(vocabulary)
    vocab_size = len(vocabulary)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums = np.zeros(vocab_size + 2, np.int64)
        for batch in batches:
            for _, chunk in iter_text_chunks(batch["text"]):
                postings = TermCounts.of(chunk, vocab_broadcast.value)
                sums[:vocab_size] += np.bincount(postings.terms, minlength=vocab_size)
                sums[vocab_size:] += (
                    np.count_nonzero(postings.lengths),
                    postings.lengths.sum(),
                )
        yield np.flatnonzero(sums), sums[sums > 0]

    stats = (
        map_batches(corpus.select("text"), "number long, n long", count_partition)
        .groupBy("number")
        .sum("n")
        .toArrow()
    )
    vocab_broadcast.destroy()
    totals = np.zeros(vocab_size + 2, np.int64)
    totals[stats.column(0).to_numpy()] = stats.column(1).to_numpy()
    return int(totals[vocab_size]), int(totals[vocab_size + 1]), totals[:vocab_size]
