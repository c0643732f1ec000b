"""Detect near-duplicate documents with a Chosen Path similarity join on word shingles.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each document's shingle set
is embedded as a fixed number of MinHash tokens. All documents start in one bucket. Each bucket samples token positions
and assigns its documents to one child bucket per position, keyed by the token there. Small buckets are brute-forced,
as are buckets of near-duplicates that splitting no longer shrinks. Each run finds a pair with a known probability, and
runs are repeated until the target recall is reached. Every match is verified against the full texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from shelfwork.llm.bucket_join import BLOCK_ITEMS, JoinItems, hamming_limit
from shelfwork.llm.selection import filter_by_ids, seeded_uniform
from shelfwork.llm.strings import (
    Strings,
    expand,
    lengths_to_offsets,
    portions,
    factorize_rows,
    salted_hash,
    mix64,
)
from shelfwork.llm.tasks import Columns, with_computed_text_columns
from shelfwork.operators.counting import union_by_name
from shelfwork.sources.scratch import materialize, materialize_with_metric

# Each MinHash value contributes two bits to the sketch. The first `PATH_TOKENS` values also yield two-byte tokens.
NUM_MINHASHES = 256
PATH_TOKENS = 128
# Number of splits between bucket size checks. The first batch of runs assumes a depth of three strides.
STRIDE = 3
EXPECTED_DEPTH = 3 * STRIDE
# Batch sizes that bound temporary arrays: hashes per step, and shingles per matrix multiplication.
DRAWS_PER_STEP = 1 << 16
SHINGLES_PER_PRODUCT = 2048


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.99,
    bucket_limit: int = BLOCK_ITEMS,
    seed: int = 0,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Match and cluster documents whose word shingle sets have a Jaccard similarity of at least `threshold`.

    Returns one row per id: `class_id` (the lowest id in its connected component), `n_links` (number of direct matches,
    including exact duplicates), `kept` (whether the id equals `class_id`) and `n_rows` (input rows with that id).
    Pairs below the threshold never match. A pair exactly at the threshold is found with probability `recall` in the
    deepest buckets, and with higher probability elsewhere. Exact duplicates are always found.

    Words are split on ASCII whitespace and compared exactly. A text shorter than `shingle_words` forms a single
    shingle, and null or wordless texts match nothing. Rows with the same id are treated as one document, whose text
    is chosen by hash. Rows with a null id match nothing and collapse into one output row, marked `kept`. Empty input
    produces empty output, and other columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold must be in (0, 1] and the recall in (0, 1).")
    contents = docs.select(
        F.col(id_column).cast("long").alias("id"), F.col(text).alias("content")
    )
    schema = "bytes long, fingerprint binary, tokens binary, sketch binary"
    items = JoinItems(
        contents,
        with_computed_text_columns(
            contents, "content", schema, partial(_compute_signatures, shingle_words)
        ),
    )

    leaves, n_runs, depth = [], 0, EXPECTED_DEPTH
    while (required_runs := runs_needed(threshold, recall, depth)) > n_runs:
        new_leaves, new_depth = _split_buckets(
            items.representatives,
            range(n_runs, required_runs),
            threshold,
            bucket_limit,
            seed,
        )
        leaves = leaves + new_leaves
        n_runs = required_runs
        depth = max(depth, new_depth)

    postings = union_by_name(leaves)
    is_small = F.col("size") <= bucket_limit
    small_buckets = postings.filter(is_small).join(
        items.representatives.select("id", "sketch"), "id"
    )
    clusters = items.link(
        small_buckets,
        postings.filter(~is_small),
        Jaccard(threshold, shingle_words),
        bucket_limit,
    )
    is_root = F.col("id").eqNullSafe(F.col("root")).alias("kept")
    return clusters.select(
        F.col("id").alias(id_column),
        F.col("root").alias("class_id"),
        "n_links",
        is_root,
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame, clusters: DataFrame, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Deduplicate `docs` to one row per cluster found by `jaccard_join`, keeping all rows with a null id."""
    clusters = materialize(clusters.filter("NOT kept OR n_rows > 1"), "duplicates")
    unique_docs = filter_by_ids(docs, clusters.select(id_column), "anti")
    duplicate_id_docs = filter_by_ids(docs, clusters.filter("kept").select(id_column))
    canonical_row = F.min_by(F.struct("*"), F.xxhash64(text)).alias("row")
    return unique_docs.union(
        duplicate_id_docs.groupBy(F.col(id_column).alias("id"))
        .agg(canonical_row)
        .select("row.*")
    )


class Jaccard:
    """Exact Jaccard similarity check that compares the actual words rather than their hashes."""

    def __init__(self, threshold: float, shingle_words: int):
        self._threshold = threshold
        self._shingle_words = shingle_words
        # A MinHash value differs with probability `distance`. If it does, each of its two bits flips half of the time.
        distance = 1 - threshold
        self.max_distance = hamming_limit(
            NUM_MINHASHES * distance, NUM_MINHASHES * (1.5 * distance - distance**2)
        )

    def links(self, contents: pa.Array, left: slice, right: slice) -> np.ndarray:
        shingle_ids, doc_idx = self._holdings(contents)
        sizes = np.bincount(doc_idx)
        is_shared = np.bincount(shingle_ids) > 1
        col_idx = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
        doc_idx = doc_idx[is_shared[shingle_ids]]
        intersection = np.zeros((left.stop - left.start, right.stop - right.start))
        for start in range(0, is_shared.sum(), SHINGLES_PER_PRODUCT):
            chunk = slice(
                *np.searchsorted(col_idx, [start, start + SHINGLES_PER_PRODUCT])
            )
            incidence = np.zeros(
                (len(contents), col_idx[chunk][-1] - start + 1), np.float32
            )
            incidence[doc_idx[chunk], col_idx[chunk] - start] = 1
            intersection += incidence[left] @ incidence[right].T
        return (
            intersection / (sizes[left, None] + sizes[right] - intersection)
            >= self._threshold
        )

    def core(self, contents: pa.Array, sample: slice, members: slice) -> np.ndarray:
        """Return a mask of the members close enough to the centroid that they are guaranteed to match each other.

        The centroid is the set of shingles found in most of the sample. The intersection of two sets includes the
        centroid minus the shingles either lacks, and their union is at most the centroid plus the extra shingles of
        both. They therefore match if each deviates by no more than half of what the threshold allows.
        """
        shingle_ids, doc_idx = self._holdings(contents)
        in_centroid = 2 * np.bincount(shingle_ids, doc_idx < sample.stop) > sample.stop
        overlap = np.bincount(doc_idx, in_centroid[shingle_ids])[members]
        missing = in_centroid.sum() - overlap
        extra = np.bincount(doc_idx)[members] - overlap
        return (
            missing + self._threshold * extra
            < (1 - self._threshold) / 2 * in_centroid.sum() - 1e-6
        )

    def _holdings(self, contents: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (shingle id, document index) pairs as two parallel arrays."""
        words, offsets = Strings.of(contents).words()
        counts, columns = _shingles(
            words.distinct()[1] + 1, offsets, self._shingle_words
        )
        shingle_ids = factorize_rows(np.column_stack(list(columns))).astype(np.int64)
        packed_pairs = np.sort(
            shingle_ids << 32 | np.repeat(np.arange(len(contents)), counts)
        )
        packed_pairs = packed_pairs[
            np.append(True, packed_pairs[1:] != packed_pairs[:-1])
        ]
        return packed_pairs >> 32, packed_pairs & 0xFFFFFFFF


def runs_needed(threshold: float, recall: float, depth: int) -> int:
    """Return the runs needed for a pair at the threshold to share a bucket at `depth` with probability `recall`."""
    extra_prob, n_positions = math.modf(1 / threshold)
    survival_prob = 1.0
    for _ in range(depth):
        miss_prob = 1 - threshold * survival_prob
        survival_prob = 1 - miss_prob**n_positions * (
            1 - extra_prob + extra_prob * miss_prob
        )
    return (
        1
        if survival_prob >= recall
        else math.ceil(math.log(1 - recall) / math.log(1 - survival_prob))
    )


def _split_buckets(
    signatures: DataFrame, runs: range, threshold: float, limit: int, seed: int
) -> tuple[list[DataFrame], int]:
    """Split buckets until each is small or stops halving. Return the leaves (`bucket`, `id`, `size`) and final depth.

    Singleton buckets are dropped. Only buckets that at least halved are split again, so the depth is logarithmic.
    """
    tokens = signatures.select("id", "tokens")
    roots = F.array(*(F.xxhash64(F.lit(seed), F.lit(run)) for run in runs))
    frontier = tokens.select(
        "*", F.explode(roots).alias("bucket"), F.lit(None).cast("long").alias("size")
    )
    leaves = []
    while True:
        for _ in range(STRIDE):
            frontier = _child_buckets(frontier, threshold)
        sizes = frontier.groupBy("bucket").agg(
            F.count("*").alias("size"), F.max("size").alias("parent_size")
        )
        is_leaf = (
            f"size <= {limit:d} OR coalesce(2 * size > parent_size, false) AS is_leaf"
        )
        sizes, n_to_split = materialize_with_metric(
            sizes.filter("size > 1").selectExpr("bucket", "size", is_leaf),
            "bucket_sizes",
            "count_if(NOT is_leaf)",
        )
        postings = materialize(
            frontier.select("bucket", "id").join(sizes, "bucket"), "buckets"
        )
        leaves.append(postings.filter("is_leaf").drop("is_leaf"))
        if not n_to_split:
            return leaves, STRIDE * len(leaves)
        frontier = postings.filter("NOT is_leaf").drop("is_leaf")
        tokens = materialize(
            filter_by_ids(tokens, frontier.select("id").distinct()), "tokens"
        )
        frontier = frontier.join(tokens, "id")


def _child_buckets(postings: DataFrame, threshold: float) -> DataFrame:
    """Assign each posting to one child bucket per sampled token position.

    Each bucket samples `1 / threshold` positions on average, so a pair at the threshold is expected to share one child.
    """
    n_samples = F.floor(1 / threshold + seeded_uniform(0, "bucket"))
    position = F.pmod(F.xxhash64("bucket", "sample"), F.lit(PATH_TOKENS)).cast("int")
    token = F.substr("tokens", 2 * position + 1, F.lit(2))
    sampled = postings.withColumn("sample", F.explode(F.sequence(F.lit(1), n_samples)))
    return sampled.withColumn("bucket", F.xxhash64("bucket", "sample", token)).drop(
        "sample"
    )


def _shingles(
    words: np.ndarray, offsets: np.ndarray, shingle_words: int
) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """Return the shingle count per text and one word array per shingle position, zero-padded for short texts."""
    n_words = np.diff(offsets)
    counts = np.maximum(n_words - shingle_words + 1, n_words > 0)
    doc_idx, positions = expand(counts)
    starts = offsets[doc_idx] + positions
    doc_lengths = n_words[doc_idx]
    return counts, (
        words.take(starts + shift, mode="clip") * (shift < doc_lengths)
        for shift in range(shingle_words)
    )


def _compute_signatures(shingle_words: int, texts: Strings) -> Columns:
    words, offsets = texts.words()
    counts, columns = _shingles(words.hashes(), offsets, shingle_words)
    hashes = np.zeros(counts.sum(), np.uint64)
    for column in columns:
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + column
    hashes = mix64(hashes)

    minhashes = _compute_minhashes(hashes, counts)
    tokens = (minhashes[:, :PATH_TOKENS] >> 2).astype(np.uint16)
    sketches = np.packbits(np.hstack([minhashes & 1 > 0, minhashes & 2 > 0]), axis=1)
    bounds = lengths_to_offsets(counts).tolist()
    fingerprints = [
        xxh3_128_digest(hashes[start:stop]) if start < stop else None
        for start, stop in pairwise(bounds)
    ]
    return (
        texts.lengths,
        fingerprints,
        Strings.of_rows(tokens).as_binary(),
        Strings.of_rows(sketches).as_binary(),
    )


def _compute_minhashes(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute `NUM_MINHASHES` values per set, in time linear in the set size (Dahlgaard, Knudsen and Thorup, 2017).

    Each round hashes every shingle into one bin. A bin keeps the minimum hash from the earliest round that hits it.
    Large sets fill all their bins in one round, while small sets need further rounds until no bin is empty.
    """
    sentinel = np.iinfo(np.uint64).max
    minhashes = np.full((len(counts), NUM_MINHASHES), sentinel)
    starts = lengths_to_offsets(counts)
    rounds_done = np.zeros(len(counts), np.int64)
    unfilled = np.flatnonzero(counts)
    while len(unfilled):
        n_rounds = -(-4 * NUM_MINHASHES // counts[unfilled])
        unfilled_idx, round_offsets = expand(n_rounds)
        set_ids = unfilled[unfilled_idx]
        round_ids = (rounds_done[set_ids] + round_offsets).astype(np.uint64)
        for chunk in portions(counts[set_ids], DRAWS_PER_STEP):
            row_idx, positions = expand(counts[set_ids[chunk]])
            chunk_set_ids = set_ids[chunk][row_idx]
            chunk_round_ids = round_ids[chunk][row_idx]
            values = salted_hash(
                hashes[starts[chunk_set_ids] + positions], chunk_round_ids
            )
            bins = chunk_set_ids * NUM_MINHASHES + (
                values.view(np.int64) & (NUM_MINHASHES - 1)
            )
            np.minimum.at(
                minhashes.reshape(-1), bins, chunk_round_ids << 44 | values >> 20
            )
        rounds_done[unfilled] += n_rounds
        unfilled = unfilled[(minhashes[unfilled] == sentinel).any(axis=1)]
    return minhashes
