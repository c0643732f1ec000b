"""A similarity join on the Jaccard index of character trigrams.

MinHash LSH puts likely matches in the same bucket (Broder, "On the Resemblance and Containment of
Documents", 1997). That is the only step that can produce false negatives. The others are exact:

- Bucket entries are shuffled once and compared within each partition.
- An oversized bucket, such as a long series with one title pattern, is split by prefix filtering on each text's rarest
  trigrams (Chaudhuri, Ganti and Kaushik, "A Primitive Operator for Similarity Joins in Data Cleaning", 2006).
- Entries carry 128-bit bitmaps of their trigram sets, and pairs whose Hamming distance rules out a match
  are pruned (Sandes, Teodoro and Melo, "Bitmap Filter", 2017).
- The remaining candidates are verified by computing the exact similarity of the full texts.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwork.operators.counting import union_by_name
from shelfwork.operators.joins import fan_out_join, lookup_join
from shelfwork.sources.scratch import materialize, materialize_with_metric

# False negative rate for a pair exactly at the threshold. It drops quickly for more similar pairs.
MISS_RATE = 0.005
# LSH bands are made as selective as possible without exceeding this many bands.
MAX_BANDS = 40
# A bucket is oversized if it holds more than this many texts from each side. Any other bucket needs
# at most this many comparisons per text.
CROWD = 256
# Target number of (text, bucket) entries that a task generates and later holds in memory.
ENTRIES_PER_TASK = 1 << 21
# Expected occurrences, in the skew detection sample, of a bucket large enough to fill a task.
SAMPLED_ENTRIES = 128

_TEXT_KEY = ["id", "is_left"]
# Columns holding the two 64-bit words of the trigram bitmap.
_OUTLINE = ["low", "high"]


def find_similar_texts(
    left: DataFrame, right: DataFrame, threshold: float, bucket_limit: int = CROWD
) -> DataFrame:
    """Return pairs (`left_id`, `left_text`, `right_id`, `right_text`) with a `similarity` of at least `threshold`.

    Both inputs must have a unique `id` and a `text`. Texts shorter than three characters never match.
    """
    combined = union_by_name(
        [
            left.selectExpr("*", "true AS is_left"),
            right.selectExpr("*", "false AS is_left"),
        ]
    )
    texts, num_texts = materialize_with_metric(
        combined.filter("length(text) >= 3"), "texts"
    )
    num_bands, band_size = choose_lsh_bands(threshold)

    def assign_buckets(rows: DataFrame) -> DataFrame:
        signatures = rows.select(
            *_TEXT_KEY, _minhash_signature("text", num_bands, band_size).alias("it")
        ).select(*_TEXT_KEY, "it.*")
        return signatures.selectExpr(
            *_TEXT_KEY, "size", *_OUTLINE, "explode_outer(buckets) AS bucket"
        )

    num_partitions = _tasks(texts, num_texts * num_bands)
    skewed_buckets = _find_skewed_buckets(
        assign_buckets(_sample_entries(texts)), num_texts
    )
    pairs, oversized, num_oversized = _compare_within_buckets(
        assign_buckets(texts.repartition(num_partitions, "id")),
        num_partitions,
        skewed_buckets,
        threshold,
        bucket_limit,
    )
    if num_oversized:
        rebucketed, num_entries = materialize_with_metric(
            _split_by_rare_trigrams(oversized, texts, threshold), "split-buckets"
        )
        skewed_buckets = _find_skewed_buckets(_sample_entries(rebucketed), num_entries)
        extra_pairs, oversized, num_oversized = _compare_within_buckets(
            rebucketed,
            _tasks(rebucketed, num_entries),
            skewed_buckets,
            threshold,
            bucket_limit,
        )
        pairs = pairs.union(extra_pairs)
    if num_oversized:
        hamming_sql = " + ".join(
            f"bit_count(left_{word} ^ right_{word})" for word in _OUTLINE
        )
        bitmap_filter = f"{hamming_sql} <= {_max_difference_ratio(threshold)!r}D * (left_size + right_size)"
        pairs = pairs.union(
            fan_out_join(*_split_left_right(oversized), "bucket", both=True)
            .filter(bitmap_filter)
            .select(pairs.columns)
        )

    pairs = pairs.distinct()
    for join_key, side_texts in zip(("left_id", "right_id"), _split_left_right(texts)):
        pairs = lookup_join(pairs, side_texts, join_key)
    # Exploding a one-element array blocks filter pushdown into the join, which would compute the similarity twice.
    scored_pairs = pairs.selectExpr(
        "*", f"explode({_jaccard_sql('left_text', 'right_text')}) AS similarity"
    )
    return scored_pairs.filter(f"similarity >= {threshold}D")


def choose_lsh_bands(threshold: float) -> tuple[int, int]:
    """Return the number of bands and hashes per band that keep the false negative rate within `MISS_RATE`."""
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie between 0 and 1")

    def count_required_bands(band_size: int) -> int:
        return math.ceil(math.log(MISS_RATE) / math.log1p(-(threshold**band_size)))

    band_size = max(
        (size for size in range(1, 17) if count_required_bands(size) <= MAX_BANDS),
        default=1,
    )
    return count_required_bands(band_size), band_size


def _tasks(rows: DataFrame, num_entries: int) -> int:
    return max(
        math.ceil(num_entries / ENTRIES_PER_TASK),
        rows.sparkSession.sparkContext.defaultParallelism,
    )


def _sample_entries(rows: DataFrame) -> DataFrame:
    return rows.sample(min(SAMPLED_ENTRIES / ENTRIES_PER_TASK, 1.0), seed=0)


def _find_skewed_buckets(sample: DataFrame, max_possible_size: int) -> list[int]:
    """Return the buckets estimated to fill at least half a task. There are at most about two per task."""
    if max_possible_size <= ENTRIES_PER_TASK // 2:
        return []
    return [
        row.bucket
        for row in sample.groupBy("bucket")
        .count()
        .filter(f"count > {SAMPLED_ENTRIES // 2}")
        .collect()
    ]


def _max_difference_ratio(threshold: float) -> float:
    """Return the maximum symmetric difference of two matching sets, as a fraction of their summed sizes.

    The Hamming distance between their bitmaps never exceeds that difference.
    """
    return (1 - threshold) / (1 + threshold) + 1e-9


def _compare_within_buckets(
    entries: DataFrame,
    num_partitions: int,
    skewed_buckets: list[int],
    threshold: float,
    bucket_limit: int,
) -> tuple[DataFrame, DataFrame, int]:
    """Return the pairs that pass the bitmap filter, the uncompared entries of oversized buckets, and their count.

    Entries of `skewed_buckets` are salted across all partitions and treated as oversized.
    """
    max_ratio = _max_difference_ratio(threshold)
    bitmap_columns = _OUTLINE

    def compare_partition(batches):
        batches = list(batches)
        if not batches:
            return
        rows = pa.Table.from_batches(batches).combine_chunks()
        buckets = rows["bucket"].to_numpy()
        is_left = rows["is_left"].to_numpy()
        # Replace the bucket's lowest bit with the join side, which can only add candidates. Right entries sort first.
        order = np.argsort(buckets & ~1 | is_left)
        is_skewed = np.isin(buckets, skewed_buckets)
        order = order[~is_skewed[order]]
        bucket_starts = np.flatnonzero(np.diff(buckets[order] >> 1, prepend=1 << 62))
        bucket_sizes = np.diff(bucket_starts, append=len(order))
        left_counts = np.add.reduceat(is_left[order], bucket_starts, dtype=np.int64)
        build_sizes = np.repeat(
            np.minimum(left_counts, bucket_sizes - left_counts), bucket_sizes
        )

        oversized = rows.take(
            np.r_[np.flatnonzero(is_skewed), order[build_sizes > bucket_limit]]
        )
        yield from oversized.append_column(
            "partner", pa.nulls(len(oversized), rows["id"].type)
        ).to_batches()

        # Each entry on a bucket's larger (probe) side iterates over the smaller (build) side.
        # Probes with the most comparisons sort first.
        build_is_left = 2 * left_counts < bucket_sizes
        probes = np.flatnonzero(
            (np.repeat(build_is_left, bucket_sizes) != is_left[order])
            & (0 < build_sizes)
            & (build_sizes <= bucket_limit)
        )
        probes = probes[np.argsort(-build_sizes[probes], kind="stable")]
        build_starts = np.repeat(
            bucket_starts + build_is_left * (bucket_sizes - left_counts), bucket_sizes
        )[probes]
        tolerance, low, high = max_ratio * rows["size"].to_numpy()[order], *(
            rows[word].to_numpy()[order] for word in bitmap_columns
        )
        low = low.view(np.uint64)
        high = high.view(np.uint64)
        probe_tolerance = tolerance[probes]
        probe_low = low[probes]
        probe_high = high[probes]
        for step, num_active in enumerate(
            len(probes) - np.cumsum(np.bincount(build_sizes[probes]))[:-1]
        ):
            build_idx = build_starts[:num_active] + step
            distances = np.bitwise_count(
                probe_low[:num_active] ^ low[build_idx]
            ) + np.bitwise_count(probe_high[:num_active] ^ high[build_idx])
            matches = np.flatnonzero(
                distances <= probe_tolerance[:num_active] + tolerance[build_idx]
            )
            right_ids, left_ids = (
                rows["id"].take(order[idx])
                for idx in np.sort([probes[matches], build_idx[matches]], axis=0)
            )
            null_columns = {
                column.name: pa.nulls(len(matches), column.type)
                for column in rows.schema
            }
            yield from pa.table(
                null_columns | {"id": left_ids, "partner": right_ids}
            ).to_batches()

    partitioned = entries.repartition(
        num_partitions,
        "bucket",
        F.when(F.col("bucket").isin(skewed_buckets), F.col("id")),
    )
    compared = partitioned.mapInArrow(
        compare_partition,
        entries.withColumn("partner", F.col("id")).schema.toNullable(),
    )
    compared, num_oversized = materialize_with_metric(
        compared, "compared", "count(bucket)"
    )
    pairs = compared.filter("bucket IS NULL").selectExpr(
        "id AS left_id", "partner AS right_id"
    )
    return pairs, compared.filter("bucket IS NOT NULL").drop("partner"), num_oversized


def _split_left_right(rows: DataFrame) -> list[DataFrame]:
    """Split `rows` by join side, prefixing every column except `bucket` with `left_` or `right_`."""
    side_columns = [
        column for column in rows.columns if column not in ("bucket", "is_left")
    ]
    return [
        rows.filter(predicate)
        .drop("is_left")
        .withColumnsRenamed({name: f"{side}_{name}" for name in side_columns})
        for side, predicate in (("left", "is_left"), ("right", "NOT is_left"))
    ]


def _trigrams_sql(text: str) -> str:
    return f"array_distinct(regexp_extract_all({text}, '(?s)(?=(...)).', 1))"


def _jaccard_sql(left: str, right: str) -> str:
    """Build SQL for a one-element array holding the trigram Jaccard similarity of two texts."""
    trigrams = (
        f"array(named_struct('a', {_trigrams_sql(left)}, 'b', {_trigrams_sql(right)}))"
    )
    return f"transform({trigrams}, g -> size(array_intersect(g.a, g.b)) / size(array_union(g.a, g.b)))"


def _minhash_signature(text: str, num_bands: int, band_size: int) -> Column:
    """Return a struct of a text's distinct trigram count, trigram bitmap, and LSH bucket for each band.

    The seed is fixed, so a retried task produces the same buckets.
    """
    multipliers = (
        np.random.default_rng(0).integers(
            2**64, size=(num_bands, band_size), dtype=np.uint64
        )
        | 1
    )

    def mix_bits(values: np.ndarray) -> np.ndarray:
        values = (values ^ (values >> 31)) * multipliers[0, 0]
        return values ^ (values >> 29)

    @F.arrow_udf("size int, low bigint, high bigint, buckets array<bigint>")
    def signature(column: pa.Array) -> pa.Array:
        strings = column.to_pylist()
        code_points = np.frombuffer(
            "".join(strings).encode("utf-32-le"), np.uint32
        ).astype(np.uint64)
        # A trigram starts at every code point except the last two of each text. Three code points fit in 63 bits.
        text_idx = np.repeat(
            np.arange(len(strings)), [len(string) - 2 for string in strings]
        )
        pos = np.arange(len(text_idx)) + 2 * text_idx
        trigrams = mix_bits(
            mix_bits(
                code_points[pos] << 42
                | code_points[pos + 1] << 21
                | code_points[pos + 2]
            )
        )

        trigrams = trigrams[np.lexsort((trigrams, text_idx))]
        is_first = np.r_[
            True, (trigrams[1:] != trigrams[:-1]) | (text_idx[1:] != text_idx[:-1])
        ]
        trigrams, sizes = trigrams[is_first], np.bincount(text_idx[is_first])
        offsets = np.cumsum(sizes) - sizes

        in_high = trigrams >> 57 & 1
        bitmap_words = [
            np.bitwise_xor.reduceat(bit << (trigrams >> 58), offsets)
            for bit in (1 - in_high, in_high)
        ]
        keys = np.zeros((num_bands, len(strings)), np.uint64)
        for band, hash_idx in np.ndindex(num_bands, band_size):
            keys[band] = mix_bits(keys[band]) + np.minimum.reduceat(
                trigrams * multipliers[band, hash_idx], offsets
            )
        buckets = pa.ListArray.from_arrays(
            np.arange(0, keys.size + 1, num_bands), keys.T.ravel().view(np.int64)
        )
        columns = [
            sizes.astype(np.int32),
            *(word.view(np.int64) for word in bitmap_words),
            buckets,
        ]
        return pa.StructArray.from_arrays(columns, ["size", "low", "high", "buckets"])

    return signature(text)


def _split_by_rare_trigrams(
    entries: DataFrame, texts: DataFrame, threshold: float
) -> DataFrame:
    """Split buckets by prefix filtering, replacing each entry with one per rare trigram of its text.

    Two matching texts share at least a `threshold` fraction of each one's trigrams. With trigrams sorted by
    ascending frequency, their prefixes (the first `1 - threshold` of each, plus one trigram) must overlap.
    """
    trigrams = texts.join(entries.select(*_TEXT_KEY, "size").distinct(), _TEXT_KEY)
    trigrams = trigrams.selectExpr(
        *_TEXT_KEY, "size", f"explode({_trigrams_sql('text')}) AS gram"
    )
    frequencies = trigrams.groupBy("gram").agg(F.expr("count(*) AS frequency"))
    rare_trigrams = (
        lookup_join(trigrams, frequencies, "gram")
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY id, is_left ORDER BY frequency, gram) AS place",
        )
        .filter(f"place <= size - ceil({threshold} * size) + 1")
        .select(*_TEXT_KEY, "gram")
    )
    return (
        entries.join(rare_trigrams, _TEXT_KEY)
        .withColumn("bucket", F.expr("xxhash64(bucket, gram)"))
        .drop("gram")
    )
