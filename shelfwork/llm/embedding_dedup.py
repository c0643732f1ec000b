"""Detect near-duplicate embeddings with spherical-cap locality-sensitive filters.

Based on Becker, Ducas, Gama and Laarhoven, "New Directions in Nearest Neighbor Searching with Applications to Lattice
Sieving" (2016). A filter is a direction that matches vectors whose projection onto it exceeds the cap height. Similar
vectors are far more likely to share a filter. The directions form random product codes: all concatenations of one short
codeword per block of coordinates. List decoding therefore finds a vector's filters at a cost that scales with the number
of matches, not the total number of directions, which grows with the table to keep buckets small. Filters serve as join
keys, and every link is verified in double precision.

Embeddings are often anisotropic: they share a dominant direction, which would skew them into a few caps. To avoid this,
each label's mean direction is projected out and only the residual is decoded. This widens the angle between similar
vectors, especially near the mean, so each vector uses enough codes to cover its own worst case. For a label with several
large clusters, the subspace spanned by their centres is projected out in the same way (Mu and Viswanath,
"All-but-the-Top", 2018). That subspace is fitted on a sample and affects only bucket sizes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from shelfwork.llm.bucket_join import BLOCK_ITEMS, JoinItems, hamming_limit
from shelfwork.llm.strings import expand, lengths_to_offsets, portions
from shelfwork.llm.tasks import Columns, map_batches, with_computed_columns
from shelfwork.operators.joins import lookup_join
from shelfwork.operators.ordering import top_per_group
from shelfwork.sources.scratch import materialize, materialize_with_metric

# Number of random projection sign bits used to prefilter a bucket's pairs; doubled for anisotropic vectors.
SKETCH_BITS = 256
# A label is anisotropic if the mean cosine similarity between its vectors exceeds this value.
LEANING_COSINE = 0.05
# Fixed-point scale for summing unit vectors, which makes the sum independent of row order.
MEAN_PRECISION = 1 << 20
# Target and maximum number of distinct vectors sampled to fit a label's cluster subspace.
SUBSPACE_SAMPLE = 1000
# Approximate minimum size, in blocks, for a cluster to get a direction. Smaller clusters are cheaper to brute-force.
CLUSTER_BLOCKS = 4
# Minimum ratio of a direction's energy to the energy expected by chance in the sample.
DOMINANCE = 1.5
# Maximum number of directions in a subspace, and maximum fraction of the vectors' energy it may capture.
MAX_DIRECTIONS, MAX_ENERGY = 128, 0.72
# Total size limit for broadcast subspaces. The largest labels take priority; the rest fall back to their mean.
MAX_SUBSPACE_BYTES = 32 << 20
# Factors by which removing the mean direction may widen the threshold angle. A code count is computed for each.
WIDENINGS = np.linspace(1, 2.25, 11)
# Each extra block increases cap overlap, so a code uses two blocks unless they would exceed this many codewords.
MAX_CODEWORDS = 4096
MIN_BLOCK_DIMENSION = 8
# Higher-dimensional vectors are projected down to this dimension before decoding.
MAX_CODE_DIMENSION = 512
# Average number of filters a vector matches per code. Caps overlap, so several small codes outperform one large code.
FILTERS_PER_CODE = 3
# Per-code recall is estimated on simulated pairs. Caps are widened if it is below the minimum, as in very low dimensions.
SIMULATED_PAIRS = 4000
MIN_CODE_RECALL = 0.1
# Number of low bits in a filter id that identify its code.
CODE_BITS = 16
# Decoding batch size; reduced when the vector dimension exceeds `MAX_CODEWORDS`.
VECTORS_PER_STEP = 250

# Orthonormal basis rows, keyed by label and vector dimension.
Subspaces = Mapping[tuple[str, int], np.ndarray]


def link_embeddings(
    rows: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.99,
    bucket_size: int = 32,
    block_items: int = BLOCK_ITEMS,
    seed: int = 0,
    id_column: str = "vec_id",
    vector: str = "embedding",
    label: str | None = "label",
) -> DataFrame:
    """Link vectors with cosine similarity of at least `threshold`, within each label if a `label` column is given.

    Returns one row per id with `n_links` (number of directly linked vectors, including exact duplicates), `component_id`
    (minimum id in the connected component) and `kept` (whether this row has that id). Pairs below the threshold are never
    linked. Pairs exactly at it are found with probability `recall`, closer pairs with higher probability, and exact
    duplicates always. Codes are sized so that uniformly distributed vectors in the largest label produce buckets of
    about `bucket_size`. Oversized buckets are split, never truncated.

    A vector is never linked if it is null, empty or zero, contains a null or non-finite component, or has a null label.
    Vectors of different dimensions are never linked. Rows are deduplicated by id, choosing the vector by hash. Rows with
    a null id collapse into one unlinked row, which is kept. Empty input returns no rows, and other columns are ignored.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("The threshold and the recall must be between 0 and 1.")
    contents = rows.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(vector).alias("content"),
        (F.col(label) if label else F.lit("")).cast("string").alias("label"),
    )
    label_stats, (max_label_size, any_anisotropic) = _mean_directions(
        contents, bucket_size
    )
    means = label_stats.filter("leans" if any_anisotropic else "false").drop(
        "n", "leans"
    )
    min_cluster = CLUSTER_BLOCKS * block_items
    subspaces = (
        _subspaces(contents, label_stats, threshold, min_cluster)
        if (max_label_size or 0) > 2 * min_cluster
        else {}
    )
    subspaces_bc = rows.sparkSession.sparkContext.broadcast(subspaces)
    sketch_bits = SKETCH_BITS * (2 if any_anisotropic or subspaces else 1)
    get_filters = partial(
        _get_cap_filters,
        max((max_label_size or 0) // bucket_size, 16),
        threshold,
        recall,
        seed,
        sketch_bits,
    )
    with_means = lookup_join(
        contents.withColumn("length", F.size("content")),
        means,
        "label",
        "length",
        how="left",
    )
    schema = "bytes long, fingerprint binary, filters array<long>, sketch binary"
    inputs = F.struct("content", "mean", "label")
    signatures = with_computed_columns(
        with_means,
        inputs,
        schema,
        lambda batch: _compute_signatures(get_filters, subspaces_bc.value, batch),
    )
    signatures = signatures.drop("length", "mean")
    items = JoinItems(
        contents,
        signatures.withColumn(
            "fingerprint", F.concat("fingerprint", F.col("label").cast("binary"))
        ),
    )

    postings = items.representatives.withColumn("filter", F.explode("filters"))
    postings = postings.select(
        F.xxhash64("label", "bytes", "filter").alias("bucket"), "id", "sketch"
    )
    oversized = (
        postings.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > block_items)
    )
    oversized = materialize(oversized, "crowded_filters")
    small = postings.join(oversized, "bucket", "anti")
    linked = items.link(
        small,
        postings.join(oversized, "bucket"),
        Cosine(threshold, sketch_bits),
        block_items,
    )
    is_root = F.col("id").eqNullSafe(F.col("root")).alias("kept")
    return linked.select(
        F.col("id").alias(id_column),
        "n_links",
        F.col("root").alias("component_id"),
        is_root,
    )


class Cosine:
    """Cosine similarity measure, computed in double precision."""

    def __init__(self, threshold: float, sketch_bits: int = SKETCH_BITS):
        self._threshold = threshold
        # A random hyperplane separates two vectors with probability proportional to the angle between them.
        mismatch_prob = math.acos(threshold) / math.pi
        self.max_distance = hamming_limit(
            sketch_bits * mismatch_prob,
            sketch_bits * mismatch_prob * (1 - mismatch_prob),
        )

    def links(self, contents: pa.Array, left: slice, right: slice) -> np.ndarray:
        vectors = _rescale(_to_matrix(contents))
        norms = np.linalg.norm(vectors, axis=1)
        return (
            vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
            >= self._threshold
        )

    def core(self, contents: pa.Array, sample: slice, members: slice) -> np.ndarray:
        """Return a mask of the `members` within half the threshold angle of the sample's median."""
        vectors = _l2_normalize(_to_matrix(contents))
        centre = np.median(vectors[sample], axis=0)
        return (
            vectors[members] @ centre
            > math.cos(math.acos(self._threshold) / 2) * np.linalg.norm(centre) + 1e-9
        )


class ProductCode:
    """Random product code of about `size` directions, calibrated so a random vector lies in `FILTERS_PER_CODE` caps."""

    def __init__(self, dimension: int, size: int, rng: np.random.Generator):
        code_dim = min(dimension, MAX_CODE_DIMENSION)
        num_blocks = min(
            max(2, math.ceil(math.log(size, MAX_CODEWORDS))),
            max(1, code_dim // MIN_BLOCK_DIMENSION),
        )
        num_codewords = min(math.ceil(size ** (1 / num_blocks)), MAX_CODEWORDS)
        self._rotation = np.linalg.qr(rng.normal(size=(dimension, code_dim)))[0]
        widths = map(len, np.array_split(range(code_dim), num_blocks))
        self._subcodes = [
            _l2_normalize(rng.normal(size=(num_codewords, width))).T
            / math.sqrt(num_blocks)
            for width in widths
        ]
        sample = rng.normal(size=(256, dimension))
        self.height = float(
            _kth_largest_sum(self.block_scores(sample), FILTERS_PER_CODE).mean()
        )

    def block_scores(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Return the dot products with each block's codewords. A direction's projection sums one score per block."""
        blocks = np.array_split(
            _l2_normalize(vectors @ self._rotation), len(self._subcodes), axis=1
        )
        return [block @ subcode for block, subcode in zip(blocks, self._subcodes)]

    def decode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all (row, direction) pairs that reach the cap height, falling back to a row's best direction.

        Codewords are selected block by block. A prefix is pruned as soon as it cannot reach the height even with
        the best codewords of the remaining blocks.
        """
        scores = self.block_scores(vectors)
        max_slack = np.maximum(
            sum(block.max(axis=1) for block in scores) - self.height, 0
        )
        rows = np.arange(len(vectors))
        directions = np.zeros(len(vectors), np.int64)
        slack = max_slack
        for block in scores:
            score_gaps = block.max(axis=1, keepdims=True) - block
            codeword_rows, codewords = np.nonzero(score_gaps <= max_slack[:, None])
            counts = np.bincount(codeword_rows)
            prefix_indices, offsets = expand(counts[rows])
            rows = rows[prefix_indices]
            codewords = codewords[lengths_to_offsets(counts)[rows] + offsets]
            directions = directions[prefix_indices] * MAX_CODEWORDS + codewords
            slack = slack[prefix_indices] - score_gaps[rows, codewords]
            rows = rows[slack >= 0]
            directions = directions[slack >= 0]
            slack = slack[slack >= 0]
        return rows, directions


class CapFilters:
    """Enough independent codes to reach the target recall at the threshold. A cap covers 1 / `selectivity` of the sphere."""

    def __init__(
        self,
        selectivity: int,
        threshold: float,
        recall: float,
        seed: int,
        sketch_bits: int,
        dimension: int,
    ):
        self._angle = math.acos(threshold)
        self._recall = recall
        self._seed = seed
        self._dimension = dimension
        self._size = FILTERS_PER_CODE * selectivity
        rng = np.random.default_rng([seed, dimension])
        while (
            code_recall := _simulate_recall(dimension, self._size, threshold, rng)
        ) < MIN_CODE_RECALL:
            self._size = -(-self._size // 4)
        self._code_recalls = {self._angle: code_recall}
        self._codes = []
        self._planes = rng.normal(size=(dimension, sketch_bits))

    def filters(self, vectors: np.ndarray, means: np.ndarray) -> list[np.ndarray]:
        """Return the ids of all filters that match each vector. Each mean is a unit vector, or zero if there is none.

        With the mean projected out, a vector at angle a from it has all neighbours within asin(sin(threshold) / sin(a)).
        This bound holds for either vector of a pair, so the smaller of their two code counts is enough. Vectors too
        close to the mean for the bound are matched by separate codes that skip the projection. The same applies to a
        subspace, using each vector's nearest direction in the subspace as its mean.
        """
        normalized = _l2_normalize(vectors)
        residuals = normalized - means * (normalized * means).sum(axis=1, keepdims=True)
        angles = np.minimum(self._angle * WIDENINGS, max(self._angle, math.pi / 3))
        steps = (
            np.outer(np.linalg.norm(residuals, axis=1), np.sin(angles))
            < math.sin(self._angle)
        ).sum(axis=1)
        has_mean = means.any(axis=1)
        is_near_mean = steps == len(angles)
        # A vector within this angle of the mean cannot have a neighbour that is far from the mean.
        inner_angle = (
            math.asin(math.sin(self._angle) / math.sin(angles[-1])) - self._angle
        )
        needs_residual = has_mean & (
            np.linalg.norm(residuals, axis=1) > max(math.sin(inner_angle), 0)
        )

        code_counts = np.zeros((2, len(vectors)), np.int64)
        code_counts[0, is_near_mean | ~has_mean] = self._codes_needed(self._angle)
        code_counts[1, needs_residual] = list(
            map(self._codes_needed, angles.take(steps[needs_residual], mode="clip"))
        )
        matches = []
        for kind, inputs in enumerate((normalized, residuals)):
            for code_index in range(code_counts[kind].max()):
                active_rows = np.flatnonzero(code_counts[kind] > code_index)
                rows, directions = self._code(code_index).decode(inputs[active_rows])
                matches.append(
                    (
                        active_rows[rows],
                        (directions << CODE_BITS) + 2 * code_index + kind,
                    )
                )
        rows, filter_ids = map(np.concatenate, zip(*matches))
        return np.split(
            filter_ids[np.argsort(rows, kind="stable")],
            lengths_to_offsets(np.bincount(rows))[1:-1],
        )

    def _codes_needed(self, angle: float) -> int:
        if angle not in self._code_recalls:
            rng = np.random.default_rng([self._seed, self._dimension])
            self._code_recalls[angle] = _simulate_recall(
                self._dimension, self._size, math.cos(angle), rng
            )
        code_recall = max(self._code_recalls[angle], 1 / SIMULATED_PAIRS)
        return (
            1
            if code_recall >= self._recall
            else math.ceil(math.log(1 - self._recall) / math.log(1 - code_recall))
        )

    def _code(self, number: int) -> ProductCode:
        while len(self._codes) <= number:
            rng = np.random.default_rng(
                [self._seed, self._dimension, 1 + len(self._codes)]
            )
            self._codes.append(ProductCode(self._dimension, self._size, rng))
        return self._codes[number]

    def sketches(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits(vectors @ self._planes > 0, axis=1)


def fit_cluster_subspace(
    sample: np.ndarray, threshold: float, min_energy_ratio: float
) -> np.ndarray:
    """Return the sample's dominant principal directions, each capturing more than `min_energy_ratio` of its energy.

    Near-duplicates are counted once, since their groups are linked without pairwise comparison.
    """
    normalized = _l2_normalize(sample)
    normalized = normalized[
        ~np.triu(normalized @ normalized.T >= threshold, 1).any(axis=0)
    ]
    count, dimension = normalized.shape
    _, singular_values, directions = np.linalg.svd(normalized, full_matrices=False)
    energy_ratios = singular_values[: min(MAX_DIRECTIONS, dimension // 2)] ** 2 / count
    cumulative = np.cumsum(energy_ratios)
    # Upper edge of the Marchenko-Pastur distribution, assuming the remaining energy is isotropic.
    noise_floor = (
        (1 + math.sqrt(dimension / count)) ** 2
        * (1 - cumulative)
        / (dimension - 1 - np.arange(len(energy_ratios)))
    )
    dominant = np.flatnonzero(
        (energy_ratios > np.maximum(DOMINANCE * noise_floor, min_energy_ratio))
        & (cumulative <= MAX_ENERGY)
    )
    return directions[: dominant.max(initial=-1) + 1]


def nearest_directions(vectors: np.ndarray, subspace: np.ndarray) -> np.ndarray:
    """Return each vector's nearest unit vector in the subspace. Orthogonal vectors tie, and get the first basis vector."""
    coordinates = vectors @ subspace.T
    coordinates[~coordinates.any(axis=1), 0] = 1
    return _l2_normalize(coordinates) @ subspace


@lru_cache(maxsize=8)
def _get_cap_filters(*settings) -> CapFilters:
    """Build and cache the filters on each worker. They are deterministic given `settings`, so need no serialization."""
    return CapFilters(*settings)


def _simulate_recall(
    dimension: int, size: int, threshold: float, rng: np.random.Generator
) -> float:
    """Estimate a single code's recall as the fraction of random pairs at the threshold that share a filter."""
    if dimension == 1:
        return 1.0
    code, hits = ProductCode(dimension, size, rng), 0
    for _ in range(SIMULATED_PAIRS // VECTORS_PER_STEP):
        left, noise = (
            _l2_normalize(rng.normal(size=(VECTORS_PER_STEP, dimension)))
            for _ in range(2)
        )
        noise = _l2_normalize(noise - left * (left * noise).sum(axis=1, keepdims=True))
        right = threshold * left + math.sqrt(1 - threshold**2) * noise
        left_filters, right_filters = (
            set(zip(*code.decode(side))) for side in (left, right)
        )
        hits += len({row for row, _ in left_filters & right_filters})
    return hits / SIMULATED_PAIRS


def _kth_largest_sum(scores: list[np.ndarray], rank: int) -> np.ndarray:
    """Return each row's `rank`-th largest sum of one score per block, or its smallest if there are fewer sums."""

    def top_k(values: np.ndarray) -> np.ndarray:
        return np.sort(values, axis=1)[:, : -rank - 1 : -1]

    sums = top_k(scores[0])
    for block in map(top_k, scores[1:]):
        # At least i * j - 1 other sums match or exceed that of the i-th and j-th largest values, so skip i * j > rank.
        i, j = np.nonzero(
            np.outer(range(1, sums.shape[1] + 1), range(1, block.shape[1] + 1)) <= rank
        )
        sums = top_k(sums[:, i] + block[:, j])
    return sums[:, -1]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which is exact, to avoid overflow and underflow when squaring."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert equal-length lists to a float64 matrix, with nulls as NaN."""
    return (
        list_array.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(np.float64)
        .reshape(len(list_array), -1)
    )


def _valid_vectors_by_dimension(
    list_array: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and rescaled values of the finite, non-zero vectors, grouped by dimension."""
    dimensions = list_array.value_lengths().fill_null(0).to_numpy()
    for dimension in set(dimensions.tolist()) - {0}:
        rows = np.flatnonzero(dimensions == dimension)
        vectors = _to_matrix(list_array.take(rows))
        is_valid = np.isfinite(vectors).all(axis=1) & vectors.any(axis=1)
        if is_valid.any():
            yield rows[is_valid], _rescale(vectors[is_valid])


def _mean_directions(
    contents: DataFrame, bucket_size: int
) -> tuple[DataFrame, tuple[int | None, bool | None]]:
    """Return the count `n`, `mean` and anisotropy flag `leans` per `label` and `length`, plus max(n) and any(leans)."""

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for rows, vectors in _valid_vectors_by_dimension(batch["content"]):
                labels = batch["label"].take(rows).dictionary_encode()
                dimension = vectors.shape[1]
                sums = np.zeros((len(labels.dictionary), dimension), np.int64)
                codes = labels.indices.to_numpy()
                np.add.at(
                    sums,
                    codes,
                    np.rint(_l2_normalize(vectors) * MEAN_PRECISION).astype(np.int64),
                )
                label_indices, positions = np.indices(sums.shape).reshape(2, -1)
                names = labels.dictionary.take(label_indices)
                counts = np.bincount(codes)[label_indices]
                yield names, np.full(
                    sums.size, dimension
                ), positions, sums.ravel(), counts

    schema = "label string, length int, place int, total long, n long"
    sums = map_batches(
        contents.select("label", "content").dropna(), schema, compute_partial_sums
    ).groupBy("label", "length", "place")
    means = sums.agg(
        F.expr(f"sum(total) / sum(n) / {MEAN_PRECISION} AS entry"),
        F.expr("sum(n) AS n"),
    )
    means = means.groupBy("label", "length").agg(
        F.expr("sort_array(collect_list(struct(place, entry))).entry AS mean"),
        F.expr("max(n) AS n"),
        F.expr(
            f"max(n) > {bucket_size:d} AND sum(entry * entry) > {LEANING_COSINE} AS leans"
        ),
    )
    return materialize_with_metric(
        means, "mean_directions", "struct(max(n), bool_or(leans))"
    )


def _subspaces(
    contents: DataFrame, labels: DataFrame, threshold: float, min_cluster: int
) -> Subspaces:
    """Run `fit_cluster_subspace` per label and collect subspaces with multiple directions, up to `MAX_SUBSPACE_BYTES`."""

    def fit_group(sample: pa.Table) -> pa.Table:
        first_row = sample.select(["label", "length", "n"]).slice(0, 1)
        valid = _valid_vectors_by_dimension(
            sample.sort_by("rank")["content"].combine_chunks()
        )
        bases = [
            fit_cluster_subspace(
                vectors, threshold, min_cluster / first_row["n"][0].as_py()
            )
            for _, vectors in valid
        ]
        return first_row.append_column(
            "entries", pa.array([np.ravel(bases)], pa.list_(pa.float64()))
        )

    sizes = labels.filter(F.col("n") > 2 * min_cluster).select("label", "length", "n")
    sampled = lookup_join(
        contents.selectExpr("label", "size(content) AS length", "content"),
        sizes,
        "label",
        "length",
    )
    sampled = sampled.filter(
        f"pmod(xxhash64(content), n) < {SUBSPACE_SAMPLE}"
    ).distinct()
    sampled = sampled.withColumn("kind", F.struct("label", "length"))
    grouped = top_per_group(
        sampled, "kind", [F.xxhash64("content")], SUBSPACE_SAMPLE
    ).groupBy("label", "length")
    fits = grouped.applyInArrow(
        fit_group, "label string, length int, n long, entries array<double>"
    )
    fits, max_entries = materialize_with_metric(
        fits.filter("size(entries) > length"), "subspaces", "max(size(entries))"
    )
    if not max_entries:
        return {}
    selected = fits.orderBy(F.desc("n"), "label", "length").take(
        MAX_SUBSPACE_BYTES // (8 * max_entries)
    )
    return {
        (row.label, row.length): np.reshape(row.entries, (-1, row.length))
        for row in selected
    }


def _compute_signatures(
    get_filters: Callable[[int], CapFilters], subspaces: Subspaces, batch: pa.Array
) -> Iterator[Columns]:
    embeddings = batch.field("content")
    dimensions = embeddings.value_lengths().fill_null(0).to_numpy()
    for chunk in portions(
        np.maximum(dimensions, MAX_CODEWORDS), VECTORS_PER_STEP * MAX_CODEWORDS
    ):
        fingerprints, filters, sketches = (
            [None] * len(dimensions[chunk]) for _ in range(3)
        )
        for rows, vectors in _valid_vectors_by_dimension(embeddings[chunk]):
            caps = get_filters(vectors.shape[1])
            means = np.zeros_like(vectors)
            for mean_rows, label_means in _valid_vectors_by_dimension(
                batch.field("mean")[chunk].take(rows)
            ):
                means[mean_rows] = _l2_normalize(label_means)
            labels = (
                batch.field("label")[chunk]
                .take(rows)
                .dictionary_encode(null_encoding="encode")
            )
            for label_index, label in enumerate(labels.dictionary.to_pylist()):
                if (subspace := subspaces.get((label, vectors.shape[1]))) is not None:
                    label_mask = labels.indices.to_numpy() == label_index
                    means[label_mask] = nearest_directions(
                        vectors[label_mask], subspace
                    )
            for row, vector, filter_ids, sketch in zip(
                rows, vectors, caps.filters(vectors, means), caps.sketches(vectors)
            ):
                fingerprints[row], filters[row], sketches[row] = (
                    xxh3_128_digest(vector),
                    filter_ids,
                    sketch.tobytes(),
                )
        yield 8 * dimensions[chunk], fingerprints, filters, sketches
