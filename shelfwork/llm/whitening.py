"""Embedding whitening based on an exact covariance, computed from a bit-sliced scatter matrix.

Vectors are quantized to an integer grid. Each task shifts every dimension to start at zero and packs its bit planes
across rows into 64-bit words. The cross-product of two dimensions is then a sum over pairs of planes: the popcount of
their bitwise AND, weighted by a power of two. Summation and centring both use exact integer arithmetic, so the model
does not depend on partitioning or task retries, and a large mean causes no loss of precision.

Only the packed vectors are shuffled, once, for deduplication. The driver collects a few sums per pair of dimensions,
regardless of the row count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.llm.strings import Strings
from shelfwork.llm.tasks import Columns, map_batches, with_computed_columns
from shelfwork.sources.scratch import materialize, scratch_scope

# The covariance matrix is decomposed on the driver, so longer vectors are rejected.
MAX_DIMENSION = 4096
# Bound on the magnitude of quantized values, so that their differences fit in 64 bits.
MAX_VALUE = 1 << 61
# Chunk sizes: vector entries processed per step, and bit-plane words compared per step.
ENTRIES_PER_STEP = 1 << 20
WORDS_PER_STEP = 1 << 16
# Arbitrary-precision sums are split into digits of this many bits, which Spark aggregates as 64-bit longs.
DIGIT_BITS = 32


@dataclass(frozen=True)
class QuantizationGrid:
    """Quantizes each vector entry c to the integer `floor(scale * c) + offset`."""

    scale: float = 64.0
    offset: int = 0

    def points(
        self, vectors: pa.Array, dimension: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and quantized points of the vectors with `dimension` finite, in-range entries."""
        row_indices = np.flatnonzero(
            vectors.value_lengths().fill_null(-1).to_numpy() == dimension
        )
        entries = (
            vectors.take(row_indices)
            .flatten()
            .to_numpy(zero_copy_only=False)
            .astype(np.float64)
        )
        entries = entries.reshape(len(row_indices), dimension)
        is_valid = (np.abs(entries) < self.limit).all(axis=1)
        return (
            row_indices[is_valid],
            np.floor(self.scale * entries[is_valid]).astype(np.int64) + self.offset,
        )

    @property
    def limit(self) -> float:
        return (MAX_VALUE - abs(self.offset)) / self.scale


@dataclass(frozen=True)
class WhiteningModel:
    """A model fitted on `n` distinct points with exact `sums`.

    `variances` is in descending order, and `axes` holds the corresponding unit eigenvectors as columns.
    """

    grid: QuantizationGrid
    n: int
    sums: tuple[int, ...]
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def whitened(self, points: np.ndarray) -> np.ndarray:
        mean_floor, remainders = self._mean()
        return (points - mean_floor - remainders / self.n) @ (
            self.axes / np.sqrt(self.variances)
        )

    def deviations(self, points: np.ndarray) -> pa.Array:
        """Return the exact sum of `(n * x - sum) ** 2` for each point, or null if it does not fit in 63 bits."""
        mean_floor, remainders = self._mean()
        approx_sums = np.square(float(self.n) * (points - mean_floor) - remainders).sum(
            axis=1
        )
        # Sums that wrap around are still exact in their low 64 bits. The floating-point estimate detects the overflow.
        exact_sums = np.square(self.n * (points - mean_floor) - remainders).sum(axis=1)
        return pa.array(exact_sums, mask=(approx_sums > 1.5 * 2**63) | (exact_sums < 0))

    def _mean(self) -> np.ndarray:
        """Return the per-dimension mean as integer quotients and remainders."""
        return (
            np.array([divmod(total, self.n) for total in self.sums], np.int64)
            .reshape(-1, 2)
            .T
        )


@dataclass(frozen=True)
class WhiteningFit:
    """A fitted model and the maximum absolute difference between its whitened training covariance and the identity."""

    model: WhiteningModel
    identity_error: float


def fit_whitening(
    rows: DataFrame,
    components: int | None = None,
    grid: QuantizationGrid = QuantizationGrid(),
    vector_column: str = "embedding",
) -> WhiteningFit:
    """Fit up to `components` principal components (all by default) on the table's deduplicated quantized points.

    Vectors that are null or empty, or contain a null, non-finite or out-of-range entry, are ignored. Of the rest, only
    those of the most common length are used, with ties going to the shorter length.

    Zero-variance directions cannot be whitened and are dropped, so a table with fewer than two distinct points yields
    no components. Each axis is oriented so that its largest-magnitude entry is positive. Equal variances yield an
    arbitrary but deterministic orthonormal basis of their subspace.
    """
    vectors = rows.select(F.col(vector_column).alias("vector"))
    dimension = _most_common_dimension(vectors, grid)
    if dimension > MAX_DIMENSION:
        raise ValueError(
            f"Vectors of {dimension} entries are too long; the limit is {MAX_DIMENSION}."
        )
    if not dimension:
        return WhiteningFit(
            WhiteningModel(grid, 0, (), np.empty((0, 0)), np.empty(0), 0.0), 0.0
        )
    with scratch_scope(rows.sparkSession):
        packed = map_batches(
            vectors, "point binary", partial(_pack_points, grid, dimension)
        )
        distinct_points = materialize(packed.distinct(), "distinct_points")
        model = _build_model_from_scatter(
            _compute_scatter_matrix(distinct_points, dimension), components, grid
        )
        return WhiteningFit(model, _compute_whitening_error(distinct_points, model))


def whiten(
    rows: DataFrame, model: WhiteningModel, vector_column: str = "embedding"
) -> DataFrame:
    """Add `whitened`, each vector's unit-variance coordinates, and `deviation`, the sum of `(n * x - sum) ** 2`.

    Both are null for vectors that fitting would ignore. The exact deviation is also null if it overflows a long.
    Duplicate rows are preserved, empty input gives empty output, and existing columns with these names are replaced.
    """
    broadcast_model = rows.sparkSession.sparkContext.broadcast(model)

    def transform(vectors: pa.Array) -> Iterator[Columns]:
        local_model = broadcast_model.value
        for chunk in _iter_chunks(vectors, len(local_model.sums)):
            valid_indices, points = local_model.grid.points(
                chunk, len(local_model.sums)
            )
            indices = np.full(len(chunk), -1)
            indices[valid_indices] = np.arange(len(valid_indices))
            indices = pa.array(indices, mask=(indices < 0) | (local_model.n == 0))
            values = local_model.whitened(points)
            offsets = np.arange(len(points) + 1, dtype=np.int32) * values.shape[1]
            yield pa.ListArray.from_arrays(offsets, values.ravel()).take(
                indices
            ), local_model.deviations(points).take(indices)

    return with_computed_columns(
        rows, F.col(vector_column), "whitened array<double>, deviation long", transform
    )


def scatter(points: np.ndarray) -> np.ndarray:
    """Compute the exact uncentred scatter matrix (the dot product of every pair of columns) as Python integers.

    A column of ones is prepended, so the first row holds the point count and the per-dimension sums.
    """
    shift = points.min(axis=0)
    shifted = np.column_stack([np.ones(len(points), np.int64), points - shift]).T
    planes = [
        _extract_bit_plane(shifted, bit)
        for bit in range(int(shifted.max()).bit_length())
    ]
    # Python integer arithmetic costs more than all the popcounts, so use it only if a sum could exceed 63 bits.
    dtype = (
        np.int64
        if len(points) * (3 * int(np.abs(points).max()) + 1) ** 2 < 1 << 63
        else object
    )
    products = np.zeros((len(shifted),) * 2, dtype)
    for low, high in combinations(range(len(planes)), 2):
        products += _count_common_bits(planes[high], planes[low]).astype(dtype) << (
            low + high
        )
    products = products + products.T
    for bit, plane in enumerate(planes):
        products += _count_common_bits(plane, plane).astype(dtype) << (2 * bit)

    shift = np.append(0, shift).astype(dtype)
    cross_terms = np.outer(shift, products[0])
    return (
        products + cross_terms + cross_terms.T + len(points) * np.outer(shift, shift)
    ).astype(object)


def _extract_bit_plane(columns: np.ndarray, bit: int) -> np.ndarray:
    """Extract the given bit of every value, packed into one column of 64-bit words per input column."""
    packed_bytes = np.packbits(columns & (1 << bit) != 0, axis=1)
    return (
        np.ascontiguousarray(
            np.pad(packed_bytes, ((0, 0), (0, -packed_bytes.shape[1] % 8)))
        )
        .view(np.uint64)
        .T.copy()
    )


def _count_common_bits(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the set bits shared by each pair of `left` and `right` columns, skipping all-zero `left` columns."""
    counts = np.zeros(
        (left.shape[1], right.shape[1]), np.min_scalar_type(64 * len(left))
    )
    nonzero_columns = np.flatnonzero(left.any(axis=0))
    chunk_size = max(WORDS_PER_STEP // right.size, 1)
    for start in range(0, len(nonzero_columns), chunk_size):
        chunk = nonzero_columns[start : start + chunk_size]
        counts[chunk] = np.bitwise_count(left[:, chunk, None] & right[:, None]).sum(
            axis=0, dtype=counts.dtype
        )
    return counts


def _most_common_dimension(vectors: DataFrame, grid: QuantizationGrid) -> int:
    in_range = F.forall(
        "vector", lambda entry: F.abs(entry.cast("double")) < grid.limit
    )
    length_counts = (
        vectors.filter(in_range & (F.size("vector") > 0))
        .groupBy(F.size("vector").alias("length"))
        .count()
    )
    most_common = length_counts.orderBy(F.desc("count"), "length").first()
    return most_common.length if most_common else 0


def _iter_chunks(values: pa.Array, dimension: int) -> Iterator[pa.Array]:
    chunk_size = ENTRIES_PER_STEP // max(dimension, 1)
    return (
        values[start : start + chunk_size]
        for start in range(0, len(values), chunk_size)
    )


def _pack_points(
    grid: QuantizationGrid, dimension: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Serialize each point, minus the offset, in the narrowest integer type that fits. Equal points give equal bytes."""
    for batch in batches:
        for chunk in _iter_chunks(batch["vector"], dimension):
            remaining = grid.points(chunk, dimension)[1] - grid.offset
            for width in (1, 2, 4, 8):
                downcast = remaining.astype(f"<i{width}")
                fits = (downcast == remaining).all(axis=1)
                if fits.any():
                    yield (Strings.of_rows(downcast[fits]).as_binary(),)
                remaining = remaining[~fits]


def _unpack_points(
    batches: Iterator[pa.RecordBatch], dimension: int
) -> Iterator[np.ndarray]:
    """Deserialize the output of `_pack_points` into matrices of points, without restoring the offset."""
    for batch in batches:
        for packed in map(Strings.of, _iter_chunks(batch["point"], dimension)):
            for length in np.unique(packed.lengths):
                same_length = packed.take(np.flatnonzero(packed.lengths == length))
                yield same_length.data.view(f"<i{length // dimension}").reshape(
                    -1, dimension
                ).astype(np.int64)


def _compute_scatter_matrix(distinct_points: DataFrame, dimension: int) -> np.ndarray:
    """Compute `scatter` over all packed points. Each task emits the upper triangle of its partial sum as digits."""

    def emit_scatter_digits(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        total = sum(
            map(scatter, _unpack_points(batches, dimension)),
            np.zeros((dimension + 1,) * 2, object),
        )
        remaining = np.triu(total).ravel()
        signs = np.where(remaining < 0, -1, 1)
        remaining = np.abs(remaining)
        position = 0
        while len(cells := np.flatnonzero(remaining)):
            yield np.full(len(cells), position), cells, signs[cells] * (
                remaining[cells] % (1 << DIGIT_BITS)
            ).astype(np.int64)
            remaining = remaining >> DIGIT_BITS
            position = position + 1

    sums = (
        map_batches(
            distinct_points, "place long, cell long, digit long", emit_scatter_digits
        )
        .groupBy("place", "cell")
        .sum("digit")
    )
    positions, cells, values = (column.to_numpy() for column in sums.toArrow().columns)
    upper = np.zeros((dimension + 1,) * 2, object)
    np.add.at(
        upper.ravel(),
        cells,
        values.astype(object) << (DIGIT_BITS * positions).astype(object),
    )
    return upper + np.triu(upper, 1).T


def _build_model_from_scatter(
    scatter_matrix: np.ndarray, components: int | None, grid: QuantizationGrid
) -> WhiteningModel:
    n = scatter_matrix[0, 0]
    sums = scatter_matrix[0, 1:]
    centred = n * scatter_matrix[1:, 1:] - np.outer(sums, sums)
    variances, axes = np.linalg.eigh((centred / n**2).astype(np.float64))
    # Treat variances within the rounding error of the eigendecomposition as zero.
    tolerance = len(sums) * np.finfo(np.float64).eps * variances[-1]
    selected = np.flatnonzero(variances > tolerance)[::-1][: n - 1][:components]
    axes = axes[:, selected]
    axes *= np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(selected))])
    return WhiteningModel(
        grid,
        n,
        tuple(sums + n * grid.offset),
        axes,
        variances[selected],
        centred.trace() / n**2,
    )


def _compute_whitening_error(
    distinct_points: DataFrame, model: WhiteningModel
) -> float:
    """Return the maximum absolute difference between the whitened training covariance and the identity matrix.

    The whitened values are already centred.
    """
    num_components = len(model.variances)
    if not num_components:
        return 0.0
    broadcast_model = distinct_points.sparkSession.sparkContext.broadcast(model)

    def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        local_model = broadcast_model.value
        total = np.zeros((num_components, num_components))
        for points in _unpack_points(batches, len(local_model.sums)):
            values = local_model.whitened(points + local_model.grid.offset)
            total += values.T @ values
        rows, columns = np.triu_indices(num_components)
        yield rows, columns, total[rows, columns]

    cells = map_batches(
        distinct_points, "one long, other long, product double", sum_products
    ).groupBy("one", "other")
    errors = cells.agg(
        F.abs(F.sum("product") / model.n - F.expr("int(one = other)")).alias("error")
    )
    return errors.agg(F.max("error")).first()[0]
