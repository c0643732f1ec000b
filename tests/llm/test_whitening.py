import numpy as np
import pytest
from hypothesis import given, settings, strategies
from hypothesis.extra.numpy import array_shapes, arrays
from pyspark.sql import functions as F

from shelfwork.llm.whitening import (
    MAX_VALUE,
    QuantizationGrid,
    fit_whitening,
    scatter,
    whiten,
)
from tests.llm.by_hand import whiten_with_svd


def make_vectors_df(spark, vectors):
    return spark.createDataFrame(
        list(enumerate(vectors)), "vec_id long, embedding array<double>"
    )


def generate_correlated_vectors(count, dimension, seed=0):
    rng = np.random.default_rng(seed)
    return (
        rng.normal(size=(count, dimension)) @ rng.normal(size=(dimension, dimension))
    ).tolist()


VALUE_STRATEGY = strategies.integers(-3, 300) | strategies.integers(
    -MAX_VALUE, MAX_VALUE
)


@settings(deadline=None, max_examples=40)
@given(
    arrays(
        np.int64,
        array_shapes(min_dims=2, max_dims=2, max_side=4),
        elements=VALUE_STRATEGY,
    ),
    strategies.integers(1, 40),
)
def test_scatter_matches_exact_matrix_product(points, copies):
    points = np.tile(points, (copies, 1))
    augmented = np.column_stack([np.ones(len(points), np.int64), points]).astype(object)
    assert (scatter(points) == augmented.T @ augmented).all()


@pytest.mark.parametrize("count", [2, 255, 256, 65_536])
@pytest.mark.parametrize("bits", [58, 59, 60, 62, 63, 64])
def test_scatter_is_exact_at_integer_overflow_boundaries(count, bits):
    magnitude = int((2**bits / count) ** 0.5)
    points = np.array(
        [[-magnitude, magnitude], *[[magnitude, -magnitude]] * (count - 1)]
    )
    augmented = np.column_stack([np.ones(count, np.int64), points]).astype(object)
    assert (scatter(points) == augmented.T @ augmented).all()


def test_fit_deduplicates_quantized_vectors(spark):
    vectors = generate_correlated_vectors(600, 12)
    vectors += [[value + 1e-9 for value in vectors[0]]] * 300
    df = make_vectors_df(spark, vectors)
    fit = fit_whitening(df.repartition(5), components=5)
    expected, explained = whiten_with_svd(vectors, 5)
    assert (fit.model.n, fit.identity_error < 1e-12) == (600, True)
    assert fit.model.explained == pytest.approx(explained)
    assert np.array(
        [row.whitened for row in whiten(df, fit.model).collect()]
    ) == pytest.approx(expected, abs=1e-9)


def test_whitening_is_invariant_to_partitioning_and_large_offsets(spark, cluster_like):
    vectors = generate_correlated_vectors(500, 6)
    baseline = fit_whitening(make_vectors_df(spark, vectors)).model
    shifted = fit_whitening(
        make_vectors_df(cluster_like, vectors).repartition(7),
        grid=QuantizationGrid(offset=-(10**18)),
    ).model
    assert (baseline.axes == shifted.axes).all() and (
        baseline.variances == shifted.variances
    ).all()
    assert [total - 500 * 10**18 for total in baseline.sums] == list(shifted.sums)
    assert (
        whiten(make_vectors_df(spark, vectors), baseline).collect()
        == whiten(make_vectors_df(spark, vectors), shifted).collect()
    )

    large_mean_model = fit_whitening(
        make_vectors_df(
            spark, (np.floor(64 * np.array(vectors)) / 64 - 2.0**44).tolist()
        )
    ).model
    assert (baseline.axes == large_mean_model.axes).all()


def test_deviations_are_exact_or_null_on_overflow(spark):
    points = [[0, 1], [2, 1], [1_500_000_001, 3]]
    model = fit_whitening(
        make_vectors_df(spark, [list(map(float, point)) for point in points]),
        grid=QuantizationGrid(1),
    ).model
    query_points = [
        *points,
        [1_512_333_500, 1],
        [1_512_333_501, 1],
        [2_000_000_000, 0],
        [2**60, 0],
    ]
    exact = [
        sum((3 * x - total) ** 2 for x, total in zip(point, (1_500_000_003, 5)))
        for point in query_points
    ]
    rows = whiten(
        make_vectors_df(spark, [list(map(float, point)) for point in query_points]),
        model,
    ).collect()
    assert [row.deviation for row in rows] == [
        value if value < 2**63 else None for value in exact
    ]
    assert [row.deviation is None for row in rows] == [False] * 4 + [True] * 3


def test_invalid_vectors_yield_nulls_and_output_columns_are_overwritten(spark):
    valid = generate_correlated_vectors(30, 3)
    invalid = [
        None,
        [],
        [1.0, None, 2.0],
        [float("nan")] * 3,
        [0.0, float("-inf"), 0.0],
        [1e300, 0.0, 0.0],
        [1.0] * 5000,
    ]
    df = make_vectors_df(spark, invalid + valid).withColumns(
        {"whitened": F.lit(0), "point": F.lit(1), "vector": F.lit(2)}
    )
    actual = whiten(df, fit_whitening(df).model).collect()
    assert {
        (row.whitened, row.deviation, row.point, row.vector)
        for row in actual[: len(invalid)]
    } == {(None, None, 1, 2)}
    assert np.array([row.whitened for row in actual[len(invalid) :]]) == pytest.approx(
        whiten_with_svd(valid, 3)[0]
    )


def test_fit_drops_zero_variance_components_and_handles_tied_eigenvalues(spark):
    square = [[x, y, x + y, 7.0, x - y] for x in (-1.0, 1.0) for y in (-1.0, 1.0)]
    fit = fit_whitening(make_vectors_df(spark, square), components=16)
    assert (
        fit.model.explained == pytest.approx([0.5, 0.5]) and fit.identity_error < 1e-12
    )


@pytest.mark.parametrize(
    ("vectors", "result"),
    [([], []), ([None, []], [None] * 2), ([[1.0, 2.0]] * 2, [[]] * 2)],
)
def test_fewer_than_two_distinct_vectors_yield_no_components(spark, vectors, result):
    df = make_vectors_df(spark, vectors)
    fit = fit_whitening(df)
    assert [row.whitened for row in whiten(df, fit.model).collect()] == result
    assert (len(fit.model.explained), fit.identity_error) == (0, 0)
