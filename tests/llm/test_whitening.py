"""Test whitening against a reference covariance computed with exact integer arithmetic."""

import math

import numpy as np
import pytest

from kickcast.llm import queries, whitening
from kickcast.llm.whitening import Grid, Moments
from tests.llm.texts import table
from tests.support import data_dir

VECTORS_SCHEMA = "vec_id long, embedding array<double>"
GRID = Grid(64, 1_000_000)


def exact_moments(vectors, grid=GRID):
    """Quantize the vectors and return their mean-centred values (scaled by n) and covariance matrix."""
    quantized = np.array(
        [
            [math.floor(grid.scale * value) + grid.offset for value in row]
            for row in vectors
        ],
        object,
    )
    centred = len(quantized) * quantized - quantized.sum(axis=0)
    return centred, (centred.T @ centred / len(quantized) ** 3).astype(float)


@pytest.mark.parametrize("size", [1.0, 1e8], ids=["64 bits", "beyond 64 bits"])
def test_covariance_is_exact_regardless_of_partitioning(spark, size):
    rng = np.random.default_rng(0)
    vectors = (
        rng.normal(size=(200, 6)) @ rng.normal(size=(6, 6)) * size + 1e9
    ).tolist()
    vectors += [vectors[0]] * 100
    centred, covariance = exact_moments(vectors)
    input_df = table(spark, enumerate(vectors), VECTORS_SCHEMA)
    for rows in (input_df, input_df.repartition(7)):
        model = whitening.fit(rows, 4, GRID)
        assert (model.covariance == covariance).all()
    rows = sorted(model.apply(input_df).collect())
    assert [row.deviation for row in rows] == (centred**2).sum(axis=1).tolist()
    np.testing.assert_allclose(
        np.cov([row.whitened for row in rows], rowvar=False, ddof=0),
        np.eye(4),
        atol=1e-9,
    )
    assert (
        model.identity_error(input_df)
        < 1e-9
        < model.identity_error(input_df.where("vec_id < 200"))
    )


def numbers(moments):
    return moments.grid, moments.n, moments.sums.tolist(), moments.squares.tolist()


def test_partial_moments_can_be_persisted_merged_and_subtracted(spark, tmp_path):
    def compute_moments(vectors):
        return Moments.of(table(spark, enumerate(vectors), VECTORS_SCHEMA), GRID)

    rng = np.random.default_rng(1)
    low_dim = rng.normal(size=(30, 3)).tolist()
    large_magnitude = (rng.normal(size=(50, 5)) * 1e8 - 1e9).tolist()
    first, second, empty, total = map(
        compute_moments, (low_dim, large_magnitude, [None], low_dim + large_magnitude)
    )
    for i, moments in enumerate((second, empty)):
        moments.to_table(spark).write.parquet(f"{tmp_path}/{i}")
        assert numbers(
            Moments.from_table(spark.read.parquet(f"{tmp_path}/{i}"))
        ) == numbers(moments)
    assert numbers(empty + first + second) == numbers(second + first) == numbers(total)
    assert numbers(total - first) == numbers(second)
    covariance = exact_moments([row + [0.0, 0.0] for row in low_dim] + large_magnitude)[
        1
    ]
    assert ((first + second).whitening().covariance == covariance).all()
    assert not (total - total).whitening().variances.size


def test_combining_incompatible_moments_raises():
    def make_zero_dim_moments(n, grid):
        return Moments(grid, n, np.zeros(0, object), np.zeros(0, object))

    with pytest.raises(ValueError, match="do not combine"):
        make_zero_dim_moments(1, GRID) + make_zero_dim_moments(1, Grid())
    with pytest.raises(ValueError, match="not a part"):
        make_zero_dim_moments(1, GRID) - make_zero_dim_moments(2, GRID)


def test_query_matches_direct_eigendecomposition(spark):
    input_rows = (
        spark.read.parquet(f"{data_dir('sf0.01')}/embeddings.parquet")
        .orderBy("vec_id")
        .collect()
    )
    centred, covariance = exact_moments([row.embedding for row in input_rows])
    eigenvalues, eigenvectors = (
        array[..., :-33:-1] for array in np.linalg.eigh(covariance)
    )
    expected = (
        (centred / len(input_rows)).astype(float) @ eigenvectors / np.sqrt(eigenvalues)
    )

    result = (
        queries.whitened_embeddings(spark, data_dir("sf0.01"))
        .toPandas()
        .sort_values(["vec_id", "component"])
    )
    actual = result.whitened.to_numpy().reshape(len(input_rows), 32)
    np.testing.assert_allclose(
        actual * np.sign(actual[0] * expected[0]), expected, atol=1e-8
    )
    np.testing.assert_allclose(
        result.explained[:32], eigenvalues / np.trace(covariance)
    )
    assert result.deviation[::32].tolist() == (centred**2).sum(axis=1).tolist()
    assert result.component[:32].tolist() == list(range(1, 33)) and set(result.n) == {
        len(input_rows)
    }
    assert result.identity_error.nunique() == 1 and result.identity_error.max() < 1e-10


def test_skips_invalid_vectors_pads_short_ones_and_drops_zero_variance_components(
    spark,
):
    invalid_vectors = [
        None,
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf, 3.0, 4.0],
        [1e308, 0.0],
    ]
    valid_rows = [
        (1, [1.0, 1.0, 0.0]),
        (1, [1.0, 1.0, 0.0]),
        (None, [3.0, 3.0]),
        (4, []),
    ]
    input_df = table(
        spark, [*enumerate(invalid_vectors, 10), *valid_rows], VECTORS_SCHEMA
    )
    model = whitening.fit(input_df, grid=GRID)
    assert (model.n, model.explained.tolist(), model.covariance.shape) == (
        4,
        [pytest.approx(1.0)],
        (3, 3),
    )
    actual = sorted(
        (row.whitened, row.vec_id) for row in model.apply(input_df).collect()
    )
    z_scores = (np.array([0, 1, 1, 3]) - 1.25) / np.std([0, 1, 1, 3])
    assert actual == [
        ([pytest.approx(z_score)], vec_id)
        for z_score, vec_id in zip(z_scores, [4, 1, 1, None])
    ]


@pytest.mark.parametrize(
    "vectors",
    [[], [None], [[]], [[1.0, 2.0]] * 3],
    ids=["no rows", "null", "empty", "equal"],
)
def test_zero_variance_input_returns_no_components(spark, tmp_path, vectors):
    table(spark, enumerate(vectors), VECTORS_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert queries.whitened_embeddings(spark, tmp_path).collect() == []
