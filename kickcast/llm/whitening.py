"""Whiten embeddings using a covariance matrix derived entirely from variances.

Since Var(a + b) = Var(a) + Var(b) + 2 Cov(a, b), the variances of the dimensions and their pairwise sums determine the
full matrix. Vectors are quantized to an integer grid and centred on a grid point, so every square is an integer.
Spark sums these exactly, which avoids catastrophic cancellation and makes the result independent of partitioning.
Each task emits only one partial sum per pair of dimensions, and vectors are never shuffled.

Exact sums are also mergeable across tables. When a corpus grows or is filtered, an incremental update scans only the
added or removed vectors, and the result is bit-identical to a full refit.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickcast.llm.arrays import flatten_values, to_list_array
from kickcast.models.vectors import sum_over_batches

N_COMPONENTS = 32

# With larger values, a sum of squares could overflow Spark's 38-digit decimal precision.
_MAX_QUANTIZED_VALUE = 2.0**40
# Variances below this fraction of the largest variance are numerically indistinguishable from zero.
_VARIANCE_TOLERANCE = 1e-10
_DECIMAL_TYPE = pa.decimal128(38, 0)
_MOMENTS_DDL = "statistic string, place long, value decimal(38, 0)"


class Grid(NamedTuple):
    """Parameters for quantizing a value c to floor(scale * c) + offset. The offset affects only the mean."""

    scale: float = 2.0**20
    offset: int = 0


@dataclass(frozen=True)
class WhiteningModel:
    """A model fitted on ``n`` quantized vectors: exact ``sums``, covariance, and top eigenvalues and principal ``axes``."""

    grid: Grid
    n: int
    sums: np.ndarray
    covariance: np.ndarray
    variances: np.ndarray
    axes: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / np.trace(self.covariance)

    def apply(self, vectors: DataFrame) -> DataFrame:
        """Return the ``vec_id``, ``whitened`` coordinates and ``deviation`` of each valid row.

        ``deviation`` is an integer: the squared distance from the mean multiplied by n squared, or null if that
        exceeds 38 digits. Dimensions not seen during fitting are ignored.
        """
        grid = self.grid
        n = self.n
        projection = self.axes / np.sqrt(self.variances)
        centre, remainder = _compute_centre(self.sums, n)

        def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                is_valid, centred = _quantize_and_centre(
                    grid, centre, batch["embedding"]
                )
                whitened = (centred - remainder.astype(float) / max(n, 1)) @ projection
                yield pa.record_batch(
                    {
                        "vec_id": batch["vec_id"].filter(is_valid),
                        "whitened": to_list_array(
                            whitened.ravel(),
                            np.arange(len(centred) + 1) * whitened.shape[1],
                        ),
                        "deviation": _compute_deviations(centred, remainder, n),
                    }
                )

        embeddings = _select_embeddings(vectors, F.col("vec_id").cast("long"))
        return embeddings.mapInArrow(
            project, "vec_id long, whitened array<double>, deviation decimal(38, 0)"
        )

    def identity_error(self, vectors: DataFrame) -> float:
        """Return the maximum absolute difference between the covariance of the whitened ``vectors`` and the identity."""
        n_components = len(self.variances)

        def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
            values = np.column_stack(
                [
                    np.ones(len(batch)),
                    flatten_values(batch["whitened"])[0].reshape(
                        len(batch), n_components
                    ),
                ]
            )
            return values.T @ values

        sums = sum_over_batches(self.apply(vectors).select("whitened"), compute_moments)
        if not sums.any():
            return 0.0
        means = sums.reshape(n_components + 1, n_components + 1) / sums[0]
        return float(
            np.abs(
                means[1:, 1:]
                - np.outer(means[0, 1:], means[0, 1:])
                - np.eye(n_components)
            ).max(initial=0.0)
        )


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics for whitening ``n`` quantized vectors: their integer ``sums`` and sums of ``squares``.

    Squares are centred on the floor of the mean and cover each dimension, followed by its sum with each subsequent
    dimension. ``+`` merges the moments of two datasets, and ``-`` removes those of a subset.
    """

    grid: Grid
    n: int
    sums: np.ndarray
    squares: np.ndarray

    @classmethod
    def of(cls, vectors: DataFrame, grid: Grid = Grid()) -> "Moments":
        """Compute the moments of ``embedding`` in two passes. See :func:`fit` for how invalid rows are handled."""
        embeddings = _select_embeddings(vectors)
        n, *quantized_sums = _exact_sums(
            embeddings, partial(_count_and_sum_quantized, grid)
        ).tolist() or [0]
        sums = np.array(quantized_sums, object) + n * grid.offset
        return cls(
            grid,
            n,
            sums,
            _exact_sums(
                embeddings,
                partial(_sum_pairwise_squares, grid, _compute_centre(sums, n)[0]),
            ),
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> "Moments":
        """Load moments from a DataFrame produced by :meth:`to_table`."""
        rows = table.toArrow().sort_by("place")
        (n,), sums, squares = (
            _decimals_to_ints(rows.filter(pc.field("statistic") == name)["value"])
            for name in ("n", "sums", "squares")
        )
        return cls(
            Grid(*(rows[name][0].as_py() for name in Grid._fields)), n, sums, squares
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Convert the moments to a DataFrame with one row per value, for storage alongside the vectors."""

        def build_statistic_table(
            statistic: str, values: np.ndarray | list[int]
        ) -> pa.Table:
            names = pa.repeat(statistic, len(values))
            indices = np.arange(len(values))
            return pa.table(
                {
                    "statistic": names,
                    "place": indices,
                    "value": pa.array(values, _DECIMAL_TYPE),
                }
            )

        tables = (
            build_statistic_table("n", [self.n]),
            build_statistic_table("sums", self.sums),
            build_statistic_table("squares", self.squares),
        )
        grid_cols = {
            "scale": F.lit(float(self.grid.scale)),
            "offset": F.lit(self.grid.offset).cast("long"),
        }
        return spark.createDataFrame(
            pa.concat_tables(tables).combine_chunks(), _MOMENTS_DDL
        ).withColumns(grid_cols)

    def whitening(self, n_components: int = N_COMPONENTS) -> WhiteningModel:
        """Build a whitening model from the top principal components, as described in :func:`fit`."""
        if n_components < 1:
            raise ValueError(f"at least one component must be kept, not {n_components}")
        covariance = _covariance_from_squares(
            self.squares, _compute_centre(self.sums, self.n)[1], self.n
        )
        variances, axes = np.linalg.eigh(covariance)
        top_indices = np.flatnonzero(
            variances > _VARIANCE_TOLERANCE * variances.max(initial=0.0)
        )[::-1][:n_components]
        signs = [np.sign(axis[np.abs(axis).argmax()]) for axis in axes.T[top_indices]]
        return WhiteningModel(
            self.grid,
            self.n,
            self.sums,
            covariance,
            variances[top_indices],
            axes[:, top_indices] * signs,
        )

    def __add__(self, other: "Moments") -> "Moments":
        return self._combined(other, 1)

    def __sub__(self, other: "Moments") -> "Moments":
        return self._combined(other, -1)

    def _combined(self, other: "Moments", sign: int) -> "Moments":
        if self.grid != other.grid:
            raise ValueError(
                f"moments on {self.grid} do not combine with those on {other.grid}"
            )
        if (n := self.n + sign * other.n) < 0:
            raise ValueError(f"{other.n} vectors are not a part of {self.n}")
        n_dims = max(len(self.sums), len(other.sums))
        left = self._padded(n_dims)
        right = other._padded(n_dims)
        sums = left.sums + sign * right.sums
        centre = _compute_centre(sums, n)[0]
        return Moments(
            self.grid,
            n,
            sums,
            left._squares_about(centre) + sign * right._squares_about(centre),
        )

    def _padded(self, n_dims: int) -> "Moments":
        """Return the moments after zero-padding to ``n_dims``. Padding is constant, so it adds nothing to the squares."""
        current_dims = len(self.sums)
        squares = np.zeros((n_dims, n_dims), object)
        squares[np.triu_indices(current_dims)] = self.squares
        squares[:current_dims, current_dims:] = squares.diagonal()[:current_dims, None]
        sums = np.concatenate(
            [
                self.sums,
                np.full(n_dims - current_dims, self.n * self.grid.offset, object),
            ]
        )
        return Moments(self.grid, self.n, sums, squares[np.triu_indices(n_dims)])

    def _squares_about(self, centre: np.ndarray) -> np.ndarray:
        current_centre, remainder = _compute_centre(self.sums, self.n)
        shift = _pairwise_sums((current_centre - centre).astype(object))
        return self.squares + shift * (2 * _pairwise_sums(remainder) + self.n * shift)


def fit(
    vectors: DataFrame, n_components: int = N_COMPONENTS, grid: Grid = Grid()
) -> WhiteningModel:
    """Fit the top ``n_components`` principal components of ``embedding`` in two passes over all rows.

    Vectors are skipped if they are null or contain a null, a non-finite value or a quantized magnitude of 2**40 or
    more. Shorter vectors, including empty ones, are zero-padded. All remaining rows are used regardless of id,
    including duplicates; other columns are ignored. The model uses the population covariance (divisor n).
    Zero-variance directions cannot be whitened and are dropped, so empty or constant input yields no components. Axes
    with equal variance are ordered deterministically, and each axis's largest-magnitude entry is positive.
    """
    return Moments.of(vectors, grid).whitening(n_components)


def whiten(
    vectors: DataFrame, n_components: int = N_COMPONENTS, grid: Grid = Grid()
) -> DataFrame:
    """Fit a whitening model on ``vectors`` with :func:`fit` and apply it to them."""
    return fit(vectors, n_components, grid).apply(vectors)


def _select_embeddings(vectors: DataFrame, *extra_cols) -> DataFrame:
    is_float32 = dict(vectors.dtypes)["embedding"] == "array<float>"
    return vectors.select(
        *extra_cols,
        F.col("embedding").cast("array<float>" if is_float32 else "array<double>"),
    )


def _compute_centre(sums: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the centre (the floor of the mean) and the remainder, n * (mean - centre)."""
    return (sums // max(n, 1)).astype(np.int64), sums % max(n, 1)


def _pairwise_sums(values: np.ndarray) -> np.ndarray:
    """Return each dimension's value followed by its sum with each subsequent dimension, in upper-triangular order."""
    i, j = np.triu_indices(len(values))
    return values[i] + (i != j) * values[j]


def _covariance_from_squares(
    squares: np.ndarray, remainder: np.ndarray, n: int
) -> np.ndarray:
    """Compute the covariance from :func:`_sum_pairwise_squares` totals. Entries are exact until the final division."""
    i, j = np.triu_indices(len(remainder))
    is_pair = i != j
    scaled_variances = n * squares - _pairwise_sums(remainder) ** 2
    diagonal = scaled_variances[~is_pair]
    numerators = np.where(
        is_pair, scaled_variances - diagonal[i] - diagonal[j], 2 * scaled_variances
    )
    covariance = np.empty((len(remainder), len(remainder)))
    covariance[i, j] = covariance[j, i] = numerators / max(2 * n * n, 1)
    return covariance


def _exact_sums(
    embeddings: DataFrame, statistic: Callable[[pa.Array], np.ndarray]
) -> np.ndarray:
    """Sum the integer arrays returned by ``statistic`` exactly across all batches, zero-padding shorter arrays."""

    def add_padded(acc: np.ndarray, batch_sums: np.ndarray) -> np.ndarray:
        shorter, longer = sorted((acc, batch_sums.astype(object)), key=len)
        longer[: len(shorter)] += shorter
        return longer

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = reduce(
            add_padded,
            (statistic(batch["embedding"]) for batch in batches),
            np.zeros(0, object),
        )
        yield pa.record_batch(
            {"place": np.arange(len(sums)), "value": pa.array(sums, _DECIMAL_TYPE)}
        )

    partial_sums = embeddings.mapInArrow(
        sum_partition, "place long, value decimal(38, 0)"
    )
    totals = (
        partial_sums.groupBy("place")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("place")
    )
    return _decimals_to_ints(totals["value"])


def _decimals_to_ints(decimals: pa.ChunkedArray) -> np.ndarray:
    return np.array([int(value) for value in decimals.to_pylist()], object)


def _quantize(grid: Grid, embeddings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a validity mask and a matrix of the valid vectors, quantized without the grid offset."""
    with np.errstate(over="ignore"):
        values = np.floor(
            embeddings.flatten().to_numpy(zero_copy_only=False).astype(float)
            * grid.scale
        )
    lengths = pc.list_value_length(embeddings).fill_null(0).to_numpy()
    row_indices = np.repeat(np.arange(len(lengths)), lengths)
    is_valid = np.array(embeddings.is_valid())
    is_valid[row_indices[~(np.abs(values) < _MAX_QUANTIZED_VALUE)]] = False
    has_value = np.arange(lengths[is_valid].max(initial=0)) < lengths[is_valid, None]
    quantized = np.zeros(has_value.shape, np.int64)
    quantized[has_value] = values[is_valid[row_indices]]
    return is_valid, quantized


def _quantize_and_centre(
    grid: Grid, centre: np.ndarray, embeddings: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    is_valid, quantized = _quantize(grid, embeddings)
    centred = np.tile(grid.offset - centre, (len(quantized), 1))
    centred[:, : quantized.shape[1]] += quantized[:, : len(centre)]
    return is_valid, centred


def _upcast_if_needed(
    values: np.ndarray, result_bound: Callable[[int], int]
) -> np.ndarray:
    """Upcast ``values`` to Python integers if ``result_bound`` of their maximum magnitude would overflow int64."""
    return (
        values.astype(object)
        if result_bound(int(np.abs(values).max(initial=0))) >= 2**63
        else values
    )


def _count_and_sum_quantized(grid: Grid, embeddings: pa.Array) -> np.ndarray:
    quantized = _quantize(grid, embeddings)[1]
    return np.array(
        [
            len(quantized),
            *_upcast_if_needed(quantized, lambda max_abs: len(quantized) * max_abs)
            .sum(0)
            .tolist(),
        ],
        object,
    )


def _sum_pairwise_squares(
    grid: Grid, centre: np.ndarray, embeddings: pa.Array
) -> np.ndarray:
    """Return the sums of squares of the centred dimensions and their pairwise sums, in upper-triangular order."""
    centred = _quantize_and_centre(grid, centre, embeddings)[1]
    by_dimension = _upcast_if_needed(
        np.ascontiguousarray(centred.T),
        lambda max_abs: len(centred) * (2 * max_abs) ** 2,
    )
    squares = [np.zeros(0, by_dimension.dtype)]
    for dimension, values in enumerate(by_dimension):
        sums = by_dimension[dimension:] + values
        sums[0] = values
        squares.append((sums * sums).sum(axis=1))
    return np.concatenate(squares)


def _compute_deviations(centred: np.ndarray, remainder: np.ndarray, n: int) -> pa.Array:
    centred = _upcast_if_needed(
        centred, lambda max_abs: len(remainder) * max_abs * max(max_abs, n)
    )
    squared_norms = (centred * centred).sum(axis=1)
    dot_products = (centred * remainder.astype(centred.dtype)).sum(axis=1)
    deviations = (
        n * n * squared_norms.astype(object)
        - 2 * n * dot_products.astype(object)
        + sum(remainder * remainder)
    )
    return pa.array(
        np.where(deviations < 10**_DECIMAL_TYPE.precision, deviations, None),
        _DECIMAL_TYPE,
    )
