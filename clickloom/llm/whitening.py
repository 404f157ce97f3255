"""PCA whitening of integer vectors: project onto principal components scaled to unit variance.

Each task sums exact cross-products with `bit_slices`, and Spark aggregates the partial sums. The
matrix is centred in integer arithmetic, so no precision is lost when the mean is much larger than
the spread, and the result is independent of partitioning. Only this matrix, whose size is
quadratic in the number of dimensions, is collected to the driver.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm import arrays
from clickloom.llm.bit_slices import scatter_matrix
from clickloom.llm.corpus import Batches, map_batches
from clickloom.llm.vectors import to_integer_vectors, iter_matrices

_ROW_BATCH_SIZE = 8192
_DIGIT_BITS = 32
_DEVIATION_TYPE = pa.decimal128(38, 0)
_WHITENED_SCHEMA = "vec_id long, whitened array<double>, deviation decimal(38, 0)"


def _compute_partial_scatter(dimensions: int, batches: Batches) -> Batches:
    """Yield the upper triangle of a partition's scatter matrix as base-2**32 digits.

    The digits are small enough for Spark to sum two billion of them without overflow.
    """
    scatter = np.zeros((dimensions + 1, dimensions + 1), object)
    for _, values in iter_matrices(batches, dimensions, _ROW_BATCH_SIZE):
        scatter += scatter_matrix(values)
    upper = np.triu(scatter).ravel()
    signs, magnitudes = np.sign(upper), np.abs(upper)
    for place in count():
        cells = np.flatnonzero(magnitudes)
        if len(cells) == 0:
            return
        digits = (signs[cells] * (magnitudes[cells] % (1 << _DIGIT_BITS))).astype(
            np.int64
        )
        yield pa.record_batch(
            {"cell": cells, "place": np.full_like(cells, place), "digit": digits}
        )
        magnitudes >>= _DIGIT_BITS


def _compute_scatter(vectors: DataFrame, dimensions: int) -> np.ndarray:
    """Compute the `scatter_matrix` of all vectors by summing the per-partition results."""
    partition_fn = partial(_compute_partial_scatter, dimensions)
    digits = map_batches(vectors, partition_fn, "cell long, place long, digit long")
    digit_sums = digits.groupBy("cell", "place").sum("digit").toArrow()
    cells, places, totals = (column.to_numpy() for column in digit_sums.columns)
    upper = np.zeros((dimensions + 1, dimensions + 1), object)
    np.add.at(upper.reshape(-1), cells, totals.astype(object) << _DIGIT_BITS * places)
    return upper + np.triu(upper, 1).T


@dataclass(frozen=True)
class WhiteningModel:
    """PCA whitening model returned by `fit`, trained on `n` vectors with per-dimension `sums`.

    The columns of `axes` are unit eigenvectors of the covariance matrix in descending eigenvalue
    order, each signed so that its largest-magnitude entry is positive. `variances` holds the
    eigenvalues, and `explained` the explained variance ratios (eigenvalue / covariance trace).
    """

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def apply(self, vectors: DataFrame) -> DataFrame:
        """Return `vec_id`, the `whitened` vector and the exact `deviation` from the fitted mean.

        The deviation is the sum of (n * x - sum)**2 over all dimensions, or null if it exceeds 38
        digits. Rows are handled as in `fit`, and vectors must not exceed the fitted dimensionality.
        """
        return map_batches(to_integer_vectors(vectors), self._project, _WHITENED_SCHEMA)

    def _project(self, batches: Batches) -> Batches:
        for ids, values in iter_matrices(batches, len(self.sums), _ROW_BATCH_SIZE):
            centred = self._times_n_centred(values)
            whitened = (
                centred.astype(np.float64)
                @ self.axes
                / (self.n * np.sqrt(self.variances))
            )
            offsets = np.arange(len(ids) + 1) * len(self.variances)
            squared_norms = (centred * centred).sum(axis=1).astype(object)
            squared_norms[squared_norms >= 10**_DEVIATION_TYPE.precision] = None
            yield pa.record_batch(
                {
                    "vec_id": ids,
                    "whitened": arrays.to_list_array(whitened.ravel(), offsets),
                    "deviation": pa.array(squared_norms.tolist(), _DEVIATION_TYPE),
                }
            )

    def _times_n_centred(self, values: np.ndarray) -> np.ndarray:
        """Return n * x - sums as int64, or as Python ints if the sum of squares could overflow."""
        col_min = values.min(axis=0)
        col_max = values.max(axis=0)
        bounds = self.n * np.array([col_min, col_max]).astype(object) - self.sums
        if (bounds * bounds).max(axis=0).sum() >= 2**63:
            return self.n * values.astype(object) - self.sums
        return self.n * (values - col_min) + bounds[0].astype(np.int64)


def fit(vectors: DataFrame, components: int) -> WhiteningModel:
    """Fit the top `components` principal components on all rows of `vec_id` and `embedding`.

    Entries must be integers, as produced by `vectors.quantize`. Uses the population covariance
    (divisor n). Zero-variance directions cannot be scaled and are dropped, so a single row,
    identical rows or empty input yield no components. Components with equal variance form an
    arbitrary orthogonal basis. Vectors that are null or contain nulls are skipped; short and empty
    vectors are zero-padded. See `corpus` for how null ids, duplicate ids and extra columns are
    handled.
    """
    integer_vectors = to_integer_vectors(vectors)
    dimensions = integer_vectors.agg(F.max(F.size("embedding"))).first()[0] or 1
    scatter = _compute_scatter(integer_vectors, dimensions)
    n, sums = scatter[-1, -1], scatter[-1, :-1]
    centred = n * scatter[:-1, :-1] - np.outer(sums, sums)
    covariance = (centred / max(n, 1) ** 2).astype(np.float64)

    variances, axes = np.linalg.eigh(covariance)
    tolerance = 8 * dimensions * np.finfo(np.float64).eps * variances[-1]
    top_indices = np.flatnonzero(variances > tolerance)[::-1][:components]
    variances = variances[top_indices]
    axes = axes[:, top_indices]
    axes *= np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(top_indices))])
    return WhiteningModel(n, sums, axes, variances, variances / np.trace(covariance))


def _distributed_sum(
    whitened: DataFrame, dimensions: int, batch_fn: Callable
) -> np.ndarray:
    """Apply `batch_fn` to each matrix of rows and return the flattened sum of the results."""

    def sum_partition(batches: Batches) -> Batches:
        terms = (
            batch_fn(values).ravel()
            for _, values in iter_matrices(batches, dimensions, _ROW_BATCH_SIZE)
        )
        total = np.atleast_1d(sum(terms, 0.0))
        yield pa.record_batch({"cell": np.arange(len(total)), "value": total})

    vectors = whitened.select("vec_id", F.col("whitened").alias("embedding"))
    sums = (
        map_batches(vectors, sum_partition, "cell long, value double")
        .groupBy("cell")
        .sum("value")
    )
    return sums.toArrow().sort_by("cell")[1].to_numpy()


def identity_error(whitened: DataFrame) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity.

    `whitened` is the output of `WhiteningModel.apply`. The covariance is computed from its rows,
    which takes three passes. Returns 0 if there are no components.
    """
    n, dimensions = whitened.agg(F.count("*"), F.max(F.size("whitened"))).first()
    if not dimensions:
        return 0.0
    mean = _distributed_sum(whitened, dimensions, lambda rows: rows.sum(axis=0)) / n
    cross_products = _distributed_sum(
        whitened, dimensions, lambda rows: (rows - mean).T @ (rows - mean)
    )
    return float(np.abs(cross_products / n - np.eye(dimensions).ravel()).max())
