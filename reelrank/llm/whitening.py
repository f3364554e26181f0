"""Embedding whitening using shifted CholeskyQR (Fukaya, Kannan, Nakatsukasa, Yamamoto and Yanagisawa, 2020).

Forming the covariance matrix squares the condition number and loses the low-variance components, so
the centred rows are orthogonalised instead. Each pass sums their Gram matrix across all tasks, and
the next pass first applies the inverse of its Cholesky factor to the rows. The product of the factors
is the R of a QR decomposition, whose singular vectors are the principal components. Tasks emit only
these square matrices, no rows are shuffled, and the orthogonalised rows are never materialized.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.arrays import collect_ordered_list
from reelrank.functions.batches import list_lengths, to_list_array, flatten_lists
from reelrank.llm.model_files import load_tensors, save_tensors
from reelrank.llm.texts import column
from reelrank.operators.tensor_sums import sum_tensors
from reelrank.operators.vectors import Tensors

_UNIT_ROUNDOFF = np.finfo(float).eps / 2
# Three passes suffice for full-rank data. Rank-deficient data never converges and stops at this limit.
_MAX_PASSES = 5
# Once the Gram matrix is this close to the identity, its Cholesky factor orthogonalises the data up to rounding error.
_ORTHOGONALITY_TOLERANCE = 0.1
# Singular values below this fraction of the largest are indistinguishable from rounding error.
_MIN_SPREAD = 1e-11


def _select_valid_vectors(
    vectors: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and the matrix of the vectors that have exactly ``width`` values, all finite."""
    indices = np.flatnonzero(list_lengths(vectors) == width) if width else np.arange(0)
    matrix = (
        flatten_lists(vectors.take(indices))
        .astype(float, copy=False)
        .reshape(len(indices), width)
    )
    is_finite = np.isfinite(matrix).all(axis=1)
    return indices[is_finite], matrix[is_finite]


def _subtract_mean(vectors: np.ndarray, mean: Sequence[np.ndarray]) -> np.ndarray:
    return reduce(np.subtract, mean, vectors)


@dataclass(frozen=True)
class Whitener:
    """A PCA whitening transform fitted on ``n`` vectors.

    The rows of ``components`` are unit vectors sorted by decreasing ``variances`` (divisor ``n``),
    each with its largest-magnitude entry positive. ``mean`` holds an initial estimate and a
    correction, which are subtracted separately so that a large offset causes no loss of precision.
    """

    n: int
    mean: Sequence[np.ndarray]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    passes: int

    @property
    def width(self) -> int:
        return self.components.shape[1]

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model so that new vectors can be whitened into the same space."""
        save_tensors(spark, folder, "whitener", **vars(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Whitener:
        tensors = load_tensors(spark, folder, "whitener")
        return cls(
            **{
                name: tensor if tensor.ndim else tensor.item()
                for name, tensor in tensors.items()
            }
        )

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return (
            _subtract_mean(vectors, self.mean)
            @ self.components.T
            / np.sqrt(self.variances)
        )

    def whiten(self, vector: Column | str) -> Column:
        """Whiten a vector column, returning null for vectors that are null, the wrong width or not all finite."""

        def whiten_batch(vectors: pa.Array) -> pa.Array:
            valid_indices, matrix = _select_valid_vectors(vectors, self.width)
            positions = np.full(len(vectors), -1)
            positions[valid_indices] = np.arange(len(valid_indices))
            return to_list_array(self.project(matrix)).take(
                pa.array(positions, mask=positions < 0)
            )

        return F.arrow_udf(whiten_batch, "array<double>")(
            column(vector) if isinstance(vector, str) else vector
        )


def _compute_moments(
    vectors: DataFrame, width: int, transform: Callable[[np.ndarray], np.ndarray]
) -> Tensors:
    """Transform the valid vectors and compute their count ``n``, ``sum`` and Gram matrix ``gram`` in one pass."""

    def kernel(batch: pa.RecordBatch) -> Iterator[Tensors]:
        rows = transform(_select_valid_vectors(batch["vec"], width)[1])
        yield {"n": np.array(len(rows)), "sum": rows.sum(axis=0), "gram": rows.T @ rows}

    return sum_tensors(
        vectors, kernel, vectors.rdd.getNumPartitions(), 8 * (width + 1) * width
    )


def divide_rows(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """Solve ``result @ factor = rows`` for an upper triangular ``factor`` using forward substitution."""
    solution = rows.T.copy()
    for i, coefficients in enumerate(np.ascontiguousarray(factor.T)):
        solution[i] -= coefficients[:i] @ solution[:i]
        solution[i] /= coefficients[i]
    return solution.T


def _orthogonalise(
    vectors: np.ndarray, mean: Sequence[np.ndarray], factors: Sequence[np.ndarray]
) -> np.ndarray:
    return reduce(divide_rows, factors, _subtract_mean(vectors, mean))


def _shifted_cholesky(gram: np.ndarray, n: int) -> np.ndarray:
    """Compute a Gram matrix's Cholesky factor, with a diagonal shift that exceeds its eigenvalues' rounding error."""
    shift = 11 * (math.sqrt(n) + len(gram) + 1) * _UNIT_ROUNDOFF * np.trace(gram)
    return np.linalg.cholesky(gram + shift * np.eye(len(gram)), upper=True)


def _sum_by_width(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for width in np.unique(list_lengths(batch["vec"])).tolist():
            if len(matrix := _select_valid_vectors(batch["vec"], width)[1]):
                columns = (
                    np.full(width, width),
                    np.arange(width),
                    np.full(width, len(matrix)),
                    matrix.sum(axis=0),
                )
                yield pa.record_batch(list(columns), ["width", "place", "n", "total"])


def _count_and_sum(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Find the most common width and return the count and sum of its valid vectors, all in one pass."""
    partial_sums = vectors.mapInArrow(
        _sum_by_width, "width bigint, place bigint, n bigint, total double"
    )
    sums_by_dim = partial_sums.groupBy("width", "place").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")
    )
    sums_by_width = sums_by_dim.groupBy("width", "n").agg(
        collect_ordered_list(F.col("total"), ["place"]).alias("totals")
    )
    most_common = sums_by_width.orderBy(F.desc("n"), "width").first()
    return (
        (most_common["n"], np.array(most_common["totals"]))
        if most_common
        else (0, np.empty(0))
    )


def fit_whitener(
    rows: DataFrame,
    vector_col: str = "embedding",
    n_components: int | None = None,
    width: int | None = None,
) -> Whitener:
    """Fit the top ``n_components`` principal components (all by default) on every valid vector in ``rows``.

    A vector is valid if it has ``width`` entries, none of them null, NaN or infinite. ``width``
    defaults to the most common width, with ties going to the smallest. Rows are not deduplicated,
    and other columns are ignored. Zero-variance directions cannot be whitened and are dropped, so
    linearly dependent columns or too few rows yield fewer components; identical rows or empty input
    yield none. Components with equal variance form an arbitrary orthonormal basis of their subspace.
    """
    vectors = rows.select(column(vector_col).alias("vec"))
    n, total = _count_and_sum(
        vectors if width is None else vectors.filter(F.array_size("vec") == width)
    )
    width = width or len(total)
    mean = [total / n] if n else []
    factors = []
    r_matrix = np.eye(width)

    for _ in range(_MAX_PASSES):
        moments = _compute_moments(
            vectors,
            width,
            partial(_orthogonalise, mean=tuple(mean), factors=tuple(factors)),
        )
        if not n or not (gram := moments["gram"]).any():
            return Whitener(
                n, mean, np.empty((0, width)), np.empty(0), 0.0, len(factors)
            )
        if not factors:
            mean.append(moments["sum"] / n)
        converged = (
            bool(factors)
            and np.linalg.norm(gram - np.eye(width), 2) < _ORTHOGONALITY_TOLERANCE
        )
        factors.append(
            np.linalg.cholesky(gram, upper=True)
            if converged
            else _shifted_cholesky(gram, n)
        )
        r_matrix = factors[-1] @ r_matrix
        if converged:
            break

    _, singular_values, components = np.linalg.svd(r_matrix)
    components *= np.sign(
        np.take_along_axis(
            components, np.abs(components).argmax(axis=1)[:, None], axis=1
        )
    )
    variances = singular_values**2 / n
    selected = np.flatnonzero(singular_values > _MIN_SPREAD * singular_values[0])[
        :n_components
    ]
    return Whitener(
        n,
        mean,
        components[selected],
        variances[selected],
        float(variances.sum()),
        len(factors),
    )


def identity_error(
    rows: DataFrame, whitener: Whitener, vector_col: str = "embedding"
) -> float:
    """Return the whitened covariance's maximum absolute deviation from the identity, or 0 if no vectors are valid."""
    moments = _compute_moments(
        rows.select(column(vector_col).alias("vec")), whitener.width, whitener.project
    )
    if not moments.get("n", 0):
        return 0.0
    mean = moments["sum"] / moments["n"]
    return float(
        np.abs(
            moments["gram"] / moments["n"] - np.outer(mean, mean) - np.eye(len(mean))
        ).max(initial=0)
    )
