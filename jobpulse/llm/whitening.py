"""Whitening of embeddings: decorrelated components of unit variance.

The covariance is gathered in two passes over the distinct vectors, first the
means, then products of centred entries, so that vectors far from the origin
lose no digits.  Its pivoted Cholesky factor is small and triangular; Jacobi
rotations make the factor's columns orthogonal, after which their squared norms
are the variances and their directions the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobpulse.llm.storage import store
from jobpulse.llm.vectors import as_matrix, common_length, finite_vectors


@dataclass
class Whitening:
    """How to whiten vectors of one length.

    ``count`` distinct vectors with per-dimension ``sums`` were learnt from.
    Column ``i`` of ``components`` is a unit vector along which they vary by
    ``variances[i]``, largest first; directions without variance are left out.
    ``explained`` are shares of the total variance.  ``identity_error`` is the
    largest difference between the covariance of the whitened vectors and the
    identity matrix.
    """

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.sums / max(self.count, 1)) @ self.components / np.sqrt(self.variances)


def fit_whitening(rows: DataFrame, column: str, most: int = 16) -> Whitening:
    """Learn up to ``most`` components from the distinct vectors in ``column``.

    Vectors that are null, empty or hold a null or non-finite entry don't count,
    nor do those of another length than most have.  Without any varying vector
    there are no components.  Only one matrix of the vectors' length squared
    reaches the driver.
    """
    distinct = store(finite_vectors(rows, column).select(F.col(column).cast("array<double>").alias("vector")).distinct(), "distinct-vectors")
    length = common_length(distinct, "vector")
    distinct = distinct.where(F.size("vector") == length)
    totals = _summed(distinct, lambda x: np.array([[len(x), *x.sum(axis=0)]]), (1, length + 1))[0]
    count, sums = int(totals[0]), totals[1:]

    def scatter(vectors: np.ndarray) -> np.ndarray:
        centred = vectors - sums / count
        return centred.T @ centred

    covariance = _summed(distinct, scatter, (length, length)) / max(count, 1)
    components, variances = principal_components(covariance)
    shares = variances / max(np.trace(covariance), np.finfo(float).tiny)
    found = Whitening(count, sums, components[:, :most], variances[:most], shares[:most])
    size = len(found.variances)
    if size:
        products = _summed(distinct, lambda x: _products_with_ones(found.apply(x)), (size + 1, size + 1)) / count
        error = products[1:, 1:] - np.outer(products[0, 1:], products[0, 1:]) - np.eye(size)
        found.identity_error = float(np.abs(error).max())
    return found


def whiten(rows: DataFrame, column: str, whitening: Whitening) -> DataFrame:
    """Add ``whitened``, the vector's coordinates along the components, each over its standard deviation.

    Rows that the whitening couldn't have learnt from are left out.  Equal rows
    stay apart; a column that was already named ``whitened`` is replaced.
    """

    @F.arrow_udf("array<double>")
    def whitened(vectors: pa.Array) -> pa.Array:
        return pa.array(list(whitening.apply(as_matrix(vectors))), pa.list_(pa.float64()))

    usable = finite_vectors(rows, column).where(F.size(column) == len(whitening.sums))
    return usable.withColumn("whitened", whitened(F.col(column).cast("array<double>")))


def _products_with_ones(vectors: np.ndarray) -> np.ndarray:
    wide = np.column_stack([np.ones(len(vectors)), vectors])
    return wide.T @ wide


def _summed(rows: DataFrame, of_block: Callable[[np.ndarray], np.ndarray], shape: tuple[int, int]) -> np.ndarray:
    """The sum of the matrices that ``of_block`` gives for blocks of vectors."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            if batch.num_rows:
                total += of_block(as_matrix(batch["vector"]))
        i, j = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total[i, j])], ["i", "j", "value"])

    cells = rows.select("vector").mapInArrow(partial, "i int, j int, value double")
    found = cells.groupBy("i", "j").agg(F.sum("value").alias("value")).toPandas()
    total = np.zeros(shape)
    total[found["i"], found["j"]] = found["value"]
    return total


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit eigenvectors as columns and their eigenvalues, largest first, without those that vanish."""
    factor, order = pivoted_cholesky(covariance)
    factor = orthogonal_columns(factor)
    norms = np.sqrt((factor**2).sum(axis=0))
    largest = np.argsort(-norms, kind="stable")
    components = np.empty_like(factor)
    components[order] = factor[:, largest] / norms[largest]
    return components, norms[largest] ** 2


def pivoted_cholesky(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A triangular ``factor`` and an ``order`` so that ``matrix[order][:, order]`` is ``factor @ factor.T``.

    The factor has as many columns as the matrix has rank, to double precision.
    """
    size = len(matrix)
    factor, order, left = np.zeros((size, size)), np.arange(size), matrix.diagonal().copy()
    least = size * np.finfo(float).eps * left.max(initial=0)
    for k in range(size):
        largest = k + int(np.argmax(left[k:]))
        if left[largest] <= least:
            return factor[:, :k], order
        for swapped in (order, left, factor):
            swapped[[k, largest]] = swapped[[largest, k]]
        factor[k, k] = np.sqrt(left[k])
        below = matrix[order[k + 1 :], order[k]] - factor[k + 1 :, :k] @ factor[k, :k]
        factor[k + 1 :, k] = below / factor[k, k]
        left[k + 1 :] -= factor[k + 1 :, k] ** 2
    return factor, order


def orthogonal_columns(factor: np.ndarray, most_sweeps: int = 60) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal; ``factor @ factor.T`` stays the same.

    Each turn rotates disjoint pairs at once, paired off as in a round-robin
    tournament, so that a sweep meets every pair.
    """
    columns = factor.shape[1]
    factor = np.column_stack([factor, np.zeros((len(factor), columns % 2))])
    players = np.arange(factor.shape[1])
    half = len(players) // 2
    for _ in range(most_sweeps):
        settled = True
        for _ in range(len(players) - 1):
            first, second = players[:half], players[half:][::-1]
            a, b = factor[:, first], factor[:, second]
            aa, bb, ab = (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0)
            crooked = np.abs(ab) > 1e-15 * np.sqrt(aa * bb)
            if crooked.any():
                settled = False
                slope = (bb - aa)[crooked] / (2 * ab[crooked])
                tangent = np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope))
                cosine = 1 / np.hypot(1, tangent)
                sine = cosine * tangent
                a, b = a[:, crooked], b[:, crooked]
                factor[:, first[crooked]] = cosine * a - sine * b
                factor[:, second[crooked]] = sine * a + cosine * b
            players[1:] = np.roll(players[1:], 1)
        if settled:
            break
    return factor[:, :columns]
