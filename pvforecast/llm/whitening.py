"""Whitening of embeddings: uncorrelated components of unit variance.

Spark sums up the centred covariance. Its leading eigenvectors are found on the
driver, whose work depends on the number of dimensions only: Householder
reflections make the matrix tridiagonal, Sturm counts bracket each eigenvalue,
and inverse iteration gives its vector. The small projection then travels to
every task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pvforecast.llm.common import keep, read_corpus
from pvforecast.llm.vectors import as_matrix, integer_vectors, summed_cells

COMPONENTS = 16
MAX_DIMENSIONS = 2048
SCALE = 64
OFFSET = 1_000_000

_PRECISION = np.finfo(float).eps
_SCHEMA = ("vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, "
           "identity_error double")


def tridiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and side diagonal of a similar tridiagonal matrix, and the reflections that lead to it."""
    a, reflections = matrix.copy(), []
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        side = -np.copysign(np.linalg.norm(v), v[0])
        v[0] -= side
        length = np.linalg.norm(v)
        v = v / length if length > 0 else v
        rest = a[k + 1:, k + 1:]
        p = rest @ v
        p -= (v @ p) * v
        rest -= 2 * (np.outer(v, p) + np.outer(p, v))
        a[k + 1, k] = side
        reflections.append(v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), reflections


def eigenvalues_below(diagonal: np.ndarray, side: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix lie below each limit (Sturm's count)."""
    tiny = _PRECISION * max(np.abs(diagonal).max(), np.abs(side).max(initial=0.0)) ** 2 + np.finfo(float).tiny
    pivot = diagonal[0] - limits
    below = (pivot < 0).astype(int)
    for d, e in zip(diagonal[1:], side, strict=True):
        pivot = d - limits - e * e / np.where(np.abs(pivot) < tiny, -tiny, pivot)
        below += pivot < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, side: np.ndarray, count: int) -> np.ndarray:
    """The `count` largest eigenvalues, falling, each by bisection to double precision."""
    around = np.abs(np.append(side, 0)) + np.abs(np.append(0, side))
    low, high = (np.full(count, x) for x in ((diagonal - around).min(), (diagonal + around).max()))
    high = high + _PRECISION * np.abs(high)
    wanted = len(diagonal) - 1 - np.arange(count)
    for _ in range(120):
        middle = (low + high) / 2
        above = eigenvalues_below(diagonal, side, middle) <= wanted
        low, high = np.where(above, middle, low), np.where(above, high, middle)
    return (low + high) / 2


def leading_eigenvectors(diagonal: np.ndarray, side: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A unit eigenvector for each eigenvalue, in rows, by inverse iteration.

    Vectors of eigenvalues that lie close together would all lean towards the
    same one, so each is kept orthogonal to those found before in its cluster.
    """
    matrix = np.diag(diagonal) + np.diag(side, 1) + np.diag(side, -1)
    norm = np.abs(matrix).sum(axis=0).max()
    vectors = np.zeros((len(values), len(diagonal)))
    first = 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > 1e-3 * norm:
            first = k
        shifted = matrix - np.eye(len(diagonal)) * (value + (k - first + 1) * 4 * _PRECISION * norm)
        v = np.random.default_rng(k).normal(size=len(diagonal))
        for _ in range(4):
            v = np.linalg.solve(shifted, v / np.linalg.norm(v))
            for _ in range(2):
                v -= vectors[first:k].T @ (vectors[first:k] @ v)
        vectors[k] = v / np.linalg.norm(v)
    return vectors


def principal_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to `count` largest eigenvalues and their unit eigenvectors in rows; those without variance are left out."""
    diagonal, side, reflections = tridiagonalise(covariance)
    values = leading_eigenvalues(diagonal, side, min(count, len(diagonal)))
    values = values[values > len(diagonal) * _PRECISION * np.trace(covariance)]
    vectors = leading_eigenvectors(diagonal, side, values)
    for k in reversed(range(len(reflections))):
        part = vectors[:, k + 1:]
        part -= 2 * np.outer(part @ reflections[k], reflections[k])
    return values, vectors


@dataclass(frozen=True)
class Whitening:
    """What turns a vector x into its whitened components: centre sums / n, and scaled eigenvectors in rows."""

    n: int
    sums: np.ndarray
    projection: np.ndarray
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """n * x - sums, exact in integers."""
        return self.n * x - self.sums

    def components(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) / self.n @ self.projection.T

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Sum of squares of n * x - sums; null where it exceeds 64 bits."""
        centred = self.centred(x)
        if float(np.abs(centred).max(initial=0)) ** 2 * centred.shape[1] < 2.0**62:
            return (centred**2).sum(axis=1).tolist()
        exact = (sum(v * v for v in row) for row in centred.tolist())
        return [v if v < 1 << 63 else None for v in exact]


def _covariance(rows: DataFrame, n: int, size: int, centred) -> np.ndarray:
    """Covariance, divisor n, of what `centred` makes of each batch of x."""
    upper = np.triu_indices(size)

    def products(x: np.ndarray) -> np.ndarray:
        z = centred(x)
        return (z.T @ z)[upper]

    full = np.zeros((size, size))
    full[upper] = summed_cells(rows, products, "double") / n
    return full + np.triu(full, 1).T


def fit_whitening(distinct: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on a column x of different integer vectors; None if they do not vary."""
    totals = summed_cells(distinct, lambda x: np.append(x.sum(axis=0), len(x)), "bigint")
    if not len(totals):
        return None
    if len(totals) - 1 > MAX_DIMENSIONS:
        raise ValueError(f"vectors have {len(totals) - 1} dimensions; the covariance is solved for {MAX_DIMENSIONS} at most")
    n, sums = int(totals[-1]), totals[:-1]
    covariance = _covariance(distinct, n, len(sums), lambda x: (n * x - sums) / n)
    if not np.trace(covariance) > 0:
        return None
    values, vectors = principal_components(covariance, components)
    return Whitening(n, sums, vectors / np.sqrt(values)[:, None], values / np.trace(covariance))


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened components of integer vectors (vec_id, x), one row for each vector and component.

    The model is fitted on each different vector once, so that copies carry no
    weight. `deviation` is the vector's exact squared distance from the mean times
    n squared, `explained` the component's share of all variance, and
    `identity_error` the largest difference between the whitened covariance and the
    identity, measured on the vectors that served for fitting. Without two
    different vectors there is no variance, and the result is empty. Components
    without variance are left out.
    """
    distinct = keep(vectors.select("x").distinct(), "distinct-vectors")
    model = fit_whitening(distinct, components)
    if model is None:
        return vectors.sparkSession.createDataFrame([], _SCHEMA)
    size = len(model.projection)
    mean = summed_cells(distinct, lambda x: model.components(x).sum(axis=0), "double") / model.n
    error = float(np.abs(_covariance(distinct, model.n, size, lambda x: model.components(x) - mean) - np.eye(size)).max())

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x, n = as_matrix(batch.column("x")), batch.num_rows
            row = pa.array(np.repeat(np.arange(n), size))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(row), pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), n)),
                 pa.array(np.full(n * size, model.n)), pa.array(model.deviations(x), pa.int64()).take(row),
                 pa.array(model.components(x).ravel()), pa.array(np.tile(model.explained, n)), pa.array(np.full(n * size, error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.select("vec_id", "x").mapInArrow(project, _SCHEMA)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 16 leading whitened components of every embedding."""
    return whiten(integer_vectors(read_corpus(spark, data_dir, "embeddings"), SCALE, OFFSET))
