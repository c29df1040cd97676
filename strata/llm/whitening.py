"""Whitening of embeddings: uncorrelated components of variance one, in order of the variance they explain.

The centred vectors are the rows of a tall matrix. Each pass over them sums the products of their
columns, takes the Cholesky factor of the sums (shifted a little, so that it exists even if columns
depend on each other) and solves it away. After three such passes the columns are orthogonal, and the
product of the factors holds all that is to be known about them: its singular values and vectors
give the components, more exactly than the covariance itself would.

Vectors have integer components, so that sums, and with them the mean, don't depend on the order of
rows or tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from strata.session import ship_package

PASSES = 3
GATHERED = 8  # partial sums that reach the driver; each has the size of the covariance
NO_VARIANCE = 1e-12  # of the largest standard deviation: what a component must exceed to count as one


@dataclass(frozen=True)
class Whitening:
    """What was fitted: ``whitened = (n * vector - sums) / n @ directions``."""

    n: int
    sums: np.ndarray  # of the vectors, exact
    directions: np.ndarray  # one column per component
    variances: np.ndarray  # falling
    total_variance: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return (self.n * vectors - self.sums) / self.n


def _matrix(column: pa.ListArray, dims: int) -> np.ndarray:
    """Vectors as the rows of a matrix; shorter and missing ones are filled up with zeros."""
    values, sizes = column.flatten().to_numpy(zero_copy_only=False), column.value_lengths().fill_null(0).to_numpy()
    if len(values) == len(sizes) * dims:
        return values.reshape(len(sizes), dims)
    rows = np.zeros((len(sizes), dims), np.int64)
    rows[np.arange(dims) < sizes[:, None]] = values
    return rows


def _summed(vectors: DataFrame, dims: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all vectors of what ``part`` makes of the matrix of some of them."""
    def of_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from packed(part(_matrix(batch.column("vector"), dims)) for batch in batches if batch.num_rows)

    def of_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from packed(np.frombuffer(value, kind) for batch in batches for value in batch.column("sum").to_pylist())

    def packed(parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = None
        for value in parts:
            total = value if total is None else total + value
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sum"])

    empty = part(np.zeros((0, dims), np.int64))
    kind = empty.dtype
    sums = vectors.select("vector").mapInArrow(of_vectors, "sum binary").repartition(GATHERED).mapInArrow(of_sums, "sum binary")
    return sum((np.frombuffer(row["sum"], kind).reshape(empty.shape) for row in sums.collect()), empty)


def _shifted_cholesky(products: np.ndarray) -> np.ndarray:
    """The upper triangular factor of ``products``, shifted by as little as rounding needs."""
    shift = len(products) * np.finfo(float).eps * products.diagonal().max()
    while True:
        try:
            return np.linalg.cholesky(products + shift * np.eye(len(products))).T
        except np.linalg.LinAlgError:
            shift *= 10


def fit_whitening(vectors: DataFrame, k: int) -> Whitening:
    """Fit up to ``k`` components on all rows of ``vectors``, whose column vector is an array of integers.

    Fewer components result if the vectors vary in fewer directions: none for less than two different
    vectors or an empty table. Shorter vectors are filled up with zeros; repeated rows count as often as
    they occur. Missing vectors and other columns are ignored.
    """
    ship_package(vectors.sparkSession)
    vectors = vectors.where("vector IS NOT NULL")
    n, dims = vectors.agg(F.count("vector"), F.max(F.size("vector"))).first()
    dims = dims or 0
    sums = _summed(vectors, dims, lambda rows: rows.sum(axis=0, dtype=np.int64))

    def gram(factor: np.ndarray) -> np.ndarray:
        def part(rows: np.ndarray) -> np.ndarray:
            solved = np.linalg.solve(factor.T, ((n * rows - sums) / n).T)
            return solved @ solved.T

        return _summed(vectors, dims, part)

    factor = np.eye(dims)
    for _ in range(PASSES):
        products = gram(factor)
        if not products.any():  # no vector differs from the mean
            return Whitening(n, sums, np.zeros((dims, 0)), np.zeros(0), 0.0)
        factor = _shifted_cholesky(products) @ factor
    _, values, directions = np.linalg.svd(factor)
    real = values > NO_VARIANCE * values[0]
    variances, directions = np.square(values[real]) / n, directions[real]
    # Of the two directions of a component, take the one whose largest entry is positive.
    signs = np.sign(directions[np.arange(len(directions)), np.abs(directions).argmax(axis=1)])
    return Whitening(n, sums, (directions.T * signs / np.sqrt(variances))[:, :k], variances[:k], float(variances.sum()))


def with_whitened(vectors: DataFrame, fit: Whitening, whitened: str = "whitened") -> DataFrame:
    """Add column ``whitened``, an array with one value per component, missing where the vector is.

    A column of that name is replaced."""
    ship_package(vectors.sparkSession)

    @arrow_udf("array<double>")
    def transform(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = fit.centred(_matrix(batch, len(fit.sums))) @ fit.directions
            ends = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()), mask=batch.is_null())

    return vectors.withColumn(whitened, transform("vector"))


def identity_error(vectors: DataFrame, fit: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at its worst entry."""
    def part(rows: np.ndarray) -> np.ndarray:
        found = fit.centred(rows) @ fit.directions
        return found.T @ found

    vectors = vectors.where("vector IS NOT NULL")
    covariance = _summed(vectors, len(fit.sums), part) / max(fit.n, 1)
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))
