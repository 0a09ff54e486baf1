"""Whitening of embeddings: centred, turned to their principal components and scaled to unit variance.

The centred rows A are factored as Q R by shifted Cholesky QR.  A pass over the data sums the Gram matrix of the
rows solved through the factors so far; its Cholesky factor is the next one.  A small shift keeps the
factorisation from breaking off on nearly dependent dimensions.  The factors multiply to R, whose singular vectors and
values are those of A.  What the driver holds depends on the dimensions alone, never on the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_EPS = np.finfo(float).eps
#: Passes made at most; two are enough unless dimensions depend on each other.
PASSES = 8


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    return np.asarray(vectors.combine_chunks().flatten() if isinstance(vectors, pa.ChunkedArray) else vectors.flatten()).reshape(-1, size)


def _solve(rows: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """The rows Z with Z @ upper = rows."""
    out = np.empty(rows.shape[::-1])
    for k, row in enumerate(rows.T):
        out[k] = (row - upper[:k, k] @ out[:k]) / upper[k, k]
    return out.T


@dataclass
class Whitening:
    """A fitted transform: whole vectors in, one number for each component out."""

    n: int
    sums: np.ndarray  # exact for integer vectors
    components: np.ndarray  # unit vectors, one to a column, by falling variance
    variances: np.ndarray  # along the components, with divisor n
    total: float  # variance of all dimensions together

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """`rows` less the mean.  For integers the whole part of the mean goes first, which loses no digits."""
        if rows.dtype.kind == "i":
            whole, rest = np.divmod(self.sums, self.n)
            return (rows - whole) - rest / self.n
        return rows - self.sums / self.n

    def whiten(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) @ self.components / np.sqrt(self.variances)


def _summed(rows: DataFrame, vector: str, size: int, of: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of `of(matrix of rows)` over all rows, an array whose size depends on the dimensions only."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = of(_matrix(batch.column(0), size)).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "value"])

    parts = rows.select(vector).mapInArrow(add, f"cell long, value {kind}")
    return parts.groupBy("cell").agg(F.sum("value").alias("value")).orderBy("cell").toArrow()["value"].to_numpy()


def usable(rows: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector is not null or empty and holds finite numbers only.

    If vectors differ in length, those of the most common length stay (of equally common ones, the greatest).
    """
    bad = lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf"))
    whole = rows.where(F.coalesce((F.size(vector) > 0) & ~F.exists(vector, bad), F.lit(False)))
    common = whole.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return whole.where(F.size(vector) == common["size"]) if common else whole


def fit_whitening(rows: DataFrame, vector: str = "embedding", components: int | None = None) -> Whitening | None:
    """Learns the transform from all rows of `rows`, which hold numbers only and are equally long.

    At most `components` are kept.  Directions in which the rows don't vary have none, since nothing can scale them to
    unit variance.  Without any rows there is no transform.
    """
    size = rows.select(F.size(vector)).first()
    if size is None:
        return None
    size, whole = size[0], rows.schema[vector].dataType.elementType.typeName() in ("long", "integer", "short", "byte")
    n = rows.count()
    sums = _summed(rows, vector, size, lambda x: x.sum(axis=0, dtype=np.int64 if whole else np.float64), "long" if whole else "double")
    fitted = Whitening(n, sums, np.eye(size), np.ones(size), 0.0)
    factor = np.eye(size)
    for turn in range(PASSES):
        upper = factor

        def gram(x: np.ndarray) -> np.ndarray:
            solved = _solve(fitted.centred(x), upper)
            return solved.T @ solved

        product = _summed(rows, vector, size, gram, "double").reshape(size, size)
        spread, turned = np.linalg.eigh((product + product.T) / 2)
        if turn == 0:
            fitted.total = float(np.trace(product)) / n
            if fitted.total == 0:
                break
        elif np.all((np.abs(spread - 1) < 1e-6) | (spread < 1e-12)):
            break
        shift = 11 * (n * size + size * (size + 1)) * _EPS * spread[-1]
        factor = np.linalg.cholesky(product + shift * np.eye(size)).T @ factor
    # What is left between the solved rows and orthonormal ones is the last factor.
    factor = turned * np.sqrt(np.maximum(spread, 0)) @ turned.T @ (factor if fitted.total else np.eye(size))
    _, scale, directions = np.linalg.svd(factor)
    kept = np.flatnonzero(scale > scale[0] * size * 1e-12)[:components]
    fitted.components, fitted.variances = directions[kept].T, scale[kept] ** 2 / n
    return fitted


def whiten(rows: DataFrame, model: Whitening, vector: str = "embedding", whitened: str = "whitened") -> DataFrame:
    """`rows` with an array column that holds one number for each component.  An existing column of that name is replaced."""
    size = len(model.sums)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out = model.whiten(_matrix(batch, size))
            yield pa.ListArray.from_arrays(pa.array(np.arange(len(out) + 1) * out.shape[1], pa.int32()), pa.array(out.ravel()))

    return rows.withColumn(whitened, F.arrow_udf(apply, "array<double>").asNondeterministic()(F.col(vector)))


def identity_error(rows: DataFrame, model: Whitening, vector: str = "embedding") -> float:
    """The largest difference between the covariance of the whitened rows and the identity matrix."""
    size, found = len(model.sums), len(model.variances)
    if not found:
        return 0.0
    # Sums of the products and of the numbers themselves, as whitened rows are centred but for rounding.
    def moments(x: np.ndarray) -> np.ndarray:
        white = model.whiten(x)
        return np.vstack([white.T @ white, white.sum(axis=0)])

    got = _summed(rows, vector, size, moments, "double").reshape(found + 1, found) / model.n
    return float(np.abs(got[:-1] - np.outer(got[-1], got[-1]) - np.eye(found)).max())
