"""Whitening of embeddings: principal components of equal spread, uncorrelated.

The covariance is added up on Spark in whole numbers. It has one row and column for each
entry of a vector, however many vectors there are, so its eigenvectors are found at once by
spectral divide and conquer: the polar factor of the covariance less a shift is +1 on the
eigenvectors above the shift and -1 on those below, which splits the space into two that are
solved in the same way. The components are then broadcast, and every task whitens its rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.arrow import list_array
from loanlens.llm.vectors import common_length, matrix, total, whole_vectors
from loanlens.session import cut_lineage

PRECISION = np.finfo(float).eps
ROWS_AT_ONCE = 4096  # products of whole numbers below 2^25 stay exact in a double's 53 bits only if few are added


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of ``a`` by QR-based dynamically weighted Halley iteration: each
    step maps all singular values towards 1 with the weights that suit the smallest one."""
    x, low = a / max(np.linalg.norm(a), np.finfo(float).tiny), PRECISION / 8
    identity = np.eye(len(a))
    for _ in range(20):
        square = low * low
        d = np.cbrt(4 * (1 - square) / square**2)
        root = np.sqrt(1 + d)
        p = root + np.sqrt(max(0.0, 8 - 4 * d + 8 * (2 - square) / (square * root))) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        both, _ = np.linalg.qr(np.vstack([np.sqrt(r) * x, identity]))
        new = q / r * x + (p - q / r) / np.sqrt(r) * both[:len(a)] @ both[len(a):].T
        low = min(1.0, low * (p + q * square) / (1 + r * square))
        moved, x = np.linalg.norm(new - x), new
        if moved < 1e-13 * np.sqrt(len(a)) and 1 - low < 1e-15:
            break
    return x


def split(a: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of two invariant subspaces of the symmetric matrix ``a``, that of the
    larger eigenvalues first; None if all eigenvalues are equal."""
    size, mean = len(a), np.trace(a) / len(a)
    spread = np.linalg.norm(a - mean * np.eye(size)) / np.sqrt(size)
    if size < 2 or spread <= 8 * PRECISION * abs(mean):
        return None
    # The mean always parts the eigenvalues. Should one lie on it, a shift nearby does.
    for step in (0, 1e-3, -1e-3, 1e-2, -1e-2, 0.05, -0.05):
        sign = polar_factor(a - (mean + step * spread) * np.eye(size))
        above = (sign + sign.T) / 4 + np.eye(size) / 2
        rank = round(np.trace(above))
        if 0 < rank < size and np.linalg.norm(above @ above - above) < 1e-10 * size:
            break
    else:
        return None
    start = np.random.default_rng(0).standard_normal((size, rank))
    for _ in range(3):
        start, _ = np.linalg.qr(above @ start)
    basis, _ = np.linalg.qr(start, mode="complete")
    return basis[:, :rank], basis[:, rank:]


def leading_components(a: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of the symmetric matrix ``a``, falling, and their unit
    eigenvectors as columns."""
    parts = split(a)
    if parts is None:
        return np.diag(a)[:count].copy(), np.eye(len(a))[:, :count]
    values, vectors = [], []
    for basis in parts:
        if count > 0:
            inner = basis.T @ a @ basis
            found = leading_components((inner + inner.T) / 2, count)
            values.append(found[0])
            vectors.append(basis @ found[1])
            count -= len(found[0])
    return np.concatenate(values), np.hstack(vectors)


@dataclass(frozen=True)
class Whitening:
    """What all rows are whitened with. ``centre`` is the mean rounded to whole numbers, and
    ``rest`` is n times what the mean exceeds it by."""

    n: int
    centre: np.ndarray
    rest: np.ndarray
    values: np.ndarray  # eigenvalues, falling
    vectors: np.ndarray  # eigenvectors, as columns
    trace: float

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return (x - self.centre - self.rest / self.n) @ (self.vectors / np.sqrt(self.values))


def fit(distinct: DataFrame, size: int, count: int) -> Whitening | None:
    """Learn from the vectors ``x`` of a table that holds each one once; None without vectors.
    Components without any spread are left out."""
    def add_vectors(batch: pa.RecordBatch) -> np.ndarray:
        x = matrix(batch["x"], size)
        return np.append(x.sum(axis=0, dtype=np.int64), len(x))

    *sums, n = total(distinct, size + 1, add_vectors)
    if not n:
        return None
    centre = np.array([(2 * s + n) // (2 * n) for s in sums], dtype=np.int64)
    rest = [s - n * int(c) for s, c in zip(sums, centre)]

    def add_products(batch: pa.RecordBatch) -> np.ndarray:
        products = np.zeros((size, size), np.int64)
        x = matrix(batch["x"], size) - centre
        exact = np.abs(x).max(initial=0) ** 2 * ROWS_AT_ONCE < 2**53
        for start in range(0, len(x), ROWS_AT_ONCE):
            part = x[start:start + ROWS_AT_ONCE].astype(float if exact else np.int64)
            products += (part.T @ part).astype(np.int64)
        return products.ravel()

    products = total(distinct, size * size, add_products)
    covariance = np.array([[(n * products[i * size + j] - rest[i] * rest[j]) / n**2 for j in range(size)] for i in range(size)])
    values, vectors = leading_components(covariance, min(count, size))
    spread = values > size * PRECISION * values.max(initial=0)
    return Whitening(n, centre, np.array(rest, dtype=float), values[spread], vectors[:, spread], float(np.trace(covariance)))


def whitening_error(distinct: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity at most."""
    count = len(model.values)

    def add_products(batch: pa.RecordBatch) -> np.ndarray:
        white = model.whiten(matrix(batch["x"], len(model.centre)))
        return (white.T @ white).ravel()

    covariance = np.array(total(distinct, count * count, add_products, float)).reshape(count, count) / model.n
    return float(np.abs(covariance - np.eye(count)).max(initial=0))


def whitened(vectors: DataFrame, key: str = "vec_id", column: str = "embedding", scale: int = 64, count: int = 16) -> DataFrame:
    """``key, n, deviation, whitened, explained, identity_error`` for every row with a vector.

    Entries c count as floor(``scale`` * c), and the model learns from each different vector
    once; n is how many there are. ``whitened`` has up to ``count`` numbers, one for each
    component in order of falling spread, and ``explained`` has each component's share of all
    spread. ``deviation`` is the squared distance from the mean, times n². ``identity_error`` is
    how far the whitened vectors' covariance is from the identity at most, measured on them.

    Rows without a vector, or with an entry that is null, infinite or not a number, are left
    out, and so are vectors of another length than most. Repeated rows stay. Components
    without spread are left out: a table of equal vectors has none. Other columns are ignored."""
    size = common_length(vectors, column)
    rows = whole_vectors(vectors, key, column, scale, size)
    distinct = cut_lineage(rows.select("x").distinct())
    model = fit(distinct, size, count)
    result = f"{key} {vectors.schema[key].dataType.simpleString()}, square long, product long, whitened array<double>"
    if model is None:
        model = Whitening(0, np.zeros(size, np.int64), np.zeros(size), np.zeros(0), np.zeros((size, 0)), 0.0)
    error = whitening_error(distinct, model) if model.n else 0.0
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            x = matrix(batch["x"], size)
            near, white = x - own.centre, own.whiten(x)
            yield pa.RecordBatch.from_arrays([
                batch[key], pa.array((near * near).sum(axis=1)), pa.array(near @ own.rest.astype(np.int64)),
                list_array(np.full(len(x), white.shape[1]), pa.array(white.ravel())),
            ], [key, "square", "product", "whitened"])

    # The sum of (n * x - S)², with x and S counted from the rounded mean.
    number = lambda value: F.lit(str(value)).cast("decimal(38,0)")
    constant = sum(int(r) ** 2 for r in model.rest)
    deviation = (F.col("square").cast("decimal(38,0)") * number(model.n) * number(model.n)
                 - F.col("product").cast("decimal(38,0)") * number(2 * model.n) + number(constant))
    explained = [float(v) / model.trace for v in model.values] if model.trace else []
    return rows.mapInArrow(apply, result).select(
        key, F.lit(model.n).cast("long").alias("n"), deviation.alias("deviation"), "whitened",
        F.array(*map(F.lit, explained)).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"))
