"""Centroid clustering of embeddings, with a table of pivot distances to skip centroids.

Every vector's distances to a few fixed pivots are computed once and stored beside it. In each
round the centroids' distances to the same pivots bound all other distances from below: by the
triangle inequality, a vector is at least as far from a centroid as their distances to any
pivot differ. Only centroids that may still be the nearest get their exact distance, in whole
numbers, so the result doesn't depend on rounding or on the order of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.arrow import list_array
from loanlens.llm.vectors import matrix, total, whole_vectors
from loanlens.session import cut_lineage

PIVOTS = 16
PAIRS_AT_ONCE = 1 << 16
SLACK = 1e-9  # of a distance, far more than rounding can change it


@dataclass(frozen=True)
class Centroids:
    """Cluster centres, and the fixed pivots that vectors are measured against."""

    at: np.ndarray  # one row of whole numbers for each cluster
    pivots: np.ndarray

    def nearest(self, x: np.ndarray, to_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's cluster, the first of several as near, and its squared distance."""
        least = np.zeros((len(x), len(self.at)))
        for pivot, own in zip(distances(self.at, self.pivots).T, to_pivots.T):
            np.maximum(least, np.abs(own[:, None] - pivot[None, :]), out=least)
        exact = np.full(least.shape, np.iinfo(np.int64).max)
        rows, first = np.arange(len(x)), least.argmin(axis=1)
        exact[rows, first] = squares(x, self.at[first])
        bound = np.sqrt(exact[rows, first].astype(float)) * (1 + SLACK)
        i, j = np.nonzero((least * (1 - SLACK) <= bound[:, None]) & (np.arange(len(self.at)) != first[:, None]))
        for start in range(0, len(i), PAIRS_AT_ONCE):
            a, b = i[start:start + PAIRS_AT_ONCE], j[start:start + PAIRS_AT_ONCE]
            exact[a, b] = squares(x[a], self.at[b])
        cluster = exact.argmin(axis=1)
        return cluster, exact[rows, cluster]


def squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The squared distance of each row of ``x`` from that of ``y``."""
    apart = x.astype(np.int64) - y
    return np.einsum("ij,ij->i", apart, apart)


def distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The distance of each row of ``x`` from each pivot."""
    return np.sqrt(np.stack([squares(x, pivot[None, :]) for pivot in pivots], axis=1).astype(float)) if len(pivots) else np.zeros((len(x), 0))


def spread_out(points: np.ndarray, count: int) -> np.ndarray:
    """``count`` of the points, each as far as possible from those taken before."""
    taken = points[:1]
    while 0 < len(taken) < min(count, len(points)):
        taken = np.vstack([taken, points[distances(points, taken).min(axis=1).argmax()]])
    return taken


def pivot_table(rows: DataFrame, key: str, pivots: np.ndarray) -> DataFrame:
    """``rows`` with each vector's distances ``to_pivots``, stored in the shared folder."""
    size = pivots.shape[1]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = distances(matrix(batch["x"], size), pivots)
            yield pa.RecordBatch.from_arrays(
                [batch[key], batch["x"], list_array(np.full(len(far), far.shape[1]), pa.array(far.ravel()))], [key, "x", "to_pivots"])

    kind = rows.schema[key].dataType.simpleString()
    return cut_lineage(rows.mapInArrow(measure, f"{key} {kind}, x array<int>, to_pivots array<double>"))


def clustered(vectors: DataFrame, key: str = "vec_id", column: str = "embedding", size: int = 64, scale: int = 256,
              clusters: int = 40, rounds: int = 5, draw: str = "2:") -> tuple[DataFrame, DataFrame]:
    """Two tables: ``key, cluster, distance`` for every row with a vector of ``size`` entries,
    and ``cluster, centroid, cluster_inertia, inertia`` for every cluster.

    Entries c count as floor(``scale`` * c). The first centroids are the ``clusters`` vectors
    whose ``draw`` followed by their key has the smallest SHA-256, in that order. Each round puts
    every vector into the cluster with the nearest centroid, the first of several as near, and
    moves the centroids to their vectors' mean, rounded down; one without vectors stays. After
    the last round vectors are assigned once more. ``distance`` is the squared distance from the
    centroid, and the inertias are its sums.

    Vectors that are null, have another length or hold an entry that is null, infinite or not a
    number are left out. Repeated rows count each time; where they share a key, the smaller
    vector is drawn first. With fewer vectors than clusters, each starts one. Other columns are
    ignored."""
    rows = whole_vectors(vectors, key, column, scale, size)
    order = F.sha2(F.concat(F.lit(draw), F.col(key).cast("string")), 256)
    drawn = rows.select("x", order.alias("drawn")).orderBy(F.asc_nulls_last("drawn"), "x").limit(clusters).collect()
    at = np.array([r["x"] for r in drawn], dtype=np.int64).reshape(len(drawn), size)
    pivots = spread_out(at, PIVOTS)
    stored, count = pivot_table(rows, key, pivots), len(at)

    def sums(now: Centroids):
        """Of each cluster: its vectors, how many they are and their squared distances."""
        def add(batch: pa.RecordBatch) -> np.ndarray:
            x = matrix(batch["x"], size)
            cluster, distance = now.nearest(x, matrix(batch["to_pivots"], len(pivots)))
            found = np.zeros((count, size + 2), np.int64)
            np.add.at(found, cluster, np.column_stack([x, np.ones(len(x), np.int64), distance]))
            return found.ravel()
        return add

    for _ in range(rounds):
        found = np.array(total(stored, count * (size + 2), sums(Centroids(at, pivots))), dtype=object).reshape(count, size + 2)
        at = np.array([[s // n for s in row] if n else old.tolist() for old, (*row, n, _) in zip(at, found)], dtype=np.int64).reshape(count, size)
    last = Centroids(at, pivots)
    inertia = np.array(total(stored, count * (size + 2), sums(last)), dtype=object).reshape(count, size + 2)[:, -1].tolist()

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = last.nearest(matrix(batch["x"], size), matrix(batch["to_pivots"], len(pivots)))
            yield pa.RecordBatch.from_arrays([batch[key], pa.array(cluster.astype(np.int32)), pa.array(distance)], [key, "cluster", "distance"])

    kind = vectors.schema[key].dataType.simpleString()
    about = vectors.sparkSession.createDataFrame(
        [(i, at[i].tolist(), inertia[i], sum(inertia)) for i in range(count)],
        "cluster int, centroid array<long>, cluster_inertia long, inertia long")
    return stored.mapInArrow(assign, f"{key} {kind}, cluster int, distance long"), about
