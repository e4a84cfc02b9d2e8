"""Whitening and clustering of vectors against direct computations on small made-up rows."""

import hashlib
import math
import random

import numpy as np
import pytest

from loanlens.llm import centroids, whitening

# ``x``, ``n`` and ``cluster`` are also names that the operators use.
SCHEMA = "vec_id long, embedding array<float>, x string, n string, cluster string"


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, "a", "b", "c") for i, v in vectors], SCHEMA)


def odd_rows(size):
    return [(900, None), (901, [math.nan] * size), (902, [None] + [0.0] * (size - 1)), (903, [math.inf] + [0.0] * (size - 1)), (904, []), (905, [1.0])]


def vectors(count, size, seed=1):
    pick = random.Random(seed)
    middle = [[pick.gauss(0, 1) for _ in range(size)] for _ in range(6)]
    found = [(i, [float(np.float32(m + pick.gauss(0, 0.2 + k / size))) for k, m in enumerate(middle[i % 6])]) for i in range(count)]
    return found + [(i, found[0][1]) for i in range(count, count + 30)] + [found[3], found[3]]


@pytest.mark.parametrize("eigenvalues", [[9, 4, 1], [5, 3, 3, 1, 1, 0], [0, 0, 0], [2.0**-i for i in range(40)], [7] + [1e-9] * 9])
def test_leading_components(eigenvalues):
    size = len(eigenvalues)
    turn, _ = np.linalg.qr(np.random.default_rng(2).standard_normal((size, size)))
    a = turn * np.array(eigenvalues, float) @ turn.T
    a = (a + a.T) / 2
    values, found = whitening.leading_components(a, 4)
    assert np.allclose(values, sorted(eigenvalues, reverse=True)[:4], atol=1e-13 * max(eigenvalues))
    assert np.allclose(found.T @ found, np.eye(len(values)), atol=1e-13)
    assert np.allclose(a @ found, found * values, atol=1e-13 * max(1, max(eigenvalues)))


def test_whitened_vectors(spark):
    size, rows = 12, vectors(300, 12)
    x = {i: [math.floor(64 * c) for c in v] for i, v in rows}
    distinct = np.array(sorted(set(map(tuple, x.values()))))
    n, sums = len(distinct), distinct.sum(axis=0)
    covariance = np.cov(distinct.T, bias=True)
    values, basis = np.linalg.eigh(covariance)
    values, basis = values[::-1], basis[:, ::-1]
    found = whitening.whitened(frame(spark, rows + odd_rows(size)), count=5).collect()
    assert sorted(r.vec_id for r in found) == sorted(i for i, _ in rows)
    first = next(r for r in found if r.vec_id == 1)
    sign = np.sign(np.array(first.whitened) * ((np.array(x[1]) - sums / n) @ basis[:, :5]))
    for r in found:
        assert r.n == n and r.identity_error < 1e-9
        assert int(r.deviation) == sum((n * c - int(s)) ** 2 for c, s in zip(x[r.vec_id], sums))
        assert np.allclose(r.explained, values[:5] / np.trace(covariance))
        assert np.allclose(r.whitened, (np.array(x[r.vec_id]) - sums / n) @ basis[:, :5] / np.sqrt(values[:5]) * sign, atol=1e-9)


def test_whitening_without_spread(spark):
    assert whitening.whitened(frame(spark, [])).count() == 0
    assert whitening.whitened(frame(spark, odd_rows(3)[:1])).count() == 0
    same = whitening.whitened(frame(spark, [(1, [0.5, 2.0]), (2, [0.5, 2.0])])).collect()
    assert [(r.n, r.deviation, r.whitened, r.explained) for r in same] == [(1, 0, [], [])] * 2
    line = whitening.whitened(frame(spark, [(1, [0.0, 0.0]), (2, [1.0, 1.0])])).collect()
    assert [[abs(round(c, 9)) for c in r.whitened] for r in line] == [[1.0]] * 2


def lloyd(rows, size, clusters, rounds):
    kept = [(i, [math.floor(256 * c) for c in v]) for i, v in rows if v and len(v) == size and all(c is not None and math.isfinite(c) for c in v)]
    at = [v for _, _, v in sorted((hashlib.sha256(f"2:{i}".encode()).hexdigest(), i, v) for i, v in kept)[:clusters]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(at))
    for _ in range(rounds):
        held = [[] for _ in at]
        for _, v in kept:
            held[nearest(v)[1]].append(v)
        at = [[sum(c) // len(h) for c in zip(*h)] if h else old for h, old in zip(held, at)]
    return at, sorted((i, *nearest(v)[::-1]) for i, v in kept)


@pytest.mark.parametrize("count, clusters", [(200, 9), (3, 40)])
def test_clusters(spark, count, clusters):
    rows = vectors(count, 8) if count > 6 else [(i, [i / 10] * 8) for i in range(count)]
    found, about = centroids.clustered(frame(spark, rows + odd_rows(8)), size=8, clusters=clusters, rounds=3)
    at, expected = lloyd(rows, 8, clusters, 3)
    assert sorted(map(tuple, found.collect())) == expected
    about = {r.cluster: r for r in about.collect()}
    assert [about[k].centroid for k in range(len(at))] == at
    assert all(r.cluster_inertia == sum(d for _, c, d in expected if c == k) for k, r in about.items())
    assert {r.inertia for r in about.values()} == {sum(d for *_, d in expected)}


def test_no_vectors_to_cluster(spark):
    found, about = centroids.clustered(frame(spark, odd_rows(8)), size=8)
    assert found.count() == about.count() == 0


def test_pivots_rule_out_centroids_without_changing_the_nearest():
    pick = np.random.default_rng(4)
    at = pick.integers(-50, 50, (30, 6))
    at[7] = at[3]  # equally near centroids
    x = np.vstack([pick.integers(-50, 50, (500, 6)), at])
    known = centroids.Centroids(at, centroids.spread_out(at, 5))
    cluster, distance = known.nearest(x, centroids.distances(x, known.pivots))
    every = ((x[:, None] - at[None]) ** 2).sum(axis=2)
    assert (cluster == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
