"""Whitening and clustering of embeddings against numpy on small made-up vectors."""

import hashlib
import math

import numpy as np
import pyarrow as pa
import pytest

from kpiwatch.llm import vector_clusters, whitening
from kpiwatch.llm.common import text_session
from kpiwatch.llm.eigen import leading_eigenpairs

VECTORS = "vec_id long, embedding array<float>, label int, cluster string, v string, deviation int"
ODD = [None, [], [1.0], [None] * 64, [math.nan] + [0.5] * 63, [math.inf] + [0.5] * 63]


def table(spark, vectors, ids=None):
    """Embeddings beside columns whose names the operators use themselves."""
    text_session(spark)
    ids = range(len(vectors)) if ids is None else ids
    return spark.createDataFrame([(i, v, None, "x", "y", 1) for i, v in zip(ids, vectors, strict=True)], VECTORS)


def floats(rng, n, size=64):
    """Made-up vectors of unequal variance, single precision as stored."""
    return (rng.standard_normal((n, size)) * np.linspace(0.05, 0.4, size)).astype(np.float32)


@pytest.mark.parametrize("a", [
    np.cov(np.random.default_rng(1).standard_normal((400, 64)).T), np.eye(6), np.zeros((4, 4)), np.array([[2.0]]),
    np.diag([3.0, 3, 2, 2, 1, 0]), np.kron(np.eye(8), np.ones((4, 4))) * 1e6,
], ids=["random", "identity", "zero", "one", "repeated", "blocks"])
def test_eigenpairs(a):
    values, vectors = leading_eigenpairs(a, 32)
    size = np.abs(a).max() + 1e-300
    assert np.allclose(values, np.linalg.eigvalsh(a)[::-1][:32], atol=1e-12 * size * len(a))
    assert np.allclose(a @ vectors, vectors * values, atol=1e-12 * size * len(a))
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


def test_whitening_equals_numpy(spark):
    vectors = floats(np.random.default_rng(2), 700)
    vectors[5] = vectors[6]
    docs = table(spark, [*vectors.tolist(), *ODD], [*range(699), None, *range(900, 900 + len(ODD))])
    fitted = whitening.fit_whitening(docs)
    x = np.floor(vectors.astype(float) * 64).astype(int) + 1_000_000
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(axis=0)) @ directions[:, ::-1][:, :32] / np.sqrt(values[::-1][:32])
    rows = {r.vec_id: r for r in whitening.whiten(docs, fitted).collect()}
    assert set(rows) == {*range(699), None}
    got = np.array([rows[i if i < 699 else None].whitened for i in range(700)])
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-8)
    assert np.allclose(got * np.sign(got[0] * want[0]), want, atol=1e-8)
    assert np.allclose(fitted.explained, values[::-1][:32] / values.sum(), rtol=1e-10)
    sums = x.sum(axis=0)
    assert all(rows[i].deviation == sum((700 * int(v) - int(s)) ** 2 for v, s in zip(x[i], sums)) for i in range(699))
    assert whitening.identity_error(docs, fitted) < 1e-9


def test_whitening_of_few_rows(spark):
    for vectors, components in [([], 0), (ODD[:2], 0), ([[0.5] * 8], 0), ([[0.5] * 8] * 3, 0), (np.eye(4, 8).tolist(), 3)]:
        docs = table(spark, vectors)
        fitted = whitening.fit_whitening(docs)
        assert [len(r.whitened) for r in whitening.whiten(docs, fitted).collect()] == [components] * fitted.n
        assert whitening.identity_error(docs, fitted) < 1e-9


def brute_clusters(x, ids, n_clusters, rounds):
    """Clusters by comparing every vector with every centroid in whole numbers."""
    order = sorted(range(len(x)), key=lambda i: hashlib.sha256(f"2:{ids[i]}".encode()).hexdigest())
    centroids = x[order[:n_clusters]].copy()
    for step in range(rounds + 1):
        distance = ((x[:, None] - centroids) ** 2).sum(axis=2)
        found = distance.argmin(axis=1)
        if step < rounds:
            for k in np.unique(found):
                centroids[k] = x[found == k].sum(axis=0) // (found == k).sum()
    return found, distance.min(axis=1), centroids


@pytest.mark.parametrize("n", [900, 12])
def test_clusters_equal_brute_force(spark, tmp_path, n):
    rng = np.random.default_rng(3)
    vectors = floats(rng, n)
    vectors[n // 3 : n // 2] = vectors[0]
    path = str(tmp_path)
    table(spark, [*vectors.tolist(), *ODD, [0.1] * 63, [0.1] * 65]).write.parquet(path + "/embeddings.parquet")
    found, distance, centroids = brute_clusters(np.floor(vectors.astype(float) * 256).astype(int), range(n), 40, 5)
    rows = {r.vec_id: r for r in vector_clusters.clustered_embeddings(spark, path).collect()}
    assert set(rows) == set(range(n))
    for i, r in rows.items():
        assert (r.cluster, r.distance, r.inertia) == (found[i], distance[i], distance.sum())
        assert r.cluster_inertia == distance[found == found[i]].sum()
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[found[i]])).encode()).hexdigest()


def test_cells_bound_products_and_save_distances():
    x = np.floor(floats(np.random.default_rng(4), 3000) * 256).astype(np.int64)
    cells = vector_clusters.Cells(x.min(axis=0), (x.max(axis=0) - x.min(axis=0)) // 64 + 1)
    packed = cells.pack(x)
    assert packed.shape == (3000, 48) and (cells.unpack(packed) == (x - cells.low) // cells.width).all()
    least, most = cells.bounds(x[:40])
    cell, dimension = cells.unpack(packed), np.arange(64)
    exact = -2 * x[:, :, None] * x[:40].T
    assert (least[dimension, cell] <= exact).all() and (exact <= most[dimension, cell]).all()
    lookup = vector_clusters.Lookup(cells, x[:40], least, most)
    found, taken = lookup.nearest(pa.record_batch({"cells": [row.tobytes() for row in packed]}), x)
    assert (found == ((x[:, None] - x[:40]) ** 2).sum(axis=2).argmin(axis=1)).all()
    assert taken < 3000 * 40 / 4


def test_clusters_without_vectors(spark, tmp_path):
    table(spark, ODD).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert vector_clusters.clustered_embeddings(spark, str(tmp_path)).collect() == []
    docs = table(spark, [[1e9] * 64])
    with pytest.raises(ValueError, match="smaller"):
        vector_clusters.cluster(docs, 64, docs["vec_id"])
