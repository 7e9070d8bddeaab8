"""Whitened embeddings against NumPy's own eigenvectors."""

import os

import numpy as np
import pytest

from metrolens.llm import queries, whitening

SCHEMA = "vec_id long, vector array<long>, label string"


def _check(rows, vectors, components):
    ids, x = list(vectors), np.array(list(vectors.values()), dtype=float)
    centred = x - x.mean(0)
    covariance = centred.T @ centred / len(x)
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    expected = centred @ directions / np.sqrt(values)
    got = np.full((len(x), components), np.nan)
    place = {name: i for i, name in enumerate(ids)}
    total = np.array(list(vectors.values()), dtype=object).sum(0)
    for r in rows:
        got[place[r["vec_id"]], r["component"] - 1] = r["whitened"]
        assert r["n"] == len(x) and r["identity_error"] < 1e-9
        assert r["explained"] == pytest.approx(values[r["component"] - 1] / np.trace(covariance), rel=1e-9)
        assert r["deviation"] == sum((len(x) * a - s)**2 for a, s in zip(vectors[r["vec_id"]], total, strict=True))
    assert len(rows) == got.size
    got *= np.sign((got * expected).sum(0))
    assert np.abs(got - expected).max() < 1e-6


def test_whitens_all_finite_embeddings(spark, data_root):
    for folder in ("sf0.01", "odd"):
        data_dir = os.path.join(data_root, folder)
        raw = {r["vec_id"]: r["embedding"] for r in spark.read.parquet(f"{data_dir}/embeddings.parquet").collect()}
        vectors = {k: [int(np.floor(64 * c)) + 1_000_000 for c in v] for k, v in raw.items()
                   if v is not None and None not in v and np.isfinite(v).all()}
        _check(queries.whitened_vectors(spark, data_dir).collect(), vectors, 32)


def test_odd_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = {i: [int(v) for v in rng.integers(0, 9, 3) * 10**14] for i in range(20)}
    rows = [(k, v, "a") for k, v in vectors.items()] + [(90, None, "a"), (91, [1, None, 2], None), (92, [1, 2], "b"),
                                                       (93, [], "b")]
    table = spark.createDataFrame(rows, SCHEMA)
    _check(whitening.whiten(table.repartition(7), 2).collect(), vectors, 2)
    assert {r["component"] for r in whitening.whiten(table, 32).collect()} == {1, 2, 3}
    assert whitening.whiten(table.limit(0)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [4, 5], "a"), (2, [4, 5], "a")], SCHEMA)).count() == 0


@pytest.mark.parametrize("values", [[3] * 8, [5, 5, 5, 1, 1, 0, 0, 0], [0] * 4, [2], [1 + i * 1e-13 for i in range(30)]])
def test_eigenvectors_of_clustered_values(values):
    turn = np.linalg.qr(np.random.default_rng(len(values)).standard_normal((len(values), len(values))))[0]
    for basis in (np.eye(len(values)), turn):
        matrix = basis @ np.diag(np.array(values, float)) @ basis.T
        found, vectors = whitening.leading_eigenpairs(matrix, len(values))
        assert np.allclose(found, sorted(values, reverse=True), atol=1e-13)
        assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
        assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12)
