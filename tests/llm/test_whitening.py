"""Whitened embeddings, against numpy's own eigenvectors."""

import numpy as np
import pytest

from platewise.llm import singular, whitening as w

SCHEMA = "vec_id long, embedding array<float>, extra string"


def test_singular_values_and_vectors_of_odd_matrices():
    r = np.random.default_rng(1)
    turn = lambda: np.linalg.qr(r.standard_normal((20, 20)))[0]
    deficient = r.standard_normal((20, 20))
    deficient[:, 3], deficient[:, 7] = 0, deficient[:, 8]
    cluster = turn() @ np.diag([5.0] * 7 + [1.0] * 13) @ turn()
    graded = np.diag(10.0 ** -np.arange(20)) @ r.standard_normal((20, 20))
    for m in (r.standard_normal((64, 64)), deficient, cluster, graded, np.eye(20), np.array([[3.0]])):
        values, vectors = singular.right_singular(m, len(m))
        assert np.allclose(np.sqrt(values), np.linalg.svd(m)[1][:len(values)], rtol=1e-10)
        assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-10
        assert np.abs(m.T @ (m @ vectors) - vectors * values).max() < 1e-12 * values[0]
    assert not len(singular.right_singular(np.zeros((4, 4)), 4)[0])


@pytest.mark.parametrize("parts", [1, 5])
def test_whitening_matches_plain_eigenvectors(spark, parts, tmp_path):
    r = np.random.default_rng(2)
    vectors = r.standard_normal((300, 12)) @ r.standard_normal((12, 12))
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    # Made up for the test: repeated and unusable vectors.
    rows += [(1000 + i, vectors[0].tolist(), None) for i in range(200)]
    rows += [(-1, None, None), (-2, [float("nan")] * 12, None), (-3, [None] * 12, None), (-4, [float("inf")] * 12, None),
             (-5, [1.0], None), (-6, [], None)]
    spark.createDataFrame(rows, SCHEMA).repartition(parts).write.parquet(str(tmp_path / "embeddings.parquet"))
    got = w.whitened_embeddings(spark, str(tmp_path)).toPandas()
    x = np.floor(64 * vectors.astype(np.float32).astype(float)).astype(np.int64) + 1_000_000
    covariance = np.cov(x.T, bias=True)
    values, directions = np.linalg.eigh(covariance)
    assert sorted(got.vec_id.unique()) == [*range(300), *range(1000, 1200)] and len(got) == 500 * 12
    for k in range(12):
        part = got[got.component == k + 1].set_index("vec_id")
        plain = (x - x.mean(axis=0)) @ directions[:, -1 - k] / np.sqrt(values[-1 - k])
        mine = part.whitened.loc[range(300)].to_numpy()
        assert np.allclose(mine, plain * np.sign(mine[0] * plain[0]), atol=1e-7)
        assert np.allclose(part.explained, values[-1 - k] / np.trace(covariance))
    far = ((300 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert got[got.component == 1].set_index("vec_id").deviation.loc[range(300)].tolist() == far.tolist()
    assert (got.n == 300).all() and (got.identity_error < 1e-9).all()


def test_no_variance(spark, tmp_path):
    for name, rows in (("none", []), ("equal", [(1, [1.0, 2.0], None), (2, [1.0, 2.0], None)])):
        spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / name / "embeddings.parquet"))
        got = w.whitened_embeddings(spark, str(tmp_path / name))
        assert got.count() == 0 and got.columns[:2] == ["vec_id", "component"]
