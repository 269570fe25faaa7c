"""Whitened vectors against eigenvectors of a dense covariance matrix."""

import numpy as np
import pytest

from snapsync.llm.whitening import leading, whiten

SCHEMA = "vec_id long, embedding array<float>, label int, x string, component string"


@pytest.mark.parametrize("width", [1, 3, 40, 150])
def test_leading_eigenvectors_match_a_dense_solver(width):
    rnd = np.random.default_rng(width)
    half = rnd.normal(size=(width, 500)) * rnd.uniform(1, 5, (width, 1))
    matrix = half @ half.T / 500
    values, found = leading(lambda u: matrix @ u, width, min(4, width))
    exact, vectors = np.linalg.eigh(matrix)
    assert np.allclose(values, exact[::-1][:4], rtol=1e-12)
    assert np.allclose(np.abs(found), np.abs(vectors[:, ::-1][:, :4]), atol=1e-10)


def test_whitening_matches_plain_numpy(spark):
    rnd = np.random.default_rng(5)
    vectors = rnd.normal(size=(300, 12)) * np.linspace(3, 1, 12)
    rows = [(k, v.astype(np.float32).tolist(), 1, "a", "b") for k, v in enumerate(vectors)]
    rows += [(1000 + k, rows[k][1], None, None, None) for k in range(50)] + [rows[7]]
    odd = [(2000, None), (2001, [None] + [1.0] * 11), (2002, [float("nan")] * 12), (2003, [float("inf")] * 12)]
    docs = spark.createDataFrame(rows + [(i, v, 1, "a", "b") for i, v in odd], SCHEMA)
    found = whiten(docs).toPandas()
    x = np.floor(np.array([r[1] for r in rows]).astype(float) * 256)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, parts = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, parts = values[::-1][:4], parts[:, ::-1][:, :4]
    assert len(found) == 4 * len(rows) and set(found.vec_id) == {r[0] for r in rows} and set(found.n) == {n}
    own = found.drop_duplicates(["vec_id", "component"]).pivot(index="vec_id", columns="component", values="whitened")
    expected = np.abs((x - sums / n) @ parts / np.sqrt(values))
    assert np.allclose(np.abs(own.loc[[r[0] for r in rows]].to_numpy()), expected, atol=1e-9)
    deviation = dict(zip(found.vec_id, found.deviation))
    assert [deviation[r[0]] for r in rows] == ((n * x - sums) ** 2).sum(axis=1).astype(int).tolist()
    shares = found.groupby("component").explained.first().to_numpy()
    assert np.allclose(shares, values / np.cov(fit.T, bias=True).trace(), rtol=1e-9)
    assert found.identity_error.max() < 1e-9


def test_small_and_empty_tables(spark):
    table = lambda *vectors: spark.createDataFrame([(k, v, 1, "", "") for k, v in enumerate(vectors)], SCHEMA)
    assert whiten(table()).count() == 0
    assert whiten(table(None)).count() == 0
    assert whiten(table([1.0, 2.0], [1.0, 2.0])).count() == 0
    two = whiten(table([1.0, 2.0], [1.0], [1.0, 2.0])).collect()
    assert sorted((r.vec_id, r.component, r.n, abs(round(r.whitened, 9))) for r in two) == [(k, 1, 2, 1.0) for k in range(3)]
    huge = whiten(table([3e38, 0.0], [0.0, 1.0], [1.0, 1.0])).collect()
    assert huge and all(r.deviation is None for r in huge if r.vec_id == 0)
