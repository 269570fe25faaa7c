"""Linked vectors against all pairs."""

import numpy as np
import pytest

from snapsync.llm import vectors


def plain_links(rows):
    """Links and smallest reachable id by comparing all pairs in double precision."""
    def unit(v):
        v = None if v is None or any(x is None for x in v) else np.array(v, float)
        return v / np.linalg.norm(v) if v is not None and np.isfinite(v).all() and v.any() else None
    units = [(i, unit(v), label) for i, v, label in rows]
    near = {i: {j for j, w, b in units if j != i and v is not None and w is not None and a is not None and a == b
                and len(v) == len(w) and v @ w >= 0.98} for i, v, a in units}
    group = {i: i for i in near}
    for _ in near:
        group = {i: min([group[i], *(group[j] for j in near[i])]) for i in near}
    return {(i, len(near[i]), group[i], group[i] == i) for i in near}


@pytest.mark.parametrize("sizes", [(2000, 20_000), (60, 20_000), (60, 50)])
def test_links_match_all_pairs(spark, monkeypatch, sizes):
    monkeypatch.setattr(vectors, "SHARD_SIZE", sizes[0])
    monkeypatch.setattr(vectors, "MOST_IN_TASK", sizes[1])
    rnd = np.random.default_rng(7)
    rows = []
    for k in range(300):
        rows.append((v := rnd.normal(size=16), k % 3))
        rows += [(v + rnd.normal(size=16) * 0.02, k % 3) for _ in range(k % 4 if k % 5 == 0 else 0)]
    rows += [(rows[0][0], 0)] * 30 + [(rows[1][0] + rnd.normal(size=16) * 0.05, 1) for _ in range(80)]
    rows = [([float(np.float32(x)) for x in v], label) for v, label in rows]
    rows += [(None, 1), ([0.0] * 16, 1), ([float("nan")] * 16, 1), ([float("inf"), *[1.0] * 15], 1), ([None, *[1.0] * 15], 1),
             (rows[0][0], None), ([], 1), ([1.0, 2.0], 1), ([2.0, 4.0], 1), ([1e-30] * 16, 2), ([1e30] * 16, 2)]
    rows = [(1000 - k, v, label) for k, (v, label) in enumerate(rows)]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, kept string")
    found = set(map(tuple, vectors.near_duplicate_vectors(frame.repartition(4)).collect()))
    expected = plain_links(rows)
    assert len(found) == len(rows)
    assert sum(r[1] for r in found) >= 0.97 * sum(r[1] for r in expected)
    assert len(found & expected) >= 0.97 * len(rows)
    most = {r[0]: r[1] for r in expected}
    assert all(n <= most[i] for i, n, _, _ in found)


@pytest.mark.parametrize("size, spread", [(3, 1.0), (16, 0.02)])
def test_links_across_many_shards(spark, monkeypatch, size, spread):
    """Vectors all over a sphere, and a dense group: links lead from each shard into several others."""
    monkeypatch.setattr(vectors, "SHARD_SIZE", 20)
    rnd = np.random.default_rng(5)
    points = np.float32(np.eye(size)[0] * (spread < 1) + rnd.normal(size=(1500, size)) * spread)
    frame = spark.createDataFrame([(k, v.tolist(), 1) for k, v in enumerate(points)], "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: r.n_links for r in vectors.near_duplicate_vectors(frame).collect()}
    units = points / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    exact = (units @ units.T >= 0.98).sum(axis=1) - 1
    assert sum(found.values()) >= 0.99 * exact.sum() > 0
    assert all(found[k] <= n for k, n in enumerate(exact))


def test_empty_table(spark):
    frame = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vectors.near_duplicate_vectors(frame).count() == 0


def test_each_vector_is_stored_in_one_shard(spark, monkeypatch):
    """Vectors without clusters may have links in most shards; they are searched there, but not copied there."""
    monkeypatch.setattr(vectors, "SHARD_SIZE", 50)
    stored, pairs_in_reach = [], vectors.pairs_in_reach
    monkeypatch.setattr(vectors, "pairs_in_reach", lambda shards: stored.append(shards) or pairs_in_reach(shards))
    points = np.random.default_rng(3).normal(size=(1000, 32))
    frame = spark.createDataFrame([(k, v.tolist(), 1) for k, v in enumerate(points)], "vec_id long, embedding array<double>, label int")
    assert vectors.near_duplicate_vectors(frame).where("n_links = 0").count() == 1000
    sizes = [len(row.ids) // 8 for row in stored[0].collect()]
    assert len(sizes) > 10 and sum(sizes) == 1000
