"""Quality scores: the fitted separation on small examples, and accuracy on documents not learned from."""

import random

import numpy as np
import pyarrow as pa
import pytest

from snapsync.llm.quality import descend, features, forms, log_ratios, logistic_curve, score_quality


def test_descent_reaches_the_least_hinge_loss():
    rnd = np.random.default_rng(2)
    good = np.arange(60) % 2 == 0
    places = [np.unique(rnd.integers(0, 30, 12) + (5 if g else 0)).astype(np.int32) for g in good]
    model = descend(places, good)
    bounds = np.cumsum([0, *map(len, places)])
    margins = model.margins(np.concatenate(places), bounds)

    def loss(margin, square):
        return square / 2 + np.maximum(0, 1 - np.where(good, 1, -1) * margin).sum()

    scale = log_ratios(places, good)
    rows = np.zeros((60, 36))
    for k, p in enumerate(places):
        rows[k, p] = scale[p] / np.sqrt(len(p))
    rows[:, -1] = 1
    own = np.append(np.where(scale[:35] != 0, model.weights[:35] / np.where(scale[:35] == 0, 1, scale[:35]), 0), model.base)
    assert np.allclose(rows @ own, margins)
    best = loss(margins, own @ own)
    for _ in range(300):
        near = own + rnd.normal(size=36) * rnd.choice([0.3, 0.03, 0.003])
        assert loss(rows @ near, near @ near) > best - 1e-2


def test_features_don_t_depend_on_neighbouring_texts():
    texts = ["A a b", "", "a a a", None, "Ünder_score 12", "a a a"]
    together = [set(p[a:z]) for p, b in features(pa.array(texts)) for a, z in zip(b[:-1], b[1:])]
    alone = [set(next(features(pa.array([t], pa.string())))[0]) for t in texts]
    assert together == alone and together[2] == together[5] != together[0]
    assert forms(pa.array(["Hey!!", "x12É"])).to_pylist() == ["Aa!!", "a0A"]


def test_curve_follows_weighted_shares():
    x, good = np.repeat([0.0, 1.0], 100), np.arange(200) % 100 < np.repeat([20, 80], 100)
    base, slope = logistic_curve(x, good, np.ones(200))
    assert 1 / (1 + np.exp(-base)) == pytest.approx(0.2, abs=0.02)
    assert 1 / (1 + np.exp(-base - slope)) == pytest.approx(0.8, abs=0.02)


@pytest.fixture
def corpus():
    """Texts made up for the test: random syllables, spoilt in the bad ones by signs, capitals or repeated words."""
    rnd = random.Random(1)
    word = lambda: "".join(rnd.choice(["ka", "lo", "mi", "tu", "ren", "so", "vel"]) for _ in range(rnd.randint(1, 4)))
    texts = []
    for k in range(600):
        words = [word() for _ in range(rnd.randint(20, 120))]
        if k % 4 == 0:
            words = [[w + "%%%" for w in words], [w.upper() + "!" for w in words], words[:1] * 40][k // 4 % 3]
        texts.append((k, " ".join(words), int(k % 4 != 0)))
    return texts


def test_held_out_accuracy_and_odd_rows(spark, corpus):
    odd = [(1000, None), (1001, ""), (1002, " \n "), (1003, "KA! LO! MI! " * 60_000), (1003, "KA! LO! MI! " * 60_000)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in corpus] + [(i, t, "x") for i, t in odd],
                                 "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, q) for i, _, q in corpus] + [(1001, None)], "doc_id long, quality int")
    found = score_quality(docs, labels, docs.where("doc_id < 400")).collect()
    score = {r.doc_id: r.score for r in found}
    assert len(found) == len(corpus) + len(odd) and all(0 <= s <= 1 for s in score.values())
    assert sum((score[i] >= 0.7) == q for i, _, q in corpus[400:]) >= 196
    assert score[1000] == score[1001] and score[1003] < 0.5
    assert score_quality(docs.limit(0), labels.limit(0)).count() == 0
    assert len({r.score for r in score_quality(docs, labels.where("quality = 1")).collect()}) == 1
