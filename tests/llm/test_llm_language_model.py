"""Language-model scores against plain counting, and exact normalisation."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from snapsync.llm import language_model as lm


def plain_model(texts):
    """Probability of a word after a history, counted in one pass over training texts."""
    tokens = [[*"".join(c.lower() if c.isascii() else c for c in t or "").encode().split(), 1] for t in texts]
    words = Counter(w for t in tokens for w in t)
    pairs = Counter(p for t in tokens for p in zip([0, *t], t))
    times = Counter()
    for (h, _), c in pairs.items():
        times[h] += c
    kinds = Counter(pairs.values())
    off = lm.good_turing(lm.np.array([0, *(kinds[r] for r in range(1, 7)), 0]))
    total = sum(words.values())
    single = lambda w: (words[w] + 0.5) / (total + 0.5 * (len(words) + 1))

    def chance(h, w):
        if c := pairs[h, w]:
            return (c - off[min(c, 5) - 1]) / times[h]
        if not times[h]:
            return single(w)
        after = [x for (g, x) in pairs if g == h]
        free = sum(off[min(pairs[h, x], 5) - 1] for x in after) / times[h]
        return free / (1 - sum(map(single, after))) * single(w)
    return words, single, chance


def made_up_texts(n):
    rnd = random.Random(4)
    words = ["the", "The", "of", "é", "É", *(f"w{k}" for k in range(60))]
    weights = [30, 10, 20, 5, 5, *(60 / (k + 1) for k in range(60))]
    texts = [" ".join(rnd.choices(words, weights, k=rnd.randint(1, 40))) for _ in range(n)]
    return [*texts, None, "", " \n\t", "only here", "the " * 3000, texts[0], texts[0]]


@pytest.mark.parametrize("size", [2_000_000, 500])
def test_scores_match_plain_counting(spark, monkeypatch, size):
    monkeypatch.setattr(lm, "TABLE_TOKENS", size)
    texts = made_up_texts(150)
    docs = spark.createDataFrame([(k, t, k % 4 != 0, "x") for k, t in enumerate(texts)],
                                 "doc_id long, text string, learned boolean, score string").repartition(3)
    words, single, chance = plain_model([t for k, t in enumerate(texts) if k % 4])
    found = {r.doc_id: r for r in lm.score_documents(docs, F.col("learned")).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        tokens = [*"".join(c.lower() if c.isascii() else c for c in text or "").encode().split(), 1]
        r = found[k]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(words[w] > 0 for w in tokens), sum(words.values()))
        assert r.base_score == pytest.approx(sum(math.log10(single(w)) for w in tokens))
        assert r.score == pytest.approx(sum(math.log10(chance(h, w)) for h, w in zip([0, *tokens], tokens)))
    for h in [0, b"the", b"w3", "é".encode(), b"unknown"]:
        assert sum(chance(h, w) for w in [*words, b"unseen"]) == pytest.approx(1)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    found = lm.score_documents(docs, F.lit(False)).collect()
    assert sorted((r.doc_id, r.n_tokens, r.n_known, r.score) for r in found) == [(1, 3, 0, 0.0), (2, 1, 0, 0.0)]
    assert lm.score_documents(docs.limit(0), F.lit(True)).count() == 0
