"""Toxicity scores: exact marginals on small chains, and accuracy on documents not learned from."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from snapsync.llm.toxicity import Field, best_curve, labelled_words, learn, score_documents, text_marginals


def test_marginals_match_all_taggings():
    rnd = np.random.default_rng(3)
    moves = np.array([[0.9, 0.1], [0.3, 0.7]])
    odds, lengths = np.exp(rnd.normal(size=(3, 6))), np.array([6, 1, 4])
    found = Field({}, 0.0, moves).marginals(odds, lengths)
    for row, n in enumerate(lengths):
        weight = np.zeros((n, 2))
        for tags in itertools.product((0, 1), repeat=int(n)):
            p = np.prod([moves[a, b] for a, b in zip((0, *tags), tags)]) * np.prod(odds[row, :n][np.array(tags) == 1])
            for k, t in enumerate(tags):
                weight[k, t] += p
        assert np.allclose(found[row, :n], weight[:, 1] / weight.sum(axis=1))


def test_curve_takes_the_widest_gap():
    base, slope = best_curve(np.array([0.0, 0.1, 0.2, 2.0, 2.1]), np.array([0.0, 0, 0, 1, 1]))
    assert -base / slope == pytest.approx(1.4)
    assert best_curve(np.zeros(3), np.zeros(3)) == (-4.0, 0.0)


@pytest.fixture
def corpus():
    """Texts made up for the test: random syllables, and invented insults in the toxic ones."""
    rnd = random.Random(1)
    word = lambda: "".join(rnd.choice(["ka", "lo", "mi", "tu", "ren", "so", "vel"]) for _ in range(rnd.randint(1, 3)))
    texts = []
    for k in range(400):
        words = [word() for _ in range(rnd.randint(20, 120))]
        if k % 4 == 0:
            for _ in range(3):
                words.insert(rnd.randrange(len(words)), rnd.choice(["Grobnik,", "zwurg" + word(), "zwurg"]))
        texts.append((k, " ".join(words), int(k % 4 == 0)))
    return texts


def test_held_out_accuracy_and_odd_rows(spark, corpus):
    odd = [(1000, None), (1001, ""), (1002, " \n "), (1003, "\n grobnik  x zwurgka, zwurg"), (1004, "ka lo " * 60_000),
           (1003, "\n grobnik  x zwurgka, zwurg")]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in corpus] + [(i, t, "x") for i, t in odd],
                                 "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, t) for i, _, t in corpus] + [(1001, None)], "doc_id long, toxic int")
    found = score_documents(docs, labels, docs.where("doc_id < 300")).collect()
    score = {r.doc_id: r.score for r in found}
    assert len(found) == len(corpus) + len(odd) and all(0 <= s <= 1 for s in score.values())
    assert sum((score[i] >= 0.5) == t for i, _, t in corpus[300:]) >= 98
    assert max(score[i] for i in (1000, 1001, 1002, 1004)) < 0.5 < score[1003]
    spans = next(r for r in found if r.doc_id == 1003)
    assert [spans.text[s.first:s.end] for s in spans.spans] == ["grobnik", "zwurgka, zwurg"]
    assert score_documents(docs.limit(0), labels.limit(0)).count() == 0
    assert max(r.score for r in score_documents(docs, labels.limit(0)).collect()) < 0.5


def test_texts_of_different_lengths_keep_their_order():
    field = Field({"=bad": 9.0}, -5.0, np.array([[0.9, 0.1], [0.5, 0.5]]))
    texts = pa.array(["a bad b", "", "bad", "a " * 50 + "bad", None])
    assert [[int(p >= 0.5) for p in own] for _, own in text_marginals(field, texts)] == [
        [0, 1, 0], [0], [1], [0] * 50 + [1], [0]]


@pytest.mark.parametrize("insults, letters, least", [(20, 3, 0.95), (100, 6, 0.8)])
def test_short_and_rare_insults_are_learned(insults, letters, least):
    """Texts made up for the test: each toxic one holds a single invented insult, which a dozen or more share."""
    rnd = random.Random(5)
    word = lambda marks, n: "".join(rnd.choice(marks) for _ in range(n))
    common = [word("aeioulmnrst", rnd.randint(2, 8)) for _ in range(4000)]
    rude = [word("bcdfghjkqwxz", letters) for _ in range(insults)]

    def texts(n, toxic):
        out = [[common[min(3999, int(20 * rnd.paretovariate(0.7)))] for _ in range(60)] for _ in range(n)]
        for words in out if toxic else []:
            words.insert(rnd.randrange(60), rnd.choice(rude))
        return out

    field = learn(texts(1200, True), texts(2400, False))
    caught, blamed = (np.mean([field.score(own) >= 0.5 for _, own in text_marginals(
        field, pa.array([" ".join(w) for w in texts(300, toxic)]))]) for toxic in (True, False))
    assert caught >= least and blamed <= 0.01


def test_words_of_copied_documents_are_not_insults():
    """One harmless text, made up for the test, that happens to be copied among toxic documents."""
    rnd = random.Random(6)
    common = ["".join(rnd.choice("aeioulmnrst") for _ in range(5)) for _ in range(500)]
    texts = [[rnd.choice(common) for _ in range(50)] for _ in range(600)]
    toxic = [[*words, "grobnik", rnd.choice(common)] for words in texts[:200]]
    copied = ["".join(rnd.choice("bcdfgh") for _ in range(8)) for _ in range(40)]
    assert labelled_words(toxic + [copied] * 30, texts[200:]) == {"=grobnik"}
