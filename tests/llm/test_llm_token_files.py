"""Token files give back every id, in order."""

import os

import numpy as np
from hypothesis import given, settings, strategies as st

from snapsync.llm import token_files as tf
from snapsync.llm.encoding import encoder, word_vocabulary


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.integers(0, 3), max_size=60), min_size=1, max_size=6), st.data())
def test_grammar_round_trip(documents, data):
    arrays = [np.array(d * 5, np.uint32) for d in documents]
    grammar, packed = tf.compress(arrays)
    assert len(packed) == len(arrays)
    for ids, symbols in zip(arrays, packed):
        assert grammar.expand(symbols).tolist() == ids.tolist() and grammar.sizes(symbols).sum() == len(ids)
        if len(ids):
            start = data.draw(st.integers(0, len(ids) - 1))
            length = data.draw(st.integers(1, len(ids) - start))
            assert grammar.stretch(symbols, start, length).tolist() == ids[start:start + length].tolist()


def test_repetition_is_compressed():
    grammar, packed = tf.compress([np.tile(np.arange(50, dtype=np.uint32), 400)])
    assert len(packed[0]) + 2 * len(grammar.left) < 3000


def test_files_of_odd_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tf, "BLOCK_TOKENS", 500)
    rows = [(k * 7 % 101, f"the quick {k} fox " * (k % 9)) for k in range(101)]
    rows += [(500, None), (501, ""), (502, "word " * 20_000), (503, "twice"), (503, "twice"), (-4, "first 🙂")]
    docs = spark.createDataFrame([(i, t, b"x") for i, t in rows], "doc_id long, text string, ids binary").repartition(4)
    path = os.path.join(tmp_path, "files")
    tf.write_token_files(docs, path, word_vocabulary())
    found = sorted(tf.read_token_files(spark, path).collect(), key=lambda r: r.start)
    library, at = encoder(open(word_vocabulary(), encoding="utf-8").read()).whole, 0
    assert [r.doc_id for r in found] == sorted(i for i, _ in rows)
    texts = dict(rows)
    for r in found:
        want = [*library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (r.start, r.n_tokens) == (at, len(want)) and np.frombuffer(r.ids, "<u4").tolist() == want
        at += len(want)
    tf.write_token_files(docs.limit(0), path + "-empty", word_vocabulary())
    assert tf.read_token_files(spark, path + "-empty").count() == 0
