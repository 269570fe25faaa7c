"""Token ids, counts and packing against the tokenizer library and exact sums."""

import json
import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from snapsync.llm import encoding
from snapsync.llm.encoding import TextEncoder, word_vocabulary
from snapsync.llm.packing import fullest_subset, pack_documents, packed_pieces
from snapsync.llm.token_counts import PairCounter, count_tokens

SPEC = open(word_vocabulary(), encoding="utf-8").read()
LIBRARY, ENCODER, COUNTER = Tokenizer.from_str(SPEC), TextEncoder(SPEC), PairCounter(SPEC)
ODD = ["", None, " \n\t", "ΑΣ ΣΑΣ", "İstanbul Iı", "e\u0301\u0323 x\u0085y a\xa0b .\x1c.", "<|endoftext|>the <|endoftext|> ",
       "it's DON'T 12ab Ⅷ ½ 漢字 🙂🙂", "x" * 5000, "a <|startoftext|>b|c <|"]
ROWS = [(k, t, "extra") for k, t in enumerate(ODD)] + [(3, "ΑΣ ΣΑΣ", "twice"), (99, "the of and " * 9000, "long")]


def library_ids(text):
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(st.characters(exclude_categories=["Cs"])) | st.text("aB'se.,|<> \n\u0301é9İΣ"), max_size=5))
def test_ids_and_counts_match_the_library(texts):
    column = pa.array(texts + ODD, pa.string())
    expected = [library_ids(t) for t in texts + ODD]
    assert [i.tolist() for i in ENCODER.encode(column)] == expected
    assert np.concatenate(list(COUNTER.count(column))).tolist() == list(map(len, expected))


def test_common_words_are_cut_without_the_pattern(monkeypatch):
    cut, split_words = [], encoding.split_words
    monkeypatch.setattr(encoding, "split_words", lambda words, p: cut.extend(words.to_pylist()) or split_words(words, p))
    text = "The END, of Été. it's a,b wait... x! 12 ?"
    found = TextEncoder(SPEC)
    cut.clear()
    assert [i.tolist() for i in found.encode(pa.array([text]))] == [library_ids(text)]
    assert cut == ["it's", "a,b", "wait...", "12", "?"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json"])
def test_other_vocabularies_get_whole_texts(name):
    spec = open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8").read()
    other = Tokenizer.from_str(spec)
    texts = ["Two  words\n", "", "naïve 🙂"]
    found = [i.tolist() for i in TextEncoder(spec).encode(pa.array(texts))]
    assert found == [other.encode(t, add_special_tokens=False).ids for t in texts]
    with pytest.raises(ValueError):
        PairCounter(json.dumps(json.loads(spec)))


def test_count_tokens_of_odd_rows(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, n_tokens string")
    found = sorted(map(tuple, count_tokens(docs, word_vocabulary(), limit=100).collect()))
    expected = [(i, len((t or "").encode()), n := len(library_ids(t)), n > 100) for i, t, _ in ROWS]
    assert found == sorted(expected)
    assert count_tokens(docs.limit(0), word_vocabulary()).count() == 0


@given(st.dictionaries(st.integers(1, 40), st.integers(1, 3), max_size=6), st.integers(0, 60))
def test_subset_is_the_fullest(counts, room):
    sums = {0}
    for length, n in counts.items():
        sums = {s + k * length for s in sums for k in range(n + 1)}
    chosen = fullest_subset(counts, room)
    assert all(0 < k <= counts[n] for n, k in chosen.items())
    assert sum(n * k for n, k in chosen.items()) == max(s for s in sums if s <= room)


@pytest.mark.parametrize("window", [16, 4096])
def test_packing_keeps_every_id_once_without_padding(spark, window):
    docs = spark.createDataFrame(ROWS + [(1000 + k, "of the " * k, "") for k in range(60)],
                                 "doc_id long, text string, ids string").repartition(3)
    texts = {(r.doc_id, r.text) for r in docs.collect()}
    packed = pack_documents(docs, word_vocabulary(), window)
    rows = packed.collect()
    whole, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.length == len(r.ids) // 4 > 0
        whole[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for doc_id, text in texts:
        want = np.array([*library_ids(text), 2], "<u4").tobytes()
        got = sorted(whole[doc_id], key=lambda r: r.start)
        repeats = sum(r.start == 0 for r in got)
        assert b"".join(r.ids for r in got[::repeats]) == want and {r.doc_tokens for r in got} == {len(want) // 4}
    short = 0
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r.offset)
        ends = np.cumsum([r.length for r in pieces])
        assert [r.offset for r in pieces] == [0, *ends[:-1]] and ends[-1] == pieces[0].sequence_length
        assert ends[-1] & ends[-1] - 1 == 0 and ends[-1] <= window
        short += ends[-1] < window
    assert short <= 3 * 12
    sums = {(r.doc_id, r.start, r.ids_crc32) for r in packed_pieces(packed).collect()}
    assert sums == {(r.doc_id, r.start, zlib.crc32(r.ids)) for r in rows}
    assert pack_documents(docs.limit(0), word_vocabulary()).count() == 0
