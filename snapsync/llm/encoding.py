"""Token ids of whole texts, as the ``tokenizers`` library gives them, for use inside Spark tasks.

A tokenizer that drops white space and never joins words encodes a word alike
wherever it stands. Texts repeat few distinct words, so the library sees only
words that the worker process hasn't met, and numpy puts the ids of texts together.
Other tokenizers get the whole texts.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

#: Words whose characters' lower case and normal form don't depend on their neighbours.
PLAIN = r"^[\x21-\x7e\x{a1}-\x{12f}\x{131}-\x{24f}]*$"
#: Bytes of text split into words at once, and words put together at once.
PART_BYTES, PART_WORDS = 12 << 20, 1 << 19
#: Distinct words that a worker process remembers, about 50 bytes each, before it starts anew.
MOST_KNOWN = 1_000_000
#: Marks that often end a word, and pieces that the library encodes at once.
MARKS, MANY_PIECES = ",.;:!?", 2000


def ship_file(spark: SparkSession, path: str):
    """Broadcast a tokenizer file, so that executors need no folder in common with the driver."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def gather(pool: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the stretches of ``pool`` given by their starts and lengths."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return pool[np.repeat(starts - ends + lengths, lengths) + np.arange(total)]


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)


def parts_of(texts: pa.Array, most: int = PART_BYTES) -> Iterator[pa.Array]:
    """Cut an array of strings or bytes into consecutive parts of about ``most`` bytes."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
        yield texts.slice(start, stop - start)
        start = stop


def drops_spaces(spec: dict) -> bool:
    """Whether a tokenizer splits at white space, drops it, and lower-cases character by character."""
    normal = [n.get("type") for n in (spec.get("normalizer") or {}).get("normalizers", [])]
    split, *rest = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [{}])
    return (normal == ["NFC", "Replace", "Lowercase"] and spec["model"]["type"] == "BPE"
            and bool(spec["model"].get("end_of_word_suffix")) and spec["model"].get("dropout") is None
            and split.get("type") == "Split" and split.get("behavior") == "Removed" and split.get("invert") is True
            and [r.get("type") for r in rest] == ["ByteLevel"]
            and not any(t["single_word"] or t["normalized"] or " " in t["content"] for t in spec["added_tokens"]))


def split_words(words: pa.Array, pattern: str) -> tuple[pa.Array, np.ndarray]:
    """The pieces into which a pattern cuts lower-cased plain words, flat, and each word's number of pieces."""
    spaced = pc.replace_substring_regex(pc.utf8_lower(words), f"({pattern})", r"\1 ")
    pieces = pc.split_pattern(spaced, " ")
    return pieces.flatten(), np.diff(pieces.offsets.to_numpy())


class TextEncoder:
    """Encode texts to unsigned 32-bit ids, without added special tokens."""

    def __init__(self, spec_text: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        spec = json.loads(spec_text)
        self.whole = Tokenizer.from_str(spec_text)
        self.by_word = drops_spaces(spec)
        self._forget()
        if self.by_word:
            self.pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
            self.special = [t["content"] for t in spec["added_tokens"]]
            self.marks = "".join(m for m in MARKS if [p for p in split_words(pa.array([f"ab{m}"]), self.pattern)[0].to_pylist() if p]
                                 == ["ab", m])
            self.words = Tokenizer.from_str(spec_text)
            self.words.normalizer = None
            self.words.pre_tokenizer = pre_tokenizers.Sequence([
                pre_tokenizers.CharDelimiterSplit(" "),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
            suffix, vocab = spec["model"]["end_of_word_suffix"], spec["model"]["vocab"]
            self.ends_word = np.zeros(max(vocab.values()) + 1, bool)
            self.ends_word[[i for t, i in vocab.items() if t.endswith(suffix)]] = True

    def _forget(self) -> None:
        self.known = pa.array([], pa.string())
        self.pool, self.starts, self.lengths = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, in order; null counts as empty."""
        for part in parts_of(pc.fill_null(texts, "")):
            if self.by_word:
                yield from self._by_word(part)
            else:
                yield from self._whole(part)

    def _whole(self, texts: pa.Array) -> list[np.ndarray]:
        found = self.whole.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)
        return [np.array(e.ids, np.uint32) for e in found]

    def _by_word(self, texts: pa.Array) -> Iterator[np.ndarray]:
        lists = pc.ascii_split_whitespace(texts)
        coded = lists.flatten().dictionary_encode()
        word = self._places(coded.dictionary)[coded.indices.to_numpy()]
        pool, starts, lengths, bounds = self.pool, self.starts, self.lengths, lists.offsets.to_numpy() - lists.offsets[0].as_py()
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + PART_WORDS, "right")) - 1)
            own = word[bounds[first]:bounds[last]]
            ids, ends = gather(pool, starts[own], lengths[own]), offsets_of(lengths[own])
            cuts = ends[bounds[first:last + 1] - bounds[first]]
            yield from (ids[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True))
            first = last

    def _places(self, words: pa.Array) -> np.ndarray:
        """Each word's place among the known words, after learning the new ones."""
        if len(self.known) + len(words) > MOST_KNOWN:
            self._forget()
        at = pc.index_in(words, value_set=self.known)
        new = words.filter(at.is_null())
        ids, starts, lengths = self._encode_words(new)
        places = pc.fill_null(at, -1).to_numpy().copy()
        places[places < 0] = len(self.known) + np.arange(len(new))
        self.known = pa.concat_arrays([self.known, new])
        self.starts = np.concatenate([self.starts, starts + len(self.pool)])
        self.lengths = np.concatenate([self.lengths, lengths.astype(np.int32)])
        self.pool = np.concatenate([self.pool, ids])
        return places

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A pool of ids, and where in it each word's ids start and how many they are."""
        plain = pc.match_substring_regex(words, PLAIN)
        for s in self.special:
            plain = pc.and_not(plain, pc.match_substring(words, s))
        # Most words are letters alone, or letters and one mark: they are cut without the pattern.
        lower = pc.utf8_lower(words)
        stem = pc.utf8_rtrim(lower, characters=self.marks)
        one_mark = pc.equal(pc.binary_length(stem), pc.subtract(pc.binary_length(lower), 1))
        single = pc.and_(plain, pc.utf8_is_alpha(words))
        marked = pc.and_(pc.and_not(plain, single), pc.and_(one_mark, pc.utf8_is_alpha(stem)))
        others = pc.and_not(pc.and_not(plain, single), marked)
        pieces, counts = split_words(words.filter(others), self.pattern)
        whole, stems, marks = lower.filter(single), stem.filter(marked), pc.utf8_slice_codeunits(lower.filter(marked), -1)
        counts = np.concatenate([np.ones(len(whole), np.int64), np.full(len(stems), 2), counts])
        coded = pa.concat_arrays([whole, stems, marks, pieces]).dictionary_encode()
        ids, starts, lengths = self._encode_pieces(coded.dictionary)
        alone, stems, marks, pieces = np.split(coded.indices.to_numpy(), np.cumsum([len(whole), len(stems), len(marks)]))
        piece = np.concatenate([alone, np.stack([stems, marks], 1).ravel(), pieces])
        own, ends = gather(ids, starts[piece], lengths[piece]), offsets_of(lengths[piece])[offsets_of(counts)]
        odd = self._whole(words.filter(pc.invert(plain)))
        ends = np.concatenate([ends, len(own) + np.cumsum([len(o) for o in odd], dtype=np.int64)])
        order = np.concatenate([np.flatnonzero(m.to_numpy(zero_copy_only=False))
                                for m in (single, marked, others, pc.invert(plain))])
        all_starts, all_lengths = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        all_starts[order], all_lengths[order] = ends[:-1], np.diff(ends)
        return np.concatenate([own, *odd]), all_starts, all_lengths

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode many pieces at once; the token that ends a word tells where the next begins."""
        cuts = pa.array(np.append(np.arange(0, len(pieces), MANY_PIECES), len(pieces)), pa.int32())
        joined = pc.binary_join(pa.ListArray.from_arrays(cuts, pieces), " ").to_pylist()
        found = [self.words.encode_batch_fast([text], add_special_tokens=False)[0].ids for text in joined]
        ids = np.concatenate([np.zeros(0, np.uint32), *(np.array(f, np.uint32) for f in found)])
        filled = pc.greater(pc.binary_length(pieces), 0).to_numpy(zero_copy_only=False)
        bounds = np.concatenate([[0], np.flatnonzero(self.ends_word[ids]) + 1])
        starts, lengths = np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.int64)
        starts[filled], lengths[filled] = bounds[:-1], np.diff(bounds)
        return ids, starts, lengths


@functools.lru_cache(maxsize=2)
def encoder(spec_text: str) -> TextEncoder:
    """The worker process's encoder, kept between tasks."""
    return TextEncoder(spec_text)


def word_vocabulary() -> str:
    """Path of the lower-casing word vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
