"""Find benchmark passages in documents with a generalised suffix automaton.

The automaton holds every run of words of every benchmark item. Streaming a
document through it gives, at each word, the longest run of item words that ends
there. A run as long as the window, or a whole shorter item, marks its words.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from snapsync.llm.tables import documents_of, tidy
from snapsync.sources.tables import read_table

#: Upper case to lower case, and all other ASCII characters but digits and letters to spaces.
NORMAL = bytes(c + 32 if 0x41 <= c <= 0x5A else c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256))
#: Bytes of benchmark text in one automaton, which a worker holds in about 100 times the size.
MOST_ITEM_BYTES = 1 << 20


def words_of(text: bytes | None) -> list[bytes]:
    """The lower-cased words of a text: letters and digits, and everything beyond ASCII."""
    return (text or b"").translate(NORMAL).split()


class ItemAutomaton:
    """Suffix automaton of the items' words; state 0 is the empty run."""

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], window: int):
        items = [(i, w) for i, w in items if w]
        self.window = window
        self.length, self.link, self.next = [0], [-1], [{}]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.words = {w for _, words in items for w in words}
        self.shortest = min([window, *(len(w) for _, w in items)])
        self.items: dict[int, set[str]] = {}
        for item, words in items:
            for _, state, length in self.runs(words):
                if length >= window or length == len(words):
                    self.items.setdefault(self._cut(state, min(window, len(words))), set()).add(item)

    def _extend(self, last: int, word: bytes) -> int:
        """Add a word after the run of state ``last``, reusing a state that is there already."""
        target = self.next[last].get(word)
        if target is not None:
            return target if self.length[target] == self.length[last] + 1 else self._split(last, word, target)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            target = self.next[last][word]
            fits = self.length[target] == self.length[last] + 1
            self.link[new] = target if fits else self._split(last, word, target)
        return new

    def _state(self, length: int, link: int, edges: dict[bytes, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(edges)
        return len(self.length) - 1

    def _split(self, at: int, word: bytes, target: int) -> int:
        """Give the shorter runs of ``target``, reached from ``at``, a state of their own."""
        new = self._state(self.length[at] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = new
        while at >= 0 and self.next[at].get(word) == target:
            self.next[at][word] = new
            at = self.link[at]
        return new

    def _cut(self, state: int, length: int) -> int:
        """The state of a run's last ``length`` words."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def runs(self, words: Iterable[bytes]) -> Iterator[tuple[int, int, int]]:
        """At each word: its place, the state and the length of the longest known run that ends there."""
        state = length = 0
        for at, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if (target := self.next[state].get(word)) is not None:
                state, length = target, length + 1
            yield at, state, length

    def spans(self, words: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """The stretches of words inside occurring windows, ascending and apart, and the items they come from."""
        found, items = [], set()
        known = bytes(map(self.words.__contains__, words))
        start = known.find(b"\1" * self.shortest)
        while start >= 0:
            stop = known.find(b"\0", start)
            stop = len(words) if stop < 0 else stop
            for at, state, length in self.runs(words[start:stop]):
                if length >= self.shortest and (reach := self._hit(state, length, items)):
                    first, end = start + at + 1 - reach, start + at + 1
                    while found and found[-1][1] >= first:
                        first = min(first, found.pop()[0])
                    found.append([first, end])
            start = known.find(b"\1" * self.shortest, stop)
        return found, items

    def _hit(self, state: int, length: int, items: set[str]) -> int:
        """How many words back the windows reach that end with this run; adds their items."""
        reach = length if length >= self.window else 0
        state = self._cut(state, self.window) if reach else state
        while state > 0:
            size = self.length[state]
            if (own := self.items.get(state)) and (size <= length or reach):
                items |= own
                reach = max(reach, min(size, length))
            state = self.link[state]
        return reach


def item_parts(items: DataFrame) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The benchmark items' words, in parts of bounded size; each part makes one automaton."""
    part, size = [], 0
    for item_id, text in items.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).toLocalIterator():
        text = bytes(text or b"")
        if part and size + len(text) > MOST_ITEM_BYTES:
            yield part
            part, size = [], 0
        part.append((str(item_id), words_of(text)))
        size += len(text)
    yield part


WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def without_spans(text: bytes, spans: list[list[int]]) -> bytes:
    """The text without the words of the given spans and what stands between them."""
    places, out, at = [m.span() for m in WORD.finditer(text)], [], 0
    for first, end in spans:
        out.append(text[at:places[first][0]])
        at = places[end - 1][1]
    return b"".join([*out, text[at:]])


def with_cuts(texts: pa.Array, spans: list[list[list[int]]]) -> pa.Array:
    """The texts without their spans; those that have none stay as they are."""
    marked = np.array([bool(s) for s in spans], bool)
    chosen = texts.filter(pa.array(marked)).cast(pa.binary())
    cut = [without_spans(t.as_py(), s).decode() for t, s in zip(chosen, filter(None, spans), strict=True)]
    return pc.replace_with_mask(texts, marked, pa.array(cut, texts.type))


def find_passages(docs: DataFrame, items: DataFrame, window: int = 13, cut: bool = False) -> DataFrame:
    """Which words of each document lie inside passages of the benchmark items.

    A passage is ``window`` consecutive words of an item, or the whole of a shorter
    item that has words. Adds to the columns of ``docs``: ``n_words``, ``spans``
    (arrays of first word and end, ascending and apart) and ``items`` (sorted ids).
    With ``cut``, the passages are taken out of ``text``; counts and spans are those
    of the text before.
    A null or empty text has no words; repeated rows are judged each; columns of
    these names in ``docs`` are replaced. Items of any total size are taken in
    parts of at most 1 MB, each broadcast by itself.
    """
    added = ["n_words", "spans", "items"]
    out = docs.drop(*added)
    empty = F.array().cast("array<array<int>>"), F.array().cast("array<string>")
    out = out.withColumns({"n_words": F.lit(0).cast("long"), "spans": empty[0], "items": empty[1]})
    parts = item_parts(items)
    part = next(parts)
    while part is not None:
        later = next(parts, None)
        shipped = docs.sparkSession.sparkContext.broadcast(part)
        out = _mark(out, shipped, window, cut and later is None)
        part = later
    return out


def _mark(docs: DataFrame, shipped, window: int, cut: bool) -> DataFrame:
    names = docs.columns

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ItemAutomaton(shipped.value, window)
        for b in batches:
            counts, spans, items = [], [], []
            for text, old_spans, old_items in zip(b["text"].cast(pa.binary()), b["spans"], b["items"], strict=True):
                words = words_of(text.as_py())
                own_spans, own_items = automaton.spans(words)
                counts.append(len(words))
                spans.append(joined(old_spans.as_py() + own_spans))
                items.append(sorted(own_items.union(old_items.as_py())))
            new = {"n_words": counts, "spans": spans, "items": items}
            if cut:
                new["text"] = with_cuts(b["text"], spans)
            yield pa.RecordBatch.from_arrays(
                [pa.array(new[n], b.schema.field(n).type) if n in new else b[n] for n in names], names=names)

    return docs.mapInArrow(tidy(run), docs.schema)


def joined(spans: list[list[int]]) -> list[list[int]]:
    """Merge stretches that overlap or touch."""
    out: list[list[int]] = []
    for first, end in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([first, end])
    return out


def judged(found: DataFrame, most_share: float = 0.05) -> DataFrame:
    """Count marked words; a document is contaminated if they make up ``most_share`` of its words or more."""
    share = Fraction(str(most_share))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    return (found.withColumn("n_hit", hit)
            .withColumn("contaminated", (F.col("n_hit") > 0)
                        & (F.col("n_hit") * share.denominator >= F.col("n_words") * share.numerator)))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages of at least 13 words in all documents."""
    docs = documents_of(spark, tables_dir).select(F.col("doc_id").cast("long"), "text")
    found = judged(find_passages(docs, read_table(spark, tables_dir, "benchmark")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")
