"""Score documents by quality with naive Bayes features in a linear support vector machine.

A text's features are the runs of one or two words that it holds, and runs of up
to three word forms: which kinds of letters and signs a word has, or that it
repeats the word before. Each feature that occurs counts once, scaled by the log
ratio of its frequencies in good and in bad documents. Dual coordinate descent
fits the hinge loss over a bounded sample, and a logistic curve through the margins
of examples not learned from turns margins into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from snapsync.llm.encoding import parts_of
from snapsync.llm.tables import batch, documents_of, held_out, tidy
from snapsync.llm.words import split
from snapsync.sources.tables import read_table

#: Labelled documents of each label learned from, and the most characters of one; longer ones aren't taken as examples.
EXAMPLES, MOST_CHARS = 3000, 20_000
#: Features fall into 2 to the power of this many places.
BITS = 20
#: Bytes of text whose features are found together.
PART_BYTES = 4 << 20
#: Most passes over the examples, the share of its cost by which an example's weight must still change for another
#: pass, and the cost of a margin below one.
PASSES, SETTLED, COST = 200, 0.01, 1.0


def forms(words: pa.Array) -> pa.Array:
    """Words with each run of capitals, of other letters and of digits shortened to A, a and 0."""
    for kind, sign in ((r"\p{Lu}+", "A"), (r"[\p{Ll}\p{Lo}\p{Lm}\p{Lt}\p{M}]+", "a"), (r"\p{N}+", "0")):
        words = pc.replace_substring_regex(words, kind, sign)
    return words


def spread(numbers: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit numbers."""
    numbers = (numbers ^ numbers >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
    return numbers ^ numbers >> np.uint64(29)


def runs(first: np.ndarray, text: np.ndarray, most: int, seed: int) -> Iterator[np.ndarray]:
    """Text number and place of each run of up to ``most`` neighbours, as one number."""
    own = spread(first + np.uint64(seed))
    for n in range(most):
        if n:
            own = spread(own[:-1] * np.uint64(3) + first[n:])
            own[text[n:] != text[:len(own)]] = 0
        kept = own != 0
        yield text[:len(own)][kept] << np.uint64(BITS) | own[kept] >> np.uint64(64 - BITS)


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For parts of the texts: places of all features, and where each text's begin."""
    for part in parts_of(pc.fill_null(texts, ""), PART_BYTES):
        words = split(part)
        hashed = pd.util.hash_array(np.array(pc.ascii_lower(words.distinct).to_pylist(), object), categorize=False)[words.place]
        form = pd.util.hash_array(np.array(forms(words.distinct).to_pylist(), object), categorize=False)[words.place]
        text = np.repeat(np.arange(len(part), dtype=np.uint64), np.diff(words.bounds))
        again = np.flatnonzero((hashed[1:] == hashed[:-1]) & (text[1:] == text[:-1])) + 1
        form[again] = 1
        found = np.sort(np.concatenate([*runs(hashed, text, 2, 1), *runs(form, text, 3, 2)]))
        found = found[np.append(True, found[1:] != found[:-1])[:len(found)]]
        yield (found & np.uint64((1 << BITS) - 1)).astype(np.int32), np.searchsorted(
            found >> np.uint64(BITS), np.arange(len(part) + 1, dtype=np.uint64))


@dataclass
class Model:
    """A weight for each place, the margin of a text without known features, and the curve from margins to scores."""

    weights: np.ndarray
    base: float
    curve: tuple[float, float] = (0.0, 1.0)

    def margins(self, places: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """How far each text lies on the good side; its features are scaled to length one."""
        sums = np.diff(np.concatenate([[0.0], np.cumsum(self.weights[places])])[bounds])
        return sums / np.sqrt(np.maximum(1, np.diff(bounds))) + self.base

    def scores(self, places: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        base, slope = self.curve
        return 1 / (1 + np.exp(-np.clip(base + slope * self.margins(places, bounds), -30, 30)))


def log_ratios(places: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Log ratio of each place's share of the features of good and of bad texts."""
    shares = []
    for kind in (True, False):
        counts = np.bincount(np.concatenate([np.zeros(0, np.int32), *(p for p, g in zip(places, good) if g == kind)]),
                             minlength=1 << BITS) + 1.0
        shares.append(counts / counts.sum())
    return np.log(shares[0] / shares[1])


def descend(places: list[np.ndarray], good: np.ndarray) -> Model:
    """Fit the hinge loss by dual coordinate descent; both labels carry the same weight in total."""
    scale = log_ratios(places, good)
    label = np.where(good, 1.0, -1.0)
    most = COST * len(good) / 2 / np.where(good, max(1, good.sum()), max(1, (~good).sum()))
    values = [scale[p] / np.sqrt(max(1, len(p))) for p in places]
    square = np.array([v @ v + 1 for v in values])
    weights, base, dual = np.zeros(1 << BITS), 0.0, np.zeros(len(good))
    order = np.random.default_rng(0)
    for _ in range(PASSES):
        changed = 0.0
        for i in order.permutation(len(good)):
            slope = label[i] * (weights[places[i]] @ values[i] + base) - 1
            new = min(max(dual[i] - slope / square[i], 0.0), most[i])
            if new != dual[i]:
                step = (new - dual[i]) * label[i]
                weights[places[i]] += step * values[i]
                base += step
                changed = max(changed, abs(new - dual[i]) / most[i])
                dual[i] = new
        if changed < SETTLED:
            break
    return Model(weights * scale, base)


def logistic_curve(x: np.ndarray, good: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Base and slope of the likeliest logistic curve through weighted labels, by Newton's method."""
    rows, found = np.stack([np.ones(len(x)), x], 1), np.zeros(2)
    # Labels a little off 0 and 1 keep the slope finite where the margins part them.
    aim = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ found, -30, 30)))
        slope = rows.T @ (weight * (aim - p)) - 1e-6 * found
        found = found + np.linalg.solve((rows * (weight * p * (1 - p))[:, None]).T @ rows + 1e-6 * np.eye(2), slope)
    return float(found[0]), float(found[1])


def learn(places: list[np.ndarray], good: np.ndarray, share: float) -> Model:
    """Fit a model; ``share`` is the share of good ones among all labelled documents."""
    if good.all() or not good.any():
        return Model(np.zeros(1 << BITS), 0.0, (float(np.clip(np.log(share + 1e-9) - np.log(1 - share + 1e-9), -5, 5)), 0.0))
    margins, fold = np.zeros(len(good)), np.arange(len(good)) % 3
    for k in range(3):
        other = np.flatnonzero(fold != k)
        part = descend([places[i] for i in other], good[other])
        for i in np.flatnonzero(fold == k):
            margins[i] = part.margins(places[i], np.array([0, len(places[i])]))[0]
    model = descend(places, good)
    model.curve = logistic_curve(margins, good, np.where(good, share / good.mean(), (1 - share) / (1 - good.mean())))
    return model


def examples(docs: DataFrame, labels: DataFrame) -> tuple[list[np.ndarray], np.ndarray, float]:
    """Features and labels of a bounded, repeatable choice of labelled documents, and the share of good ones among all."""
    known = labels.where("quality in (0, 1)").select("doc_id", "quality")
    able = docs.where(F.length("text").between(1, MOST_CHARS)).select("doc_id").join(known, "doc_id")
    sizes = dict(able.groupBy("quality").count().collect())
    ids = [able.where(F.col("quality") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(EXAMPLES) for kind in (1, 0)]
    chosen = F.broadcast(ids[0].union(ids[1]).distinct())
    schema = pa.schema([("doc_id", pa.int64()), ("quality", pa.int32()), ("places", pa.binary())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            done = 0
            for places, bounds in features(b["text"]):
                n = len(bounds) - 1
                yield batch(schema, doc_id=b["doc_id"].slice(done, n), quality=b["quality"].slice(done, n),
                            places=[places[a:z].tobytes() for a, z in zip(bounds[:-1], bounds[1:])])
                done += n

    rows = docs.where(F.length("text").between(1, MOST_CHARS)).join(chosen, "doc_id").select(
        F.col("doc_id").cast("long"), F.col("quality").cast("int"), "text").mapInArrow(
        tidy(run), "doc_id long, quality int, places binary").collect()
    rows.sort(key=lambda r: (r.doc_id, r.places))
    return ([np.frombuffer(r.places, np.int32) for r in rows], np.array([r.quality == 1 for r in rows], bool),
            sizes.get(1, 0) / max(1, sum(sizes.values())))


def score_quality(docs: DataFrame, labels: DataFrame, train: DataFrame | None = None) -> DataFrame:
    """Add ``score``: the probability from 0 to 1 that a document is good, as ``labels.quality`` marks it.

    The model learns from the labelled documents of ``train`` (all of ``docs`` by
    default): at most 3,000 of each label, of up to 20,000 characters. Every whole text
    is scored; null and empty texts alike. If only one label occurs, or none, all scores
    are equal. Repeated rows are scored each, and all columns of ``docs`` are kept, but for an earlier ``score``.
    """
    source = docs if train is None else train
    model = learn(*examples(source.select("doc_id", "text"), labels))
    docs = docs.drop("score")
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [shipped.value.scores(places, bounds) for places, bounds in features(b["text"])]
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(np.concatenate([np.zeros(0), *found]))],
                                             [*b.schema.names, "score"])

    return docs.mapInArrow(tidy(run), T.StructType([*docs.schema, T.StructField("score", T.DoubleType())]))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all documents; every fourth one is held out from learning."""
    docs = documents_of(spark, tables_dir).select(F.col("doc_id").cast("long"), "text")
    found = score_quality(docs, read_table(spark, tables_dir, "labels"), docs.where(~held_out(2, 4)))
    return found.select("doc_id", held_out(2, 4).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
