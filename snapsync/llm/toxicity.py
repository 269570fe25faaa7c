"""Find toxic spans with a linear-chain conditional random field, and score documents by them.

Labels mark whole documents. Words, or beginnings of words, that stand in many
contexts of toxic documents and hardly in others become labelled tokens; a field
with the states clean and toxic learns from stretches around them. Forward-backward
marginals over a whole text give each word's probability of being toxic. Their sum
is the expected number of toxic words, from which a logistic curve makes the
document's score: a single mention need not make a text toxic. Words above one half
are the text's toxic spans.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from snapsync.llm.encoding import parts_of
from snapsync.llm.tables import documents_of, held_out, tidy
from snapsync.sources.tables import read_table

LETTERS = re.compile(r"[^\W\d_]+")
#: Documents learned from, by label, and the most characters of one; longer ones aren't taken as examples.
TOXIC_EXAMPLES, CLEAN_EXAMPLES, MOST_CHARS = 1500, 3000, 20_000
#: A token is labelled toxic if it stands in so many contexts and is so many times likelier in toxic documents.
LEAST_CONTEXTS, LEAST_RATIO = 4, 30.0
#: The share of labelled tokens that may stand in toxic documents only by chance.
CHANCE_SHARE = 0.02
#: Contexts that are enough, however often a feature occurs.
MOST_CONTEXTS = 40
#: Words in a stretch that the field learns from.
STRETCH = 24
#: Steepness of the curve from a text's expected number of toxic words, taken as log(1 + n), to its score.
CURVE_SLOPE = 8.0
#: Texts whose marginals are computed side by side, and the most words that they take together when padded.
ABREAST, MOST_CELLS = 512, 1 << 20
#: Bytes of text whose words are looked up together.
PART_BYTES = 8 << 20


def features(word: str) -> list[str]:
    """The word's letters in lower case, and how they begin."""
    found = LETTERS.search(word)
    core = found[0].lower() if found else ""
    return [f"={core}", *(f"{core[:n]}~" for n in (4, 5) if len(core) >= n)]


@dataclass
class Field:
    """Feature weights of the toxic state, potentials of moving between states, and the documents' curve."""

    weights: dict[str, float]
    bias: float
    moves: np.ndarray
    curve: tuple[float, float] = (-4.0, 0.0)

    def emission(self, word: str) -> float:
        return self.bias + sum(self.weights.get(f, 0.0) for f in features(word))

    def score(self, marginals: np.ndarray) -> float:
        """The probability that a document with these words is toxic; faint marginals don't add up."""
        base, slope = self.curve
        return 1 / (1 + float(np.exp(-base - slope * np.log1p(marginals[marginals >= 0.1].sum()))))

    def marginals(self, odds: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Probability of the toxic state at each word, for texts in the rows of ``odds``.

        ``odds`` holds the exponentials of emissions; each row has ``lengths`` words.
        Both passes keep only the ratio of the two states' messages.
        """
        (cc, ct), (tc, tt) = self.moves
        ahead, ratio = np.empty_like(odds), np.full(len(odds), ct / cc)
        for k in range(odds.shape[1]):
            ahead[:, k] = now = odds[:, k] * ratio
            ratio = (ct + tt * now) / (cc + tc * now)
        ratio = np.ones(len(odds))
        for k in range(odds.shape[1] - 1, -1, -1):
            ratio[lengths == k + 1] = 1.0
            ahead[:, k] *= ratio
            now = odds[:, k] * ratio
            ratio = (tc + tt * now) / (cc + ct * now)
        return ahead / (1 + ahead)


def surprise(toxic: int, clean: int, share: float) -> float:
    """How unlikely it is that so many of a token's places are toxic by chance, as a negative natural logarithm.

    ``share`` is the toxic documents' share of all words; the value is a lower bound.
    """
    both = toxic + clean
    rest = clean * math.log(clean / (both * (1 - share))) if clean else 0.0
    return toxic * math.log(toxic / (both * share)) + rest


def labelled_words(toxic: list[list[str]], clean: list[list[str]]) -> set[str]:
    """Features that mark a word as toxic: more contexts in toxic documents than chance explains, next to none in clean ones.

    How many contexts are enough depends on how many features are tested and how many
    stand out (Benjamini and Hochberg), not on how common one is, so that many rare
    insults are found as well as a few common ones.
    Copies of one document give the same contexts again and again, so a feature
    needs different ones in proportion to its count. A beginning marks words only
    if it begins several of them; otherwise the one word marks itself.
    """
    counts = [Counter(f for words in texts for w in words for f in features(w)) for texts in (clean, toxic)]
    sizes = [sum(map(len, t)) + 1 for t in (clean, toxic)]
    likely = {f for f, n in counts[1].items() if n >= LEAST_CONTEXTS and f != "="
              and n / sizes[1] >= LEAST_RATIO * counts[0][f] / sizes[0]}
    contexts, begun = defaultdict(set), defaultdict(Counter)
    for words in toxic:
        for before, word, after in zip(["", *words], words, [*words[1:], ""]):
            whole, *beginnings = features(word)
            for f in likely.intersection((whole, *beginnings)):
                contexts[f].add((before, after))
                begun[f][whole] += 1
    apart = [f for f in likely if len(contexts[f]) >= min(MOST_CONTEXTS, max(LEAST_CONTEXTS, counts[1][f] / 3))
             and (f[0] == "=" or max(begun[f].values()) <= counts[1][f] / 2)]
    tested = sum(n + counts[0][f] >= LEAST_CONTEXTS for f, n in counts[1].items())
    found = sorted(((surprise(len(contexts[f]), counts[0][f], sizes[1] / sum(sizes)), f) for f in apart), reverse=True)
    enough = [k for k, (s, _) in enumerate(found, 1) if s >= math.log(tested / (CHANCE_SHARE * k))]
    return {f for _, f in found[:max(enough, default=0)]}


def learn(toxic: list[list[str]], clean: list[list[str]], rounds: int = 80) -> Field:
    """Fit the field to stretches of both kinds of documents by gradient ascent on the likelihood."""
    marks = labelled_words(toxic, clean)
    near = {f for words in toxic for w in set(words) if not marks.isdisjoint(own := features(w)) for f in own}
    stretches = []
    for n, words in enumerate(toxic + clean):
        tags = [not marks.isdisjoint(features(w)) for w in words]
        # Also where words begin like marked ones but aren't marked, so that the field tells them apart.
        starts = {k // STRETCH * STRETCH for k, w in enumerate(words) if not near.isdisjoint(features(w))}
        starts.add(n * 7 % max(1, len(words) - STRETCH + 1))
        words, tags = words + [""] * STRETCH, tags + [False] * STRETCH
        stretches += [(words[k:k + STRETCH], tags[k:k + STRETCH]) for k in sorted(starts)]
    stretches = stretches or [([""] * STRETCH, [False] * STRETCH)]
    ids: dict[str, int] = {}
    places = [(ids.setdefault(f, len(ids)), n) for n, w in enumerate(w for s, _ in stretches for w in s)
              for f in features(w)]
    feature, token = np.array(places).T
    tags = np.array([t for _, t in stretches], float)
    pairs = np.array([[((tags[:, :-1] == a) & (tags[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)], float)
    moves = (pairs + 1) / (pairs + 1).sum(axis=1, keepdims=True)
    weights, bias, lengths = np.zeros(len(ids)), np.zeros(1), np.full(len(tags), STRETCH)
    state = [[np.zeros_like(p), np.zeros_like(p)] for p in (weights, bias)]
    for step in range(1, rounds + 1):
        emission = bias + np.bincount(token, weights[feature], tags.size)
        marginal = Field({}, 0.0, moves).marginals(np.exp(np.clip(emission, -50, 50)).reshape(tags.shape), lengths)
        miss = (tags - marginal).ravel()
        slopes = np.bincount(feature, miss[token], len(ids)) - 0.02 * weights, np.array([miss.sum()])
        for p, slope, (mean, square) in zip((weights, bias), slopes, state, strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope ** 2 - square)
            p += 0.2 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    field = Field({f: float(weights[n]) for f, n in ids.items()}, float(bias[0]), moves)
    found = [pa.array([" ".join(w) for w in texts], pa.string()) for texts in (clean, toxic)]
    sums = [[np.log1p(own[own >= 0.1].sum()) for _, own in text_marginals(field, texts)] for texts in found]
    field.curve = best_curve(np.concatenate(sums), np.repeat([0.0, 1.0], list(map(len, sums))))
    return field


def best_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Base and slope of a logistic curve through one half where ``x`` parts the labels ``y``.

    Of the places with few errors it takes the widest gap, so that no values lie close to it,
    and there a point nearer to the toxic side, so that doubtful documents are kept.
    """
    if not 0 < y.sum() < len(y):
        return -4.0, 0.0
    order = np.argsort(x, kind="stable")
    x, y = np.concatenate([x[order], [x.max() + 1]]), y[order]
    errors = len(y) - y.sum() + np.concatenate([[0], np.cumsum(2 * y - 1)])
    errors[1:][np.diff(x) == 0] = len(y) + 1
    gaps = np.concatenate([[0], np.diff(x)])
    cut = int(np.argmax(np.where(errors <= errors.min() + 0.005 * len(y), gaps, -1)))
    middle = x[cut - 1] + (x[cut] - x[cut - 1]) * 2 / 3 if cut else x[0] - 0.5
    return -CURVE_SLOPE * middle, CURVE_SLOPE


def examples(docs: DataFrame, labels: DataFrame) -> tuple[list[list[str]], list[list[str]]]:
    """The words of a bounded, repeatable choice of labelled documents: toxic ones and clean ones."""
    short = docs.where(F.length("text").between(1, MOST_CHARS)).select("doc_id")
    known = labels.where("toxic in (0, 1)").select("doc_id", "toxic").join(short, "doc_id")
    ids = [known.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
           for kind, most in ((1, TOXIC_EXAMPLES), (0, CLEAN_EXAMPLES))]
    chosen = F.broadcast(ids[0].union(ids[1]))
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").where("text is not null").collect()
    rows.sort(key=lambda r: (r.doc_id, r.text))
    return tuple([r.text.split() for r in rows if r.toxic == kind] for kind in (1, 0))


def text_marginals(field: Field, texts: pa.Array) -> Iterator[tuple[pa.Scalar, np.ndarray]]:
    """Each text with its words' probabilities of being toxic."""
    for part in parts_of(pc.fill_null(texts, ""), PART_BYTES):
        lists = pc.ascii_split_whitespace(part)
        coded = lists.flatten().dictionary_encode()
        emission = np.array([field.emission(w) if w else -50.0 for w in coded.dictionary.to_pylist()], float)
        odds = np.exp(np.clip(emission, -50, 50))[coded.indices.to_numpy()]
        bounds = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        sizes = np.diff(bounds)
        order, found = np.argsort(sizes, kind="stable"), [None] * len(part)
        start = 0
        while start < len(order):
            room = max(1, MOST_CELLS // max(1, int(sizes[order[min(start + ABREAST, len(order)) - 1]])))
            rows = order[start:start + min(ABREAST, room)]
            start += len(rows)
            table = np.ones((len(rows), sizes[rows].max()))
            for k, r in enumerate(rows):
                table[k, :sizes[r]] = odds[bounds[r]:bounds[r + 1]]
            marginal = field.marginals(table, sizes[rows])
            for k, r in enumerate(rows):
                found[r] = part[int(r)], marginal[k, :sizes[r]].copy()
        yield from found


def spans(text: str, words: np.ndarray) -> list[tuple[int, int]]:
    """The characters of the given words of a text, neighbours joined."""
    places = [m.span() for m in re.finditer(r"[^ \t-\r]+", text)]
    empty_first = text[:1] != "" and text[0] in " \t\n\v\f\r"
    out: list[tuple[int, int]] = []
    last = -2
    for w in words.tolist():
        a, b = places[w - empty_first]
        if w == last + 1:
            a = out.pop()[0]
        out.append((a, b))
        last = w
    return out


def score_documents(docs: DataFrame, labels: DataFrame, train: DataFrame | None = None) -> DataFrame:
    """Toxicity of each document: ``score`` from 0 to 1, and its toxic ``spans``.

    The field learns from the labelled documents of ``train`` (all of ``docs`` by
    default): at most 1,500 toxic and 3,000 clean ones of up to 20,000 characters.
    Every whole text is scored. Null and empty texts get the lowest score; without
    labels of both kinds all scores are low. Repeated rows are scored each, and all columns of ``docs``
    are kept, but for earlier ones named ``score`` and ``spans``.
    """
    field = learn(*examples(docs if train is None else train, labels))
    docs = docs.drop("score", "spans")
    shipped, names = docs.sparkSession.sparkContext.broadcast(field), [*docs.columns, "score", "spans"]
    kind = pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            model = shipped.value
            found = [(model.score(own), spans(text.as_py(), np.flatnonzero(own >= 0.5)) if (own >= 0.5).any() else [])
                     for text, own in text_marginals(model, b["text"])]
            marked = pa.array([[{"first": x, "end": y} for x, y in s] for _, s in found], kind)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array([s for s, _ in found], pa.float64()), marked], names)

    added = T.StructType.fromDDL("score double, spans array<struct<first: int, end: int>>")
    return docs.mapInArrow(tidy(run), T.StructType([*docs.schema, *added]))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents; every fifth one is held out from learning."""
    docs = documents_of(spark, tables_dir).select(F.col("doc_id").cast("long"), "text")
    found = score_documents(docs, read_table(spark, tables_dir, "labels"), docs.where(~held_out(0)))
    return found.select("doc_id", held_out(0).alias("held_out"), "score",
                        (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
