"""Score documents with a word-pair language model that backs off to single words (Katz).

Counts are discounted after Good and Turing, and what they free goes to the words
not seen after a history, in proportion to their plain probability, so that each
history's probabilities add up to one exactly.

The corpus is cut into parts of a few million words, which refer to their distinct
words by number. Parts and count tables talk in two exchanges: each part sends its
distinct words, then its distinct pairs, to the table partition that owns them, and
gets back the counts over the whole training corpus. So only distinct entries cross
the network, no table has to fit into one machine, and each text is split once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from xxhash import xxh64_intdigest

from snapsync.llm.encoding import offsets_of, parts_of
from snapsync.llm.tables import documents_of, held_out, tidy
from snapsync.sources.tables import work_dir

#: Bytes of text in a part, unless one text has more; a task holds about 15 times as much.
PART_BYTES = 14 << 20
#: Tokens of the corpus for each partition of the count tables.
TABLE_TOKENS = 2_000_000
#: A history with more than this share of all tokens has its pairs spread over all partitions.
HOT_SHARE = 1 / 500
#: Counts up to this one have a discount of their own; larger ones share its amount.
LARGEST_COUNT = 5
#: Key of the mark that ends a text; words have hashes. Parts keep the remainder of keys by FIELDS.
END_KEY = 1
FIELDS = 1 << 16


def packed(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, first all lowest bytes, then all next ones."""
    values = np.ascontiguousarray(values)
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return len(planes.tobytes()).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, kind: str = "<i8") -> np.ndarray:
    size, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    if not size:
        return np.zeros(0, kind)
    planes = np.frombuffer(pa.decompress(data[8:], size, "zstd"), np.uint8).reshape(width, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def encode_part(texts: pa.Array, train: np.ndarray) -> dict[str, np.ndarray]:
    """One part's tokens as numbers of its distinct words, most frequent first, each text with an end mark."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    coded = lists.flatten().dictionary_encode()
    words, word = coded.dictionary.cast(pa.binary()).to_pylist(), coded.indices.to_numpy()
    real = np.array([bool(w) for w in words], bool)[word] if words else np.zeros(0, bool)
    bounds = offsets_of(real)[lists.offsets.to_numpy() - lists.offsets[0].as_py()]
    order = np.argsort(-np.bincount(word[real], minlength=len(words)), kind="stable")[:len(words) - (b"" in words)]
    rank = np.zeros(len(words) + 1, np.uint32)
    rank[order] = np.arange(len(order))
    lengths = np.diff(bounds) + 1
    ends = np.cumsum(lengths) - 1
    tokens, inside = np.full(int(lengths.sum()), len(order), np.uint32), np.ones(int(lengths.sum()), bool)
    inside[ends] = False
    tokens[inside] = rank[word[real]]
    keys = np.array([*(xxh64_intdigest(words[k]) for k in order), END_KEY], np.uint64)
    counts = np.bincount(tokens[np.repeat(train, lengths)], minlength=len(keys))
    return {"lengths": lengths.astype("<u4"), "train": train.astype("u1"), "tokens": tokens, "keys": keys,
            "fields": (keys % np.uint64(FIELDS)).astype("<u2"), "counts": counts.astype("<i8")}


PART = {"lengths": "<u4", "train": "u1", "tokens": "<u4", "keys": "<u8", "fields": "<u2", "counts": "<i8"}


def write_parts(docs: DataFrame, train: Column, path: str) -> None:
    """Write the corpus in parts, one row each."""
    names = ["part", "size", "doc_ids", *PART]
    schema = pa.schema([(n, pa.int64() if n in ("part", "size") else pa.binary()) for n in names])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        for b in batches:
            ids, learned, at = b["doc_id"].to_numpy(), b["train"].to_numpy(zero_copy_only=False).astype(bool), 0
            for texts in parts_of(b["text"], PART_BYTES):
                rows = slice(at, at + len(texts))
                own = encode_part(texts, learned[rows])
                yield pa.RecordBatch.from_pydict({
                    "part": [part], "size": [len(own["tokens"])], "doc_ids": [packed(ids[rows])],
                    **{k: [packed(v)] for k, v in own.items()}}, schema)
                part, at = part + 1, rows.stop

    rows = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(train, F.lit(False)).alias("train"))
    rows.mapInArrow(tidy(run), "part long, size long, " + ", ".join(f"{n} binary" for n in names[2:])).write.parquet(path)


MESSAGE = pa.schema([("part", pa.int64()), ("table", pa.int64()), *((f"v{k}", pa.binary()) for k in range(5))])
MESSAGE_DDL = "part long, table long, v0 binary, v1 binary, v2 binary, v3 binary, v4 binary"


def message(part: int, table: int, *values: np.ndarray) -> tuple:
    return (part, table, *map(packed, values), *[b""] * (5 - len(values)))


def rows_of(messages: list[tuple]) -> pa.Table:
    return pa.Table.from_arrays([pa.array([m[k] for m in messages], f.type) for k, f in enumerate(MESSAGE)], schema=MESSAGE)


def by_table(owner: np.ndarray, tables: int) -> tuple[np.ndarray, np.ndarray]:
    """Places ordered by the table partition that owns them, and where each partition's begin."""
    order = np.argsort(owner, kind="stable")
    return order, np.searchsorted(owner[order], np.arange(tables + 1))


def count_words(table: pa.Table) -> pa.Table:
    """Add up the training counts of one table partition's words, and answer each part with its words' numbers and counts."""
    own = sorted(table.to_pylist(), key=lambda m: m["part"])
    keys, counts = ([unpacked(m[c], kind) for m in own] for c, kind in (("v0", "<u8"), ("v1", "<i8")))
    found, place = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.zeros(len(found), np.int64)
    np.add.at(total, place, np.concatenate(counts))
    number, at = own[0]["table"], offsets_of(np.array(list(map(len, keys))))
    tables = int.from_bytes(own[0]["v2"], "little")
    out = [message(m["part"], number, place[a:b] * tables + number, total[place[a:b]]) for m, a, b in zip(own, at, at[1:])]
    return rows_of([*out, message(-1, number, np.array([total.sum(), (total > 0).sum()]))])


def count_pairs(table: pa.Table) -> pa.Table:
    """Add up the training counts of one table partition's pairs, and answer each part.

    The answer has each pair's count and, for each history, how many followers have
    the counts 1, 2 and so on, and the sum of those followers' own counts.
    """
    own = sorted(table.to_pylist(), key=lambda m: m["part"])
    history, size, word, count, word_count = ([unpacked(m[f"v{k}"]) for m in own] for k in range(5))
    known, place = np.unique(np.concatenate(history), return_inverse=True)
    of_pair, word = np.repeat(place, np.concatenate(size)), np.concatenate(word)
    order = np.lexsort((word, of_pair))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(of_pair[order]) != 0) | (np.diff(word[order]) != 0)
    pair = np.empty(len(order), np.int64)
    pair[order] = np.cumsum(new) - 1
    first = order[new]
    total = np.zeros(len(first), np.int64)
    np.add.at(total, pair, np.concatenate(count))
    seen = total > 0
    kinds = np.bincount(of_pair[first][seen] * LARGEST_COUNT + np.minimum(total[seen], LARGEST_COUNT) - 1,
                        minlength=len(known) * LARGEST_COUNT).reshape(-1, LARGEST_COUNT)
    sums = np.zeros(len(known), np.int64)
    np.add.at(sums, of_pair[first][seen], np.concatenate(word_count)[first][seen])
    pairs_at, histories_at = offsets_of(np.array(list(map(len, count)))), offsets_of(np.array(list(map(len, history))))
    number = own[0]["table"]
    out = [message(m["part"], number, total[pair[a:b]], kinds[place[c:d]].T.ravel(), sums[place[c:d]])
           for m, a, b, c, d in zip(own, pairs_at, pairs_at[1:], histories_at, histories_at[1:])]
    return rows_of([*out, message(-1, number, np.bincount(np.minimum(total[seen], LARGEST_COUNT + 2),
                                                          minlength=LARGEST_COUNT + 3))])


class Part:
    """A part of the corpus with the counts that the tables have answered."""

    def __init__(self, row: dict, answers: list[dict], tables: int, tokens: int):
        self.row, self.tables = row, tables
        self.lengths, self.train, self.tokens, self.fields = (
            unpacked(row[k], PART[k]) for k in ("lengths", "train", "tokens", "fields"))
        answers = sorted(answers, key=lambda m: m["table"])
        order, _ = by_table(self.fields % tables, tables)
        n = len(self.fields)
        self.ids, self.counts = np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
        self.ids[order], self.counts[order] = (np.concatenate([unpacked(m[k]) for m in answers]) for k in ("v0", "v1"))
        # A text begins after a mark of its own, which comes as often as the one that ends texts.
        self.ids[n], self.counts[n] = -1, self.counts[n - 1]
        history = np.empty(len(self.tokens), np.uint64)
        history[1:] = self.tokens[:-1]
        history[offsets_of(self.lengths)[:-1]] = n
        self.codes = history * np.uint64(n) + self.tokens
        self.hot = self.counts > tokens * HOT_SHARE

    def pairs(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """History and word of distinct pairs, and their order and bounds by table partition."""
        history, word = (x.astype(np.int64) for x in np.divmod(codes, np.uint64(len(self.fields))))
        owner = np.where(self.hot[history], self.ids[word], self.ids[history]) % self.tables
        return history, word, *by_table(owner, self.tables)

    def histories(self, history: np.ndarray) -> np.ndarray:
        """The histories in a message: those of its pairs, and all hot ones, whose followers are spread."""
        return np.union1d(history, np.flatnonzero(self.hot))

    def questions(self) -> pa.Table:
        codes, counts = np.unique(self.codes << np.uint64(1) | np.repeat(self.train, self.lengths), return_counts=True)
        trained, codes = codes & np.uint64(1) == 1, codes >> np.uint64(1)
        new = np.concatenate([[True], codes[1:] != codes[:-1]])
        counts = np.bincount(np.cumsum(new) - 1, np.where(trained, counts, 0)).astype(np.int64)
        history, word, order, at = self.pairs(codes[new])
        out = []
        for table, (a, b) in enumerate(zip(at, at[1:])):
            own = order[a:b]
            asked = self.histories(history[own])
            if len(asked):
                size = np.bincount(np.searchsorted(asked, history[own]), minlength=len(asked))
                out.append(message(self.row["part"], table, self.ids[asked], size, self.ids[word[own]], counts[own],
                                   self.counts[word[own]]))
        return rows_of(out)

    def scores(self, answers: list[dict], tokens: int, words: int, discounts: np.ndarray) -> pa.Table:
        """Each document's log10 probabilities, by single words and by the model."""
        codes, token = np.unique(self.codes, return_inverse=True)
        history, word, order, at = self.pairs(codes)
        seen, n = np.zeros(len(codes), np.int64), len(self.fields) + 1
        kinds, sums = np.zeros((n, LARGEST_COUNT), np.int64), np.zeros(n, np.int64)
        for m in answers:
            own = order[at[m["table"]]:at[m["table"] + 1]]
            seen[own], asked = unpacked(m["v0"]), self.histories(history[own])
            kinds[asked] += unpacked(m["v1"]).reshape(LARGEST_COUNT, -1).T
            sums[asked] += unpacked(m["v2"])
        mass = tokens + 0.5 * (words + 1)
        plain = (self.counts + 0.5) / mass
        times = np.maximum(self.counts, 1)
        back_off = np.where(self.counts > 0, kinds @ discounts / times / (1 - (sums + 0.5 * kinds.sum(axis=1)) / mass), 1.0)
        cut = discounts[np.clip(seen, 1, LARGEST_COUNT) - 1]
        chance = np.where(seen > 0, (seen - cut) / times[history], back_off[history] * plain[word])
        starts = offsets_of(self.lengths)[:-1]
        known = (self.counts > 0).astype(np.int64)[self.tokens]
        return pa.table({
            "doc_id": unpacked(self.row["doc_ids"]), "n_tokens": self.lengths.astype(np.int64),
            "n_known": np.add.reduceat(known, starts), "train_tokens": np.full(len(starts), tokens, np.int64),
            "base_score": np.add.reduceat(np.log10(plain)[self.tokens], starts),
            "score": np.add.reduceat(np.log10(chance)[token], starts)})


def good_turing(kinds: np.ndarray) -> np.ndarray:
    """How much to take off the counts 1 to 5, given how many pairs have each count; 5's amount holds beyond.

    Where the estimate isn't between nothing and the whole count, as in small
    corpora, one amount estimated from the counts 1 and 2 takes its place.
    """
    r = np.arange(1, LARGEST_COUNT + 1)
    n = kinds[1:LARGEST_COUNT + 2].astype(float)
    plain = n[0] / (n[0] + 2 * n[1]) if n[0] and n[1] else 0.5
    with np.errstate(all="ignore"):
        rest = (LARGEST_COUNT + 1) * n[-1] / n[0]
        keep = ((r + 1) * n[1:] / n[:-1] / r - rest) / (1 - rest)
        off = r * (1 - keep)
    return np.where(np.isfinite(off) & (off > 0) & (off < r), off, plain)


def score_documents(docs: DataFrame, train: Column) -> DataFrame:
    """Log10 probability of each document, by a model of the documents for which ``train`` holds.

    Tokens are lower-cased words and one end mark for each text. ``base_score`` uses
    single words, smoothed by half a count; ``score`` uses the word before as well.
    ``n_known`` counts tokens seen in training, and ``train_tokens`` those learned
    from. Null and empty texts are an end mark alone; repeated rows are learned and
    scored each; other columns are left out; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "language-model")
    write_parts(docs, train, f"{path}/parts")
    parts = spark.read.parquet(f"{path}/parts")
    tables = 1 + (parts.agg(F.sum("size")).first()[0] or 0) // TABLE_TOKENS
    tables = int(min(tables, FIELDS))

    def ask_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for row in b.to_pylist():
                keys, fields, counts = (unpacked(row[k], PART[k]) for k in ("keys", "fields", "counts"))
                order, at = by_table(fields % tables, tables)
                own = [message(row["part"], t, keys[order[x:y]], counts[order[x:y]])[:4] + (tables.to_bytes(8, "little"), b"", b"")
                       for t, (x, y) in enumerate(zip(at, at[1:])) if y > x]
                yield from rows_of(own).to_batches()

    def answered(name: str, questions: DataFrame, answer) -> tuple[DataFrame, np.ndarray]:
        """Let the table partitions answer, and add up what they say of the whole corpus."""
        questions.groupBy("table").applyInArrow(answer, MESSAGE_DDL).write.parquet(f"{path}/{name}")
        found = spark.read.parquet(f"{path}/{name}")
        sums = [unpacked(r.v0) for r in found.where("part = -1").select("v0").toLocalIterator()]
        return found.where("part >= 0"), np.sum(sums, axis=0) if sums else np.zeros(LARGEST_COUNT + 3, np.int64)

    words, (tokens, distinct, *_) = answered("words", parts.select("part", "keys", "fields", "counts").mapInArrow(
        tidy(ask_words), MESSAGE_DDL), count_words)
    tokens, distinct = int(tokens), int(distinct)
    light = parts.drop("keys", "counts").groupBy("part")
    pairs, kinds = answered("pairs", light.cogroup(words.groupBy("part")).applyInArrow(
        lambda own, said: Part(own.to_pylist()[0], said.to_pylist(), tables, tokens).questions(), MESSAGE_DDL), count_pairs)
    discounts = good_turing(kinds)

    def score(own: pa.Table, said: pa.Table) -> pa.Table:
        answers = {k: [m for m in said.to_pylist() if m["pairs"] == k] for k in (False, True)}
        return Part(own.to_pylist()[0], answers[False], tables, tokens).scores(answers[True], tokens, distinct, discounts)

    said = words.withColumn("pairs", F.lit(False)).unionByName(pairs.withColumn("pairs", F.lit(True)))
    return light.cogroup(said.groupBy("part")).applyInArrow(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents; every fifth one is held out from learning."""
    found = score_documents(documents_of(spark, tables_dir), ~held_out(1))
    return found.withColumn("held_out", held_out(1)).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
