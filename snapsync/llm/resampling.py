"""Draw the documents of a corpus that are most like a target corpus.

Documents and target texts are cut into words by a regular expression, and every
run of one or two words falls into one of many buckets by its checksum. A bucket's
gain tells how much commoner it is in the target. A document's weight is the mean
gain of its runs; noise that depends on its id alone turns the highest scores into
a weighted draw without replacement, which comes out the same on every run.
"""

from __future__ import annotations

import functools
import math
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Regex, pre_tokenizers

from snapsync.llm.encoding import gather, offsets_of
from snapsync.llm.tables import batch, documents_of, tidy
from snapsync.llm.words import Words, words_of
from snapsync.sources.tables import checkpoint_base, read_table

#: A word: letters, digits, and all characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Pieces of text that the tokenizer cuts at once, and those that a worker process remembers, about 100 bytes each.
TOGETHER, MOST_KNOWN = 2000, 1_000_000


def byte_shifts() -> np.ndarray:
    """Tables that carry a CRC-32 over 1, 2, 4, ... following bytes: one row for each byte of the checksum."""
    one = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        one = np.where(one & 1, one >> 1 ^ np.uint32(0xEDB88320), one >> 1)
    own = np.arange(256, dtype=np.uint32)[None, :] << np.uint32([[0], [8], [16], [24]])
    tables = [one[own & 255] ^ own >> 8]
    for _ in range(31):
        tables.append(carried(tables[-1], tables[-1]))
    return np.array(tables)


def carried(table: np.ndarray, checksums: np.ndarray) -> np.ndarray:
    return (table[0][checksums & 255] ^ table[1][checksums >> 8 & 255]
            ^ table[2][checksums >> 16 & 255] ^ table[3][checksums >> 24])


SHIFTS = byte_shifts()


def joined_checksums(first: np.ndarray, second: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of two byte strings in a row, from both checksums and the second one's length."""
    out = first.copy()
    for bit in range(int(lengths.max(initial=0)).bit_length()):
        own = np.flatnonzero(lengths >> bit & 1)
        out[own] = carried(SHIFTS[bit], out[own])
    return out ^ second


class KnownPieces:
    """Checksums and lengths in bytes of the words in all pieces of text that a worker process has met."""

    def __init__(self):
        self.pieces = pa.array([], pa.string())
        self.checksum, self.length = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        self.spaced = np.zeros(0, np.uint32)
        self.start, self.count = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def places(self, pieces: pa.Array) -> np.ndarray:
        """Each piece's place in ``start`` and ``count``, which tell where its words are."""
        if len(self.pieces) + len(pieces) > MOST_KNOWN:
            self.__init__()
        at = pc.index_in(pieces, value_set=self.pieces)
        new = pieces.filter(at.is_null())
        places = pc.fill_null(at, -1).to_numpy().astype(np.int64)
        places[places < 0] = len(self.pieces) + np.arange(len(new))
        checksums, lengths, spaced, counts = cut_words(new)
        self.pieces = pa.concat_arrays([self.pieces, new])
        self.start = np.append(self.start, len(self.checksum) + offsets_of(counts)[:-1])
        self.count = np.append(self.count, counts)
        self.checksum, self.length = np.append(self.checksum, checksums), np.append(self.length, lengths)
        self.spaced = np.append(self.spaced, spaced)
        return places


@functools.lru_cache(maxsize=1)
def known_pieces() -> KnownPieces:
    """The worker process's pieces, kept between tasks."""
    return KnownPieces()


def cut_words(pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of each word in pieces of text: checksum, length in bytes, checksum with a space behind it. Then words per piece."""
    cutter = pre_tokenizers.Split(Regex(WORD), "removed", invert=True)
    words, counts = [], np.zeros(len(pieces), np.int64)
    for k in range(0, len(pieces), TOGETHER):
        own = pieces.slice(k, TOGETHER)
        begins = offsets_of(pc.utf8_length(own).to_numpy() + 1)
        found = cutter.pre_tokenize_str(" ".join(own.to_pylist()))
        words += [w.encode() for w, _ in found]
        at = np.searchsorted(begins, np.array([a for _, (a, _) in found], np.int64), "right") - 1
        counts[k:k + len(own)] = np.bincount(at, minlength=len(own))
    return (np.array(list(map(zlib.crc32, words)), np.uint32), np.array(list(map(len, words)), np.int64),
            np.array([zlib.crc32(w + b" ") for w in words], np.uint32), counts)


class Runs:
    """The buckets into which runs of one and two words of some texts fall."""

    def __init__(self, words: Words, buckets: int):
        known = known_pieces()
        piece = known.places(words.distinct)[words.place]
        starts, counts = known.start[piece], known.count[piece]
        self.bounds = offsets_of(counts)[words.bounds]
        own = gather(np.arange(len(known.checksum)), starts, counts)
        follows = np.ones(len(own) + 1, bool)
        follows[self.bounds] = False
        second = np.flatnonzero(follows[:-1])
        self.single = known.checksum[own] % buckets
        self.double = joined_checksums(known.spaced[own[second - 1]], known.checksum[own[second]],
                                       known.length[own[second]]) % buckets
        self.double_bounds = np.searchsorted(second, self.bounds)

    def sums(self, gains: np.ndarray) -> np.ndarray:
        """Each text's gains, summed over its runs."""
        return (np.diff(offsets_of(gains[self.single])[self.bounds])
                + np.diff(offsets_of(gains[self.double])[self.double_bounds]))


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many runs of all texts fall into each bucket."""
    schema = pa.schema([("bucket", pa.int64()), ("n", pa.int64())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for b in batches:
            for words in words_of(b["text"]):
                runs = Runs(words, buckets)
                total += np.bincount(runs.single, minlength=buckets) + np.bincount(runs.double, minlength=buckets)
        yield batch(schema, bucket=np.flatnonzero(total), n=total[total > 0])

    found = texts.select("text").mapInArrow(tidy(run), "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    for row in found.collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's shares in target and source, rounded down."""
    s, t, n = int(source.sum()), int(target.sum()), len(source)
    return np.array([math.floor(1000 * math.log((b + 1) * (s + n) / ((a + 1) * (t + n))))
                     for a, b in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def weigh(docs: DataFrame, target: DataFrame, buckets: int = 10_000) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` (runs of one or two words) and ``weight`` of each document."""
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    schema = pa.schema([(c, pa.int64()) for c in ("doc_id", "n_words", "n_features", "weight")])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            done = 0
            for words in words_of(b["text"]):
                runs = Runs(words, buckets)
                n = np.diff(runs.bounds)
                features = n + np.maximum(n - 1, 0)
                yield batch(schema, doc_id=b["doc_id"].slice(done, len(n)), n_words=n, n_features=features,
                            weight=runs.sums(gains) // np.maximum(features, 1))
                done += len(n)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tidy(run), "doc_id long, n_words long, n_features long, weight long")


def rank_documents(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20,
                   buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of each document; ``rank`` is null if it isn't drawn.

    Of the documents with ``least_words`` words or more, ``percent`` in a hundred are
    drawn, rounded down: those with the highest scores, equal ones by smaller id. Null
    and empty texts have no words and a weight of 0. Rows without an id have no score and are
    never drawn. Repeated rows take part each; an empty table gives an empty result.
    Other columns are left out.
    """
    checkpoint_base(docs.sparkSession)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")).cast("binary"), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    weighed = weigh(docs, target, buckets).withColumn(
        "score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))
    enough = (F.col("n_words") >= least_words) & F.col("doc_id").isNotNull()
    order = [F.col("enough").desc(), F.col("score").desc_nulls_last(), F.col("doc_id").asc_nulls_last()]
    # The partition and the place in it make up the id, so that no task needs all rows to number them.
    placed = (weighed.withColumn("enough", enough).repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("place", F.monotonically_increasing_id()).checkpoint())
    sizes = placed.groupBy(F.shiftright("place", 33).alias("part")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("enough").alias("able")).orderBy("part").collect()
    drawn = sum(r.able for r in sizes) * percent // 100
    before = dict(zip([r.part for r in sizes], offsets_of(np.array([r.n for r in sizes], np.int64)).tolist()))
    earlier = F.broadcast(docs.sparkSession.createDataFrame(list(before.items()), "part long, earlier long"))
    rank = F.col("earlier") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return placed.withColumn("part", F.shiftright("place", 33)).join(earlier, "part").select(
        "doc_id", "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank"))


def draw_documents(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20) -> DataFrame:
    """The rows of ``docs`` that are drawn, with all their columns (see ``rank_documents``)."""
    drawn = rank_documents(docs, target, percent, least_words).where("rank is not null").select("doc_id")
    return docs.join(drawn.distinct(), "doc_id", "left_semi")


def document_resampling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a quarter of all documents by their likeness to the benchmark's texts."""
    return rank_documents(documents_of(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
