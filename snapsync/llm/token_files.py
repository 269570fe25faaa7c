"""Write the token ids of a corpus as grammar-compressed files, and read them back.

Each block of documents gets a grammar of its own by repeated pair replacement:
the most frequent pairs of neighbouring symbols become new symbols, round after
round. A block stores its rules with the lengths of their expansions, so a
reader finds any stretch of a document without decoding what comes before it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from snapsync.llm.encoding import encoder, gather, offsets_of, ship_file, word_vocabulary
from snapsync.llm.tables import batch, documents_of, tidy
from snapsync.sources.tables import work_dir

#: Tokens in a block, unless one document has more.
BLOCK_TOKENS = 1 << 21
#: Rounds of pair replacement, and the least number of times that a pair must occur.
ROUNDS, LEAST_PAIRS = 4, 8
#: Most slots of the table in which chosen pairs are looked up, as a power of two.
SLOT_BITS = 20
#: Starts of blocks that are broadcast, about 100 bytes each; more are joined by a shuffle.
MOST_BROADCAST = 500_000
#: Stands between documents; no pair may hold it.
BETWEEN = np.uint32(0xFFFFFFFF)


@dataclass
class Grammar:
    """Rule k makes symbol ``first_rule`` + k from the pair ``left[k]``, ``right[k]``; smaller symbols are ids."""

    first_rule: int
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray

    def sizes(self, symbols: np.ndarray) -> np.ndarray:
        """How many ids each symbol expands to."""
        out = np.ones(len(symbols), np.int64)
        rules = symbols >= self.first_rule
        out[rules] = self.lengths[symbols[rules] - self.first_rule]
        return out

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """The ids that symbols stand for."""
        pool, starts, lengths = self._expansions()
        rules = symbols >= self.first_rule
        at, size = symbols.astype(np.int64), np.ones(len(symbols), np.int64)
        own = symbols[rules] - self.first_rule
        at[rules], size[rules] = starts[own], lengths[own]
        return gather(pool, at, size)

    def _expansions(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All single ids, then each rule's ids; where each rule's start, and how many they are."""
        symbols, sizes = np.stack([self.left, self.right], 1).ravel(), np.full(len(self.left), 2, np.int64)
        while (rules := symbols >= self.first_rule).any():
            own = symbols[rules] - self.first_rule
            at = offsets_of(1 + rules)
            out = np.empty(at[-1], np.uint32)
            out[at[:-1][~rules]], out[at[:-1][rules]], out[at[:-1][rules] + 1] = (
                symbols[~rules], self.left[own], self.right[own])
            sizes, symbols = np.diff(at[offsets_of(sizes)]), out
        pool = np.concatenate([np.arange(self.first_rule, dtype=np.uint32), symbols])
        return pool, self.first_rule + offsets_of(sizes)[:-1], sizes

    def stretch(self, symbols: np.ndarray, start: int, length: int) -> np.ndarray:
        """The ids from ``start`` of a document, expanding only the symbols that cover them."""
        ends = np.cumsum(self.sizes(symbols))
        first, last = np.searchsorted(ends, [start, start + length - 1], "right")
        before = int(ends[first - 1]) if first else 0
        return self.expand(symbols[first:last + 1])[start - before:start - before + length]


def matches(keys: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``keys`` holds one of the ascending ``chosen`` ones, and which.

    Each chosen key has a slot of a hash table; only those whose slot went to another one are searched for.
    """
    bits = min(SLOT_BITS, len(chosen).bit_length() + 4)  # small tables stay in the processor's cache
    spread, shift = np.uint64(0x9E3779B97F4A7C15), np.uint64(64 - bits)
    table, own = np.full(1 << bits, -1, np.int32), np.arange(len(chosen), dtype=np.int32)
    slots = chosen * spread >> shift
    table[slots] = own
    late = np.flatnonzero(table[slots] != own)
    rule = table[keys * spread >> shift]
    at = np.flatnonzero(rule >= 0)
    rule, asked = rule[at], keys[at]
    hit = chosen[rule] == asked
    if len(late):
        missed = np.flatnonzero(~hit)
        near = late[np.minimum(np.searchsorted(chosen[late], asked[missed]), len(late) - 1)]
        found = chosen[near] == asked[missed]
        rule[missed[found]], hit[missed[found]] = near[found], True
    return at[hit], rule[hit]


def count_pairs(left: np.ndarray, right: np.ndarray, next_symbol: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs as ascending 64-bit keys, and how often each occurs; pairs of small symbols sort faster as 32 bits."""
    bits = np.uint32(16)
    if next_symbol > 1 << 16:
        return np.unique(left.astype(np.uint64) << np.uint64(32) | right, return_counts=True)
    found, counts = np.unique(left << bits | right, return_counts=True)
    return (found >> bits).astype(np.uint64) << np.uint64(32) | (found & np.uint32(0xFFFF)), counts


def replace_pairs(symbols: np.ndarray, next_symbol: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Replace all pairs that occur ``least`` times or more; returns the new symbols and the pairs, as 64-bit keys.

    Where chosen pairs overlap, the one further left is replaced.
    """
    keys = symbols[:-1].astype(np.uint64) << np.uint64(32) | symbols[1:]
    inside = (symbols[:-1] != BETWEEN) & (symbols[1:] != BETWEEN)
    found, counts = count_pairs(symbols[:-1][inside], symbols[1:][inside], next_symbol)
    chosen = found[counts >= least]
    if not len(chosen):
        return symbols, chosen
    at, rule = matches(keys, chosen)
    order = np.arange(len(at))
    starts = np.concatenate([[True], np.diff(at) > 1])
    free = (order - np.maximum.accumulate(np.where(starts, order, 0))) % 2 == 0
    at, rule = at[free], rule[free]
    used = np.bincount(rule, minlength=len(chosen)) > 0
    rule = (np.cumsum(used) - 1)[rule]
    out, keep = symbols.copy(), np.ones(len(symbols), bool)
    out[at], keep[at + 1] = next_symbol + rule, False
    return out[keep], chosen[used]


def compress(documents: list[np.ndarray]) -> tuple[Grammar, list[np.ndarray]]:
    """A grammar for a block of documents, and the documents in its symbols."""
    parts = [p for d in documents for p in (d, [BETWEEN])]
    symbols = np.concatenate(parts).astype(np.uint32)
    ids = symbols[symbols != BETWEEN]
    grammar = Grammar(int(ids.max()) + 1 if len(ids) else 0, *(np.zeros(0, np.uint32) for _ in range(3)))
    least = max(LEAST_PAIRS, len(symbols) >> 12)
    for _ in range(ROUNDS):
        symbols, pairs = replace_pairs(symbols, grammar.first_rule + len(grammar.left), least)
        left, right = (pairs >> np.uint64(32)).astype(np.uint32), pairs.astype(np.uint32)
        lengths = grammar.sizes(left) + grammar.sizes(right)
        grammar.left, grammar.right = np.append(grammar.left, left), np.append(grammar.right, right)
        grammar.lengths = np.append(grammar.lengths, lengths.astype(np.uint32))
        least = max(LEAST_PAIRS, least >> 2)
    ends = np.flatnonzero(symbols == BETWEEN)
    return grammar, [symbols[a:b] for a, b in zip([0, *(ends[:-1] + 1)], ends)]


BLOCK = pa.schema([("block", pa.int64()), ("n_tokens", pa.int64()), ("first_rule", pa.int64()), *(
    (name, pa.binary()) for name in ("left", "right", "lengths", "doc_ids", "doc_symbols", "symbols"))])


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2) -> None:
    """Write the ids of all documents to ``path``, in ascending order of ``doc_id``.

    Each row of the Parquet files is a block: its grammar, its documents' ids and
    numbers of symbols, and their symbols, as little-endian integers. ``end_id``
    ends each document; a null or empty text is that id alone. Repeated rows are
    written each; an empty table makes files without blocks.
    """
    spec = ship_file(docs.sparkSession, tokenizer)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, names, held = TaskContext.get().partitionId() << 32, [], []

        def flush() -> pa.RecordBatch:
            nonlocal block
            grammar, packed = compress(held)
            values = {"left": grammar.left, "right": grammar.right, "lengths": grammar.lengths,
                      "doc_ids": np.array(names, "<i8"), "doc_symbols": np.array([len(p) for p in packed], "<u4"),
                      "symbols": np.concatenate(packed)}
            out = batch(BLOCK, block=[block], n_tokens=[sum(map(len, held))], first_rule=[grammar.first_rule],
                        **{k: [v.tobytes()] for k, v in values.items()})
            names.clear(), held.clear()
            block += 1
            return out

        size = 0
        for b in batches:
            for doc_id, ids in zip(b["doc_id"].to_pylist(), encoder(spec.value).encode(b["text"]), strict=True):
                if held and size + len(ids) >= BLOCK_TOKENS:
                    yield flush()
                    size = 0
                names.append(doc_id)
                held.append(np.append(ids, np.uint32(end_id)))
                size += len(ids) + 1
        if held:
            yield flush()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    blocks = ordered.sortWithinPartitions("doc_id", "text").mapInArrow(
        tidy(run), "block long, n_tokens long, first_rule long, left binary, right binary, lengths binary, doc_ids binary, "
             "doc_symbols binary, symbols binary")
    blocks.write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before this one; ``ids`` are
    little-endian unsigned 32-bit integers.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])
    stored = spark.read.parquet(path).withColumn("file", F.shiftright("block", 32))
    sizes = stored.select("file", "block", "n_tokens")
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    files = sizes.groupBy("file").agg(F.sum("n_tokens").alias("n")).select(
        "file", F.sum("n").over(earlier.orderBy("file")).alias("files_before"))
    starts = sizes.withColumn("blocks_before", F.sum("n_tokens").over(earlier.partitionBy("file").orderBy("block"))).join(
        files, "file").select("block", (F.coalesce("files_before", F.lit(0)) + F.coalesce("blocks_before", F.lit(0)))
                              .alias("block_start"))
    starts = F.broadcast(starts) if sizes.count() <= MOST_BROADCAST else starts

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for row in b.to_pylist():
                arrays = [np.frombuffer(row[k], "<u4") for k in ("left", "right", "lengths", "symbols", "doc_symbols")]
                grammar, symbols = Grammar(row["first_rule"], *arrays[:3]), arrays[3]
                ends = offsets_of(grammar.sizes(symbols))[offsets_of(arrays[4])]
                ids = grammar.expand(symbols).astype("<u4")
                yield batch(schema, doc_id=np.frombuffer(row["doc_ids"], "<i8"), start=row["block_start"] + ends[:-1],
                            n_tokens=np.diff(ends), ids=[ids[a:z].tobytes() for a, z in zip(ends[:-1], ends[1:])])

    return stored.drop("file").join(starts, "block").mapInArrow(tidy(run), "doc_id long, start long, n_tokens long, ids binary")


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' ids to token files and describe each document as read back from them."""
    path = work_dir(spark, "token-files")
    write_token_files(documents_of(spark, tables_dir), path, word_vocabulary())
    return read_token_files(spark, path).withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
