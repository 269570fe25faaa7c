"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A document's fingerprint takes, bit by bit, the majority of its shingles' hashes.
If two fingerprints differ in at most ``radius`` bits, some choice of their bit
fields is equal, so candidates meet in blocks of equal fields. Within a block the
fingerprints are stored by bit plane: one machine word holds a bit of 64 of them,
and carry-save counters add up 64 distances at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from xxhash import xxh64_intdigest

from snapsync.llm.tables import documents_of, tidy
from snapsync.operators.graph import edge_components
from snapsync.sources.tables import work_dir

LOWER = bytes(c + 32 if 0x41 <= c <= 0x5A else c for c in range(256))
SEED = 42
#: Fingerprints of one block that a task compares; larger blocks are dealt out in pairs of parts.
MOST_IN_BLOCK = 4096
#: Large blocks whose sizes are broadcast; more are joined by a shuffle.
MOST_BROADCAST = 100_000
#: Blocks up to this size are compared side by side with their neighbours in sorted order.
SMALL_BLOCK = 24
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The majority bits of the hashes of all runs of ``shingle`` lower-cased words; 0 without words."""
    words = (text or b"").translate(LOWER).split()
    if not words:
        return 0
    line, size = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:len(words) - size + 1]
    spans = zip(starts.tolist(), ends[size - 1:].tolist(), strict=True)
    hashes = np.fromiter((xxh64_intdigest(line[a:b], SEED) for a, b in spans), "<u8", len(starts))
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 14):
        bits = np.unpackbits(hashes[k:k + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and ``fingerprint``, the latter as a signed 64-bit integer."""
    schema = pa.schema([("doc_id", pa.int64()), ("fingerprint", pa.int64())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle) for t in b["text"]), np.uint64, len(b["text"]))
            yield pa.RecordBatch.from_arrays([b["doc_id"], pa.array(found.view(np.int64))], schema=schema)

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(tidy(run), "doc_id long, fingerprint long")


def field_masks(radius: int, n: int) -> list[int]:
    """Masks of bit fields such that any two values within ``radius`` bits agree under one of them.

    More and narrower fields give more masks with more bits each, so that chance
    meetings stay rare among ``n`` values.
    """
    fields = radius + 1
    while fields < radius + 5 and 64 * (fields - radius) / fields < math.log2(n + 1) + 2:
        fields += 1
    cuts = [64 * k // fields for k in range(fields + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [sum(c) for c in combinations(parts, fields - radius)]


def planes_of(values: np.ndarray) -> np.ndarray:
    """The values' bits by plane: word w of plane b holds bit b of values 64 w to 64 w + 63."""
    bits = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    padded = np.zeros((64, -(-len(values) // 64) * 64), np.uint8)
    padded[:, :len(values)] = bits.T
    return np.packbits(padded, axis=1, bitorder="little").view("<u8")


def within(a: np.ndarray, b: np.ndarray, radius: int) -> np.ndarray:
    """Lanes whose values differ in at most ``radius`` bits, given two sets of planes that broadcast.

    The counters start so that they overflow at the first difference too many;
    comparison ends as soon as every lane has overflowed.
    """
    width = radius.bit_length()
    start, shape = (1 << width) - radius - 1, np.broadcast_shapes(a.shape[1:], b.shape[1:])
    count = [np.full(shape, ALL if start >> k & 1 else 0, np.uint64) for k in range(width)]
    over = np.zeros(shape, np.uint64)
    for plane in range(64):
        carry = a[plane] ^ b[plane]
        for c in count:
            full = c & carry
            c ^= carry
            carry = full
        over |= carry
        if plane % 8 == 7 and (over == ALL).all():
            break
    return ~over


def lanes(words: np.ndarray, n: int) -> np.ndarray:
    """The set lanes among the first ``n``, as booleans."""
    return np.unpackbits(words.astype("<u8").view(np.uint8), axis=-1, count=n, bitorder="little").astype(bool)


def link_neighbours(values: np.ndarray, block: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links between values of the same small block; equal ``block`` numbers stand together."""
    for step in range(1, SMALL_BLOCK):
        same = np.flatnonzero(block[:-step] == block[step:])
        if not len(same):
            return
        a, b = values[same], values[same + step]
        near = lanes(within(planes_of(a), planes_of(b), radius), len(a))
        yield a[near], b[near]


def link_block(values: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect whatever is connected in one block: each group's first value with the others."""
    planes, left = planes_of(values), np.ones(len(values), bool)
    while left.any():
        first = int(np.argmax(left))
        left[first] = False
        reached = np.array([first])
        while len(reached):
            asked, reached = reached[:128], reached[128:]
            own = np.where(values[asked] >> np.arange(64, dtype=np.uint64)[:, None] & np.uint64(1), ALL, np.uint64(0))
            near = np.bitwise_or.reduce(within(own[:, :, None], planes[:, None, :], radius), axis=0)
            new = np.flatnonzero(lanes(near, len(values)) & left)
            left[new] = False
            reached = np.concatenate([reached, new])
            yield np.full(len(new), values[first]), values[new]


def links_between(values: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` that connect distinct fingerprints exactly as all pairs within ``radius`` would."""
    masks = field_masks(radius, values.count())
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    fields = F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed))).alias("mask", "field")
    rows = values.select("fingerprint", fields)
    large = (rows.groupBy("mask", "field").agg(F.count(F.lit(1)).alias("size"))
             .where(F.col("size") > MOST_IN_BLOCK).checkpoint())
    if large.count() <= MOST_BROADCAST:
        large = F.broadcast(large)
    met = rows.join(large, ["mask", "field"], "left")
    parts = F.coalesce(F.ceil(F.col("size") / MOST_IN_BLOCK), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), parts).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), parts - 1),
                        lambda other: F.struct(F.least(own, other).alias("i"), F.greatest(own, other).alias("j")))
    dealt = met.select("fingerprint", "mask", "field", F.explode(pairs).alias("part"))
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, found in whole_blocks(batches):
            size = np.bincount(block)
            small = size[block] <= SMALL_BLOCK
            links = list(link_neighbours(found[small], block[small], radius))
            for k in np.flatnonzero(size > SMALL_BLOCK):
                links += link_block(found[block == k], radius)
            if links:
                a, b = (np.concatenate(x).view(np.int64) for x in zip(*links, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], schema=schema)

    key = ["mask", "field", "part"]
    return (dealt.repartition(*key).sortWithinPartitions(*key)
            .select("fingerprint", F.xxhash64(*key).alias("block")).mapInArrow(tidy(run), "a long, b long"))


def whole_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of complete blocks, numbered from 0 in their order, from rows that come block by block."""
    kept = np.zeros(0, np.int64), np.zeros(0, np.uint64)

    def numbered(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.cumsum(np.concatenate([[False], keys[1:] != keys[:-1]])), values

    for b in batches:
        keys = np.concatenate([kept[0], b["block"].to_numpy()])
        values = np.concatenate([kept[1], b["fingerprint"].to_numpy().view(np.uint64)])
        cut = int(np.argmax(keys == keys[-1])) if len(keys) else 0
        if cut:
            yield numbered(keys[:cut], values[:cut])
        kept = keys[cut:], values[cut:]
    if len(kept[0]):
        yield numbered(*kept)


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest ``doc_id`` reachable over links. A text with
    fewer words than ``shingle`` is one shingle; null and empty texts have the
    fingerprint zero and are linked like others. Repeated rows are kept, other
    columns left out, and an empty table gives an empty result. Fingerprints are
    written to the session's checkpoint folder, so each text is read once.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "fingerprints")
    fingerprints(docs, shingle).write.parquet(path)
    marked = spark.read.parquet(path)
    firsts = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    groups = edge_components(links_between(firsts.select("fingerprint"), radius))
    firsts = firsts.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    group = F.coalesce("component", "fingerprint")
    firsts = firsts.select("fingerprint", "first", group.alias("group"))
    lowest = firsts.groupBy("group").agg(F.min("first").alias("component_id"))
    component = firsts.join(lowest, "group").select("fingerprint", "component_id").checkpoint()
    hexed = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return marked.join(component, "fingerprint").select("doc_id", hexed, "component_id")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, at most three differing bits."""
    return near_duplicates(documents_of(spark, tables_dir), shingle=3, radius=3)
