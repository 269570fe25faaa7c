"""Pack documents into training sequences of fixed length with minimum bin slack.

Each task packs the documents of its own partition, so nothing is shuffled.
Full windows of a long document stand alone. Of what is left, the longest piece
opens a sequence, and subset-sum dynamic programming over a bitset finds the
pieces that bring it closest to its capacity. A sequence that can't be filled
exactly takes the beginning of one more piece.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from snapsync.llm.encoding import encoder, ship_file, word_vocabulary
from snapsync.llm.tables import batch, documents_of, tidy

#: Tokens that a task holds before it packs them.
HELD_TOKENS = 1 << 21

Piece = tuple[int, np.ndarray, int]  # doc_id, the document's ids, where the piece starts


def fullest_subset(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length come closest to ``room`` without exceeding it.

    ``counts`` maps lengths to numbers of pieces. Bit n of ``reached`` says that
    some subset adds up to n. Longer pieces are offered first, and the search
    ends as soon as the room can be filled exactly.
    """
    reached, within, steps = 1, (1 << room + 1) - 1, []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, times = min(counts[length], room // length), 1
        while left:
            times = min(times, left)
            steps.append((length, times, reached))
            reached |= reached << length * times & within
            left, times = left - times, 2 * times
        if reached >> room:
            break
    total, chosen = reached.bit_length() - 1, {}
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            total -= length * times
            chosen[length] = chosen.get(length, 0) + times
    return chosen


class Packer:
    """Pieces waiting for a sequence, by their length."""

    def __init__(self, window: int):
        self.window, self.waiting, self.counts, self.tokens = window, {}, {}, 0

    def add(self, piece: Piece, length: int) -> None:
        self.waiting.setdefault(length, []).append(piece)
        self.counts[length] = self.counts.get(length, 0) + 1
        self.tokens += length

    def take(self, length: int) -> tuple[Piece, int]:
        piece = self.waiting[length].pop()
        self.counts[length] -= 1
        if not self.counts[length]:
            del self.counts[length], self.waiting[length]
        self.tokens -= length
        return piece, length

    def fill(self, window: int) -> list[tuple[Piece, int]]:
        """One sequence of exactly ``window`` tokens, which must be waiting."""
        out, room = [], window
        if (longest := max(self.counts)) <= window:
            out.append(self.take(longest))
            room -= longest
        for length, times in fullest_subset(self.counts, room).items():
            for _ in range(times):
                out.append(self.take(length))
                room -= length
        if room:
            (doc_id, ids, start), length = self.take(max(self.counts))
            out.append(((doc_id, ids, start), room))
            self.add((doc_id, ids, start + room), length - room)
        return out

    def packed(self, last: bool) -> Iterator[list[tuple[Piece, int]]]:
        """Full sequences; at the end also sequences of a power of two, so that none needs padding."""
        while self.tokens >= self.window:
            yield self.fill(self.window)
        while last and self.tokens:
            yield self.fill(1 << self.tokens.bit_length() - 1)


def pack_documents(docs: DataFrame, tokenizer: str, window: int = 4096, end_id: int = 2) -> DataFrame:
    """Pack tokenised documents into sequences of ``window`` tokens, one row per piece.

    ``ids`` holds the piece as little-endian unsigned 32-bit integers, ``start``
    its place in the document, ``offset`` its place in sequence ``sequence_id``,
    and ``sequence_length`` the length of that sequence: ``window``, or a smaller
    power of two for what remains of a partition. No sequence has gaps or padding.
    A document ends with ``end_id``; a null or empty text is that id alone.
    Repeated rows are packed each. An empty table gives no sequences.
    """
    if window < 1 or window & window - 1:
        raise ValueError("window must be a power of two")
    spec = ship_file(docs.sparkSession, tokenizer)
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                        ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
                        ("sequence_length", pa.int64())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, sequence, rows = Packer(window), TaskContext.get().partitionId() << 36, []

        def put(pieces: list[tuple[Piece, int]]) -> None:
            nonlocal sequence
            at, total = 0, sum(n for _, n in pieces)
            for (doc_id, ids, start), n in pieces:
                rows.append((doc_id, start, n, ids[start:start + n].tobytes(), len(ids), sequence, at, total))
                at += n
            sequence += 1

        def flush() -> pa.RecordBatch:
            out = batch(schema, **dict(zip(schema.names, zip(*rows), strict=True)))
            rows.clear()
            return out

        held = 0
        for b in batches:
            for doc_id, ids in zip(b["doc_id"].to_pylist(), encoder(spec.value).encode(b["text"]), strict=True):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                whole = len(ids) - len(ids) % window
                for start in range(0, whole, window):
                    put([((doc_id, ids, start), window)])
                if whole < len(ids):
                    packer.add((doc_id, ids, whole), len(ids) - whole)
                held += len(ids)
                if held >= HELD_TOKENS:
                    for pieces in packer.packed(last=False):
                        put(pieces)
                    held = 0
                    if rows:
                        yield flush()
        for pieces in packer.packed(last=True):
            put(pieces)
        if rows:
            yield flush()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tidy(run), "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
             "sequence_length long")


def packed_pieces(packed: DataFrame) -> DataFrame:
    """The pieces with a checksum in place of their ids."""
    return packed.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def document_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens."""
    return packed_pieces(pack_documents(documents_of(spark, tables_dir), word_vocabulary()))
