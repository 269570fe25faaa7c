"""Place documents on training shards through a lookup table filled by preference.

Each shard visits all slots of a prime-sized table in an order of its own. The
shards take turns claiming the next free slot, so their shares differ by at most
one slot, and adding or removing a shard moves few others. The table's size is a
parameter, so it can be broadcast whatever the number of documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from snapsync.llm.tables import documents_of

#: Slots of the lookup table: a prime, at least 100 times the number of shards for even shares.
TABLE_SIZE = 65_537


def fill_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """For each slot, the index of the shard that claimed it."""
    if not shards or len(shards) > size or len(set(shards)) < len(shards):
        raise ValueError("shards must be distinct, and between one and the number of slots")
    if any(size % d == 0 for d in range(2, int(size ** 0.5) + 1)) or size < 3:
        raise ValueError("the number of slots must be a prime above 2")
    seeds = [hashlib.sha256(s.encode()).digest() for s in shards]
    at = [int.from_bytes(s[:8], "little") % size for s in seeds]
    step = [int.from_bytes(s[8:16], "little") % (size - 1) + 1 for s in seeds]
    table, free = [-1] * size, size
    while True:
        for shard in range(len(shards)):
            while table[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % size
            table[at[shard]] = shard
            free -= 1
            if not free:
                return table


def lookup_table(spark: SparkSession, shards: Sequence[str], size: int = TABLE_SIZE) -> DataFrame:
    """The filled table as rows of ``slot`` and ``shard``."""
    packed = F.lit(b"".join(s.to_bytes(4, "big") for s in fill_table(shards, size)))
    index = F.conv(F.hex(F.substring(packed, (4 * F.col("id") + 1).cast("int"), F.lit(4))), 16, 10).cast("int")
    names = F.array(*map(F.lit, shards))
    return spark.range(size).select(F.col("id").cast("int").alias("slot"), F.get(names, index).alias("shard"))


def place(docs: DataFrame, key: Column, shards: Sequence[str], size: int = TABLE_SIZE) -> DataFrame:
    """Add each row's ``slot`` and ``shard``, chosen by a hash of ``key``.

    Rows with equal keys share a shard; null keys go to one slot like any other
    key, so choose a key that is rarely null. All rows are kept, repeated ones too.
    Columns named ``slot`` and ``shard`` are replaced. An empty table stays empty.
    """
    slotted = docs.drop("shard").withColumn("slot", F.pmod(F.xxhash64(key), F.lit(size)).cast("int"))
    lookup = F.broadcast(lookup_table(docs.sparkSession, shards, size))
    return slotted.join(lookup, "slot").select(*(c for c in slotted.columns if c != "slot"), "slot", "shard")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of each document, among 256."""
    docs = documents_of(spark, tables_dir).select("doc_id", F.octet_length("text").alias("n_bytes"))
    return place(docs, F.col("doc_id"), [f"shard-{k:05d}" for k in range(256)])
