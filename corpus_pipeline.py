"""Clean a document corpus and pack it into training sequences.

Each stage takes the documents that the one before it kept, reread from Parquet,
and returns those that it keeps, with the columns of ``documents``. The last stage
returns packed sequences. ``run`` applies all stages to a folder of tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from snapsync.llm.contamination import find_passages, judged
from snapsync.llm.encoding import word_vocabulary
from snapsync.llm.near_duplicates import near_duplicates
from snapsync.llm.packing import pack_documents
from snapsync.llm.toxicity import score_documents
from snapsync.sources.tables import read_table, work_dir


#: Document ids in a list that is broadcast, about 30 MB in memory; longer lists are joined by a shuffle.
MOST_BROADCAST = 500_000


def with_own_columns(docs: DataFrame, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``change`` while all columns but id and text have names that no operator uses."""
    names = [c if c in ("doc_id", "text") else f"own_{k}" for k, c in enumerate(docs.columns)]
    return change(docs.toDF(*names)).select(*names).toDF(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents with a toxicity score below one half; the scores are learned from the table ``labels``.

    Null and empty texts are not toxic and stay.
    """
    labels = read_table(spark, tables_dir, "labels")
    return with_own_columns(docs, lambda d: score_documents(d, labels).where("score < 0.5"))


def beside(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Join documents to a stored list of ids, which is broadcast if it is small, so that texts needn't move."""
    return docs.join(F.broadcast(ids) if ids.count() <= MOST_BROADCAST else ids, "doc_id", how)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, once if its row is repeated.

    Null and empty texts are copies of each other. Rows without an id are not compared and stay.
    """
    named = docs.where("doc_id is not null")
    found = near_duplicates(named).groupBy("doc_id").agg(
        F.min("component_id").alias("component_id"), F.count(F.lit(1)).alias("rows")).where(
        "component_id <> doc_id or rows > 1").checkpoint()
    copies = found.where("component_id <> doc_id").select("doc_id")
    repeated = found.where("component_id = doc_id").select("doc_id")
    turn = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))

    def once(d: DataFrame) -> DataFrame:
        left = beside(d, copies, "left_anti")
        first = beside(left, repeated, "left_semi").withColumn("turn", turn).where("turn = 1").drop("turn")
        return beside(left, repeated, "left_anti").unionByName(first)

    return with_own_columns(named, once).unionByName(docs.where("doc_id is null"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents of which benchmark passages make up 5 % or more, and cut them out of the others.

    Where a text is cut, ``n_chars`` is its new length. Texts without passages stay as they are.
    """
    items = read_table(spark, tables_dir, "benchmark")
    length = [f"own_{k}" for k, c in enumerate(docs.columns) if c == "n_chars"]

    def clean(d: DataFrame) -> DataFrame:
        left = judged(find_passages(d, items, cut=True)).where("not contaminated")
        return left.withColumns({c: F.when(F.size("spans") > 0, F.length("text").cast(d.schema[c].dataType)).otherwise(
            F.col(c)) for c in length})

    return with_own_columns(docs, clean)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack all texts into sequences of 4096 tokens, one row per piece."""
    return pack_documents(docs, word_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each stage's result is stored under the checkpoint folder."""
    docs, path = read_table(spark, tables_dir, "documents"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
