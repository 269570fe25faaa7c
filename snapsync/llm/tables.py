"""Small helpers that the corpus operators share."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from snapsync.sources.tables import read_table


def documents_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def batch(schema: pa.Schema, **columns) -> pa.RecordBatch:
    """A record batch with the schema's columns, from sequences of values or arrays."""
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if not isinstance(columns[f.name], pa.Array)
                                       else columns[f.name] for f in schema], schema=schema)


def held_out(remainder: int, folds: int = 5) -> Column:
    """Whether a document belongs to the fold kept back from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == remainder


def tidy(run: Callable) -> Callable:
    """Wrap a function over record batches so that its worker gives unused memory back after each task.

    Spark keeps Python workers for later tasks, and they would hold on to the most they ever used.
    """
    def tidied(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        gc.collect()
        pa.default_memory_pool().release_unused()
        if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
            trim(0)
    return tidied
