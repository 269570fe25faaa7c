"""Payment jobs: change capture, merge, a whole load day, re-runs and replays.

A load day runs in two stages that match the run log's stage names:

1. ``capture``: compare the day's staging with the state before the day and
   replace the day's change-log and duplicate-report partitions;
2. ``merge``: merge the day's change log (read back from storage) into that
   same previous state and publish the result as state version ``<day>``.

Both read the newest committed state version before the day, so a re-run, or
a resume from ``merge`` after a stop, sees exactly what the first attempt saw
and replaces that attempt's outputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapsync.model import REGISTRY_DELTA, REGISTRY_MIRROR, RunContext
from snapsync.operators.changes import (registry_capture, registry_compare, registry_merge)
from snapsync.sources.tables import TableStore, read_table, work_dir

MIRROR = "registry_mirror"
DELTA = "registry_delta"
DOUBLE = "registry_double"


def capture_day(store: TableStore, staged: DataFrame, state: DataFrame, ctx: RunContext,
                detect_deletes: bool = False) -> None:
    """Write the day's change log and duplicate report from one shared comparison."""
    compared = registry_compare(staged, state, ctx).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        delta, doubles = registry_capture(staged, state, ctx, detect_deletes, compared=compared)
        store.write_day(delta, DELTA, ctx.load_date)
        store.write_day(doubles, DOUBLE, ctx.load_date)
    finally:
        compared.unpersist()


def staged_dates(staged: DataFrame) -> list[str]:
    """Distinct load dates of a staging table, ascending (one small row per day)."""
    return [r[0] for r in staged.select("date").distinct().orderBy("date").collect()
            if r[0] is not None]


# ---------------------------------------------------------------- jobs over a data folder


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "registry_staging"), \
        read_table(spark, tables_dir, "registry_mirror")


def change_capture_job(spark: SparkSession, tables_dir: str, load_date: str = "2024-03-01",
                       detect_deletes: bool = False, output: str = "delta") -> DataFrame:
    """Capture one day against the stored state; returns the written log or report."""
    staged, mirror = _inputs(spark, tables_dir)
    store = TableStore(spark, work_dir(spark, "registry-capture"))
    ctx = RunContext.for_date(load_date)
    capture_day(store, staged, mirror, ctx, detect_deletes)
    return store.read_day(DOUBLE if output == "double" else DELTA, REGISTRY_DELTA, load_date)


def change_capture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change log of 2024-03-01 against the stored payment state."""
    return change_capture_job(spark, tables_dir)


def change_capture_deletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change log of 2024-03-01 with deletions of absent live payments."""
    return change_capture_job(spark, tables_dir, detect_deletes=True)


def duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate report of 2024-03-01."""
    return change_capture_job(spark, tables_dir, output="double")


def merge_job(spark: SparkSession, tables_dir: str, load_date: str = "2024-02-15",
              job_id: str = "job-merge", run_ts: str = "2024-03-01 06:00:00") -> DataFrame:
    """Merge the stored change rows of one day into the stored state and publish it."""
    mirror = read_table(spark, tables_dir, "registry_mirror")
    changes = read_table(spark, tables_dir, "registry_delta") \
        .filter(F.col("date") == load_date)
    store = TableStore(spark, work_dir(spark, "registry-merge"))
    ctx = RunContext(job_id, run_ts, load_date)
    store.publish(registry_merge(mirror, changes, ctx), MIRROR, load_date)
    return store.read_version(MIRROR, REGISTRY_MIRROR, load_date)
