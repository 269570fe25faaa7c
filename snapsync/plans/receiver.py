"""Recipient jobs: change capture with surrogate keys, merge by identity, replays.

Same two-stage shape as the payment jobs (``capture`` then ``merge``), with
one shared comparison per day feeding both the change log and the survivor
report, so that new surrogate keys and survivors agree between the two. The
key link is a view over the released state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapsync.model import RECEIVER_DELTA, RECEIVER_DOUBLE, RECEIVER_MIRROR, RunContext
from snapsync.operators.changes import (identity_of, key_link, receiver_capture, receiver_merge,
                                        receiver_pairs, sentinel_missing_ids)
from snapsync.plans import state_tables
from snapsync.plans.registry import staged_dates
from snapsync.sources.replays import ReplayStore
from snapsync.sources.tables import INITIAL, TableStore, checkpoint_base, read_table, work_dir

MIRROR = "receiver_mirror"
DELTA = "receiver_delta"
DOUBLE = "receiver_double"


def capture_day(store: TableStore, staged: DataFrame, state: DataFrame, ctx: RunContext,
                detect_deletes: bool = False, missing_id: str = "null") -> None:
    """Write the day's change log and survivor report from one materialised set of pairs.

    The pairs are checkpointed (written once to reliable storage), so their row
    ids are the same for both outputs even if an executor is lost.
    """
    if missing_id == "sentinel":
        staged = sentinel_missing_ids(staged)
    pairs = receiver_pairs(staged, state, ctx).checkpoint(eager=True)
    delta, doubles = receiver_capture(staged, state, ctx, detect_deletes, pairs=pairs)
    store.write_day(delta, DELTA, ctx.load_date)
    store.write_day(doubles, DOUBLE, ctx.load_date)


def is_settled(store: TableStore, day: str) -> bool:
    """Whether the state before ``day`` is one that an earlier load published."""
    return any(INITIAL < v[:len(INITIAL)] and v < day for v in store.versions(MIRROR))


def merge_day(store: TableStore, state: DataFrame, ctx: RunContext,
              detect_deletes: bool = False) -> DataFrame:
    """Merge the stored change log of the day into ``state`` and publish version ``<day>``.

    A state that an earlier load published has one row for each identity, so only
    identities of the day are ranked. The state that a store starts from is ranked as a whole.
    """
    checkpoint_base(store.spark)
    changes = store.read_day(DELTA, RECEIVER_DELTA, ctx.load_date)
    version = store.version_for(MIRROR, ctx.load_date)
    merged = receiver_merge(state, changes, ctx, detect_deletes, is_settled(store, ctx.load_date))
    store.publish(merged, MIRROR, version)
    return store.read_version(MIRROR, RECEIVER_MIRROR, version)


def load_day(store: TableStore, staged: DataFrame, initial_state: DataFrame, ctx: RunContext,
             stages: Sequence[str] = ("capture", "merge"),
             detect_deletes: bool = False) -> DataFrame | None:
    """Apply one day of staged recipients; returns the published state (None if not merged)."""
    state = store.state_before(MIRROR, RECEIVER_MIRROR, ctx.load_date, initial_state)
    if "capture" in stages:
        capture_day(store, staged, state, ctx, detect_deletes)
    if "merge" in stages:
        return merge_day(store, state, ctx, detect_deletes)
    return None


def replay(store: TableStore, staged: DataFrame, initial_state: DataFrame,
           dates: Sequence[str] | None = None, after: str | None = None) -> DataFrame:
    """Load every staged date in order (or ``dates``), each from the previous version."""
    state = initial_state
    due = [d for d in (dates if dates is not None else staged_dates(staged)) if after is None or d > after]
    store = for_dates(store, staged, initial_state, due)
    for day in due:
        state = load_day(store, staged, initial_state, RunContext.for_date(day))
    return state


def for_dates(store: TableStore, staged: DataFrame, initial_state: DataFrame, dates: Sequence[str]) -> TableStore:
    """The store through which to load several dates in order, so that each handles only the recipients it may touch.

    A staged row reaches all state rows of its document, and through their numbers the rows of other
    documents. So a date touches a number if it stages any document that is ever stored with that number.
    A first load ranks the whole state that the store starts from.
    """
    if len(dates) < 2:
        return store
    key = lambda rows: F.xxhash64(identity_of(rows)).alias("key")
    state = store.state_before(MIRROR, RECEIVER_MIRROR, dates[0], initial_state)
    due = staged.filter(F.col("date").isin(list(dates))).select("hash", "hash_dc", "date").distinct()
    held = state.select("hash", "hash_dc").unionByName(due.select("hash", "hash_dc")).filter("hash is not null").distinct()
    documents = due.select(F.lit(None).cast("string").alias("hash"), "hash_dc", "date").distinct()
    numbers = held.join(documents.drop("hash").hint("merge"), "hash_dc").select("hash", "hash_dc", "date")
    reached = due.unionByName(documents).unionByName(numbers)
    touched = reached.select(key(reached), "date")
    if not is_settled(store, dates[0]):
        touched = touched.unionByName(state.select(key(state), F.lit(dates[0]).alias("date")))
    return ReplayStore(store, MIRROR, RECEIVER_MIRROR, touched, initial_state, key(state), dates)


# ---------------------------------------------------------------- jobs over a data folder


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "receiver_staging"), \
        read_table(spark, tables_dir, "receiver_mirror")


def change_capture_job(spark: SparkSession, tables_dir: str, load_date: str = "2024-03-01",
                       detect_deletes: bool = False, missing_id: str = "null",
                       output: str = "delta") -> DataFrame:
    """Capture one day against the stored state; returns the written log or report."""
    staged, mirror = _inputs(spark, tables_dir)
    store = TableStore(spark, work_dir(spark, "receiver-capture"))
    ctx = RunContext.for_date(load_date)
    capture_day(store, staged, mirror, ctx, detect_deletes, missing_id)
    if output == "double":
        return store.read_day(DOUBLE, RECEIVER_DOUBLE, load_date)
    return store.read_day(DELTA, RECEIVER_DELTA, load_date)


def change_capture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recipient change log of 2024-03-01 against the stored state."""
    return change_capture_job(spark, tables_dir)


def change_capture_sentinel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recipient change log of 2024-03-01 under the original loader's missing-id rule."""
    return change_capture_job(spark, tables_dir, missing_id="sentinel")


def change_capture_deletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recipient change log of 2024-03-01 with deletions of absent live recipients."""
    return change_capture_job(spark, tables_dir, detect_deletes=True)


def duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survivor report of 2024-03-01."""
    return change_capture_job(spark, tables_dir, output="double")


def load_day_job(spark: SparkSession, tables_dir: str, load_date: str = "2024-03-01",
                 database: str = "snapsync") -> DataFrame:
    """One full recipient load day from the stored state; returns the new state.

    Readers find the state and its key link in ``database``.
    """
    staged, mirror = _inputs(spark, tables_dir)
    store = TableStore(spark, work_dir(spark, "receiver-load"))
    state = load_day(store, staged, mirror, RunContext.for_date(load_date))
    state_tables.release(store, {MIRROR: load_date}, database)
    return state


def rerun_day_job(spark: SparkSession, tables_dir: str, load_date: str = "2024-03-01") -> DataFrame:
    """A recipient load day stopped after capture, then run again in full; returns its log."""
    staged, mirror = _inputs(spark, tables_dir)
    store = TableStore(spark, work_dir(spark, "receiver-rerun"))
    ctx = RunContext.for_date(load_date)
    load_day(store, staged, mirror, ctx, stages=("capture",))
    load_day(store, staged, mirror, ctx)
    return store.read_day(DELTA, RECEIVER_DELTA, load_date)


def replay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staged recipient load date in order from the stored state; the final state."""
    staged, mirror = _inputs(spark, tables_dir)
    store = TableStore(spark, work_dir(spark, "receiver-replay"))
    return replay(store, staged, mirror)


def key_link_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surrogate key to document link of the stored recipient state."""
    return key_link(read_table(spark, tables_dir, "receiver_mirror"))

