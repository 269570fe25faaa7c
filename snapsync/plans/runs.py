"""The run log: what finished, what failed, and where to resume.

Every daily attempt is one ``load_runs`` row with its last stage reached. A
date is done once any attempt finished; the rest (and any date never tried)
are pending, and a restart resumes from the earliest of them, reading the last
state version published before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapsync.model import RECEIVER_MIRROR, REGISTRY_MIRROR
from snapsync.operators.skew import top1
from snapsync.plans import receiver, registry
from snapsync.sources.tables import TableStore, read_table


def _latest_attempt(runs: DataFrame, only_done: bool = False) -> DataFrame:
    r = runs.filter(F.col("status") == "done") if only_done else runs
    order = [F.col("started_at").desc_nulls_last(), F.col("dws_job").desc_nulls_last()]
    return top1(r, ["load_date"], order)


def pending_load_dates(spark: SparkSession, tables_dir: str, run_date: str = "2024-03-29") -> DataFrame:
    """Load dates from the first logged one through ``run_date`` that no attempt finished."""
    runs = read_table(spark, tables_dir, "load_runs")
    first = runs.agg(F.min("load_date")).scalar()
    days = runs.sparkSession.range(1).select(F.explode(F.sequence(
        F.to_date(first), F.to_date(F.lit(run_date)))).alias("d")) \
        .select(F.date_format("d", "yyyy-MM-dd").alias("load_date"))
    done = runs.filter(F.col("status") == "done").select("load_date").distinct()
    last = _latest_attempt(runs).select("load_date", F.col("dws_job").alias("last_job"),
                                        F.col("stage").alias("last_stage"),
                                        F.col("status").alias("last_status"))
    pending = days.join(done, "load_date", "left_anti").join(last, "load_date", "left")
    return pending.select("load_date",
                          F.when(F.col("last_job").isNotNull(), "failed").otherwise("new")
                          .alias("reason"), "last_job", "last_stage", "last_status")


def run_history_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load date: attempts, failures, whether and by which run it finished, and how long."""
    runs = read_table(spark, tables_dir, "load_runs")
    per_day = runs.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("status") == "failed", 1)).alias("failed"),
        F.bool_or(F.col("status") == "done").alias("done"))
    good = _latest_attempt(runs, only_done=True).select(
        "load_date", F.col("dws_job").alias("good_job"),
        ((F.unix_micros("finished_at") - F.unix_micros("started_at")) / F.lit(60_000_000.0))
        .alias("minutes"))
    return per_day.join(good, "load_date", "left").select(
        "load_date", "attempts", "failed", "done", "good_job", "minutes")


def resume(store: TableStore, registry_staged: DataFrame, receiver_staged: DataFrame,
           registry_state: DataFrame, receiver_state: DataFrame, pending: list[str]):
    """Load the pending dates that have staged rows, and all later dates loaded before them.

    A gap date changes every state after it, so each entity is replayed from its
    earliest pending date through its newest one. Returns the two newest states;
    with nothing to load these are the ones published last.
    """
    out = []
    for plan, schema, staged, initial in (
            (registry, REGISTRY_MIRROR, registry_staged, registry_state),
            (receiver, RECEIVER_MIRROR, receiver_staged, receiver_state)):
        dates = registry.staged_dates(staged)
        due = [d for d in dates if d in pending]
        if due:
            newest = max([*store.versions(plan.MIRROR), due[-1]])
            plan.replay(store, staged, initial, dates=[d for d in dates if due[0] <= d <= newest])
        out.append(store.latest(plan.MIRROR, schema, initial))
    return tuple(out)
