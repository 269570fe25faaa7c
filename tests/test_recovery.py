"""No staged row is lost: late, split and gap dates, stopped runs, withdrawn files, renewed salts."""

import datetime
import hashlib
import os
import random
import threading

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from readings import assert_matches_sql, rows_of, same_bag
from snapsync.functions.hashing import packed, unpacked
from snapsync.model import (RECEIVER_DELTA, RECEIVER_DOUBLE, RECEIVER_MIRROR, RECEIVER_STAGING, REGISTRY_MIRROR,
                            RunContext)
from snapsync.operators.changes import registry_capture, registry_merge
from snapsync.plans import receiver, registry, runs, state_reports
from snapsync.plans.sql import reference_sql
from snapsync.sources.tables import TableStore, work_dir
from snapsync.streaming.state_stream import run_to_end

DAYS = ["2024-03-01", "2024-03-02", "2024-03-03"]
PLANS = {"registry": (registry, REGISTRY_MIRROR), "receiver": (receiver, RECEIVER_MIRROR)}


@pytest.fixture(scope="module")
def days(spark, sf001):
    """Three staged days of both entities, their stored states, and the states after a clean replay."""
    out = {}
    for entity, (plan, _) in PLANS.items():
        staged = spark.read.parquet(f"{sf001}/{entity}_staging.parquet").filter(F.col("date").isin(DAYS)).checkpoint()
        mirror = spark.read.parquet(f"{sf001}/{entity}_mirror.parquet")
        clean = rows_of(plan.replay(TableStore(spark, work_dir(spark, "clean")), staged, mirror))
        out[entity] = staged, mirror, clean
    return out


@pytest.mark.parametrize("entity", PLANS)
def test_stream_takes_split_and_late_dates(spark, days, entity, tmp_path):
    staged, mirror, clean = days[entity]
    half = F.pmod(F.xxhash64(*staged.columns), F.lit(2)) == 0
    arrivals = [staged.filter((F.col("date") == DAYS[0]) & half), staged.filter(F.col("date") == DAYS[2]),
                staged.filter((F.col("date") == DAYS[1]) | (F.col("date") == DAYS[0]) & ~half)]
    store = TableStore(spark, f"{tmp_path}/store")
    for n, rows in enumerate(arrivals):
        rows.coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        state = run_to_end(spark, entity, f"{tmp_path}/in", mirror, store, f"{tmp_path}/checkpoint")
    assert same_bag(rows_of(state), clean)
    again = run_to_end(spark, entity, f"{tmp_path}/in", mirror, store, f"{tmp_path}/checkpoint")
    assert same_bag(rows_of(again), clean)


@pytest.mark.parametrize("entity", PLANS)
def test_stopped_stream_goes_on_after_the_last_date(spark, days, entity, tmp_path, monkeypatch):
    staged, mirror, clean = days[entity]
    plan, applied = PLANS[entity][0], []
    load_day, stops = plan.load_day, [DAYS[2]]

    def watched(store, rows, state, ctx):
        if ctx.load_date in stops:
            raise RuntimeError("stopped")
        applied.append(ctx.load_date)
        return load_day(store, rows, state, ctx)

    monkeypatch.setattr(plan, "load_day", watched)
    store = TableStore(spark, f"{tmp_path}/store")
    run = lambda: run_to_end(spark, entity, f"{tmp_path}/in", mirror, store, f"{tmp_path}/checkpoint")
    late = (F.col("date") == DAYS[1]) & (F.pmod(F.xxhash64(*staged.columns), F.lit(2)) == 0)
    staged.filter(~late).coalesce(1).write.parquet(f"{tmp_path}/in")
    with pytest.raises(Exception, match="stopped"):
        run()
    stops.clear()
    run()
    assert applied == DAYS
    staged.filter(late).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
    assert same_bag(rows_of(run()), clean) and applied == DAYS + DAYS[1:]


def test_a_replay_stores_untouched_recipients_once(spark):
    # Made-up people: numbers under several documents, documents with several numbers, and rows without either.
    draw, dates = random.Random(5), [f"2024-03-0{k}" for k in range(1, 7)]
    person = lambda: {"hash": draw.choice([None, "", *"abcdef"]), "hash_dc": draw.choice([None, *"pqrstuvw"]), "ad": draw.choice("xyz")}
    rows = [person() | {"date": day, "table_name": f"t{k}"} for day in dates for k in range(3)]
    stored = [person() | {"nk": f"n{k}", "insert_date": "2024-02-01 00:00:00", "deleted_flag": "N"} for k in range(12)]
    stored += [{"hash": f"other {k}", "hash_dc": f"other {k}", "nk": f"o{k}", "deleted_flag": "N"} for k in range(200)]
    staged, mirror = (spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in values], schema)
                      for values, schema in ((rows, RECEIVER_STAGING), (stored, RECEIVER_MIRROR)))
    store, daily = (TableStore(spark, work_dir(spark, name)) for name in ("shared", "daily"))
    receiver.replay(store, staged, mirror)
    for day in dates:
        state = rows_of(receiver.replay(daily, staged, mirror, dates=[day]))
        assert same_bag(rows_of(store.read_version(receiver.MIRROR, RECEIVER_MIRROR, day)), state)
        for log, schema in ((receiver.DELTA, RECEIVER_DELTA), (receiver.DOUBLE, RECEIVER_DOUBLE)):
            assert same_bag(*(rows_of(s.read_day(log, schema, day)) for s in (store, daily)))
    written = spark.read.option("recursiveFileLookup", "true").schema(RECEIVER_MIRROR).orc(
        [store.path(receiver.MIRROR), f"{store.path(receiver.MIRROR)}_held"]).count()
    assert written < 4 * len(stored)


def test_resume_fills_a_gap(spark, days):
    (reg, reg_mirror, reg_clean), (rec, rec_mirror, rec_clean) = days["registry"], days["receiver"]
    store = TableStore(spark, work_dir(spark, "gap"))
    for plan, staged, mirror in ((registry, reg, reg_mirror), (receiver, rec, rec_mirror)):
        plan.replay(store, staged, mirror, dates=[DAYS[0], DAYS[2]])
    for pending in ([DAYS[1], "2024-03-04"], []):
        a, b = runs.resume(store, reg, rec, reg_mirror, rec_mirror, pending)
        assert same_bag(rows_of(a), reg_clean) and same_bag(rows_of(b), rec_clean)


def file_row(file_id, name, day, body):
    """A made-up delivery with one record."""
    record = "<cl><vd>P01</vd><po>{}</po><dc>D1</dc><sm>1.5</sm><pm>2</pm></cl>".format(body)
    return file_id, name, datetime.datetime(2024, 3, day, 9), f"<r>{record}</r>".encode()


def test_merging_reached_payments_shuffles_them_once(spark, days):
    staged, mirror, _ = days["registry"]
    ctx = RunContext.for_date(DAYS[0])
    changes = registry_capture(staged, mirror, ctx)[0].checkpoint()
    merged = registry_merge(mirror, changes, ctx, reached=True)
    assert shuffles_of(merged._jdf.queryExecution().executedPlan(), "hash_table") == 1
    assert same_bag(rows_of(merged), rows_of(registry_merge(mirror, changes, ctx)))


def shuffles_of(plan, column):
    """How often a physical plan shuffles rows that hold a column."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return shuffles_of(plan.executedPlan(), column)
    children = plan.children()
    here = plan.nodeName() == "Exchange" and f"{column}#" in plan.output().mkString(",")
    return here + sum(shuffles_of(children.apply(k), column) for k in range(children.size()))


def test_packed_texts_come_back(spark):
    texts = [None, "", "ab", "AB", "abc", "0g", "ab\n", "00ff" * 32]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", packed("t").alias("p"))
    assert [tuple(r) for r in rows.select("t", unpacked("p"), F.length("p.raw")).collect()] == [
        (t, t, {"ab": 1, "00ff" * 32: 64}.get(t)) for t in texts]


def load_last_day(store, staged):
    """Load the third day's rows on top of what the store holds; returns both new states without their run's random parts."""
    out = []
    for entity, (plan, schema) in PLANS.items():
        state = plan.load_day(store, staged[f"{entity}_staging"], None, RunContext.for_date(DAYS[2]))
        out.append(rows_of(state.drop("nk")))
    return out


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_payment_period_changes(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_matches_sql(state_reports.payment_period_changes(spark, folder), folder, reference_sql("payment_period_changes"))
