"""Jobs without a single SQL statement: replays, re-runs, streams, ingest, estimates, samples."""

import hashlib
import math
import os
import re
import unicodedata

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from readings import  rows_of, same_bag, union_find
from snapsync.model import SAMPLE_SALT
from snapsync.plans import lineage_reports as L
from snapsync.plans import receiver, recipient_reports as R, registry, state_reports as S
from snapsync.plans.sql import reference_sql


def table(d, name):
    return pq.read_table(os.path.join(d, f"{name}.parquet")).to_pylist()


def duck_replay(tables_dir, entity):
    """Apply the one-day SQL to each staged date in turn, starting from the stored state."""
    con = duckdb.connect()
    for t in (f"{entity}_staging", f"{entity}_mirror"):
        con.execute(f"CREATE TABLE {t}_src AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    con.execute(f"CREATE VIEW {entity}_staging AS SELECT * FROM {entity}_staging_src")
    con.execute(f"CREATE TABLE state AS SELECT * FROM {entity}_mirror_src")
    one_day = reference_sql(f"{entity}_load_day").replace(f"FROM {entity}_mirror", "FROM state")
    dates = [r[0] for r in con.execute(
        f"SELECT DISTINCT date FROM {entity}_staging ORDER BY 1").fetchall()]
    for d in dates:
        con.execute(f"CREATE TABLE nxt AS {one_day.replace('2024-03-01', d)}")
        con.execute("DROP TABLE state")
        con.execute("ALTER TABLE nxt RENAME TO state")
    return con.execute("SELECT * FROM state").fetchall()


def test_receiver_rerun_leaves_one_clean_run(spark, sf01):
    assert same_bag(rows_of(receiver.rerun_day_job(spark, sf01)),
                    rows_of(receiver.change_capture(spark, sf01)))


def test_identity_clusters_match_union_find(spark, sf01):
    rec, mir = table(sf01, "receiver_staging"), table(sf01, "receiver_mirror")
    nodes = {r["hash_dc"] for r in rec + mir if r["hash_dc"] is not None}
    links = [(r["hash_dc"], "h:" + r["hash"]) for r in rec + mir if r["hash"]]
    links += [(r["hash_dc"], "k:" + r["nk"]) for r in mir if r["nk"]]
    want = union_find(sorted(nodes), links)
    got = {r.hash_dc: (r.cluster, r.cluster_size) for r in R.identity_clusters(spark, sf01).collect()}
    sizes = {}
    for c in want.values():
        sizes[c] = sizes.get(c, 0) + 1
    assert got == {n: (c, sizes[c]) for n, c in want.items()}


def test_name_variants_match_python(spark, sf01):
    groups = {}
    for r in table(sf01, "receiver_staging"):
        if r["hash"] and r["nm_f"] is not None:
            norm = " ".join(unicodedata.normalize("NFC", r["nm_f"]).split()).lower()
            g = groups.setdefault((r["hash"], norm), [set(), 0])
            g[0].add(r["nm_f"])
            g[1] += 1
    exp = [(h, n, len(v), c) for (h, n), (v, c) in groups.items() if len(v) > 1]
    assert same_bag(rows_of(R.name_variants(spark, sf01)), exp)


def test_verify_pseudonyms_matches_hashlib(spark, odd):
    exp = []
    for r in table(odd, "receiver_staging"):
        eh = hashlib.sha512((SAMPLE_SALT + r["gn"]).encode()).hexdigest() if r["gn"] else None
        ed = hashlib.sha512((SAMPLE_SALT + r["dc"]).encode()).hexdigest() if r["dc"] is not None else None
        if r["hash"] != eh or r["hash_dc"] != ed:
            exp.append((r["date"], r["table_name"], r["gn"], r["dc"], r["hash"], r["hash_dc"], eh, ed))
    assert same_bag(rows_of(R.verify_pseudonyms(spark, odd)), exp)


def test_approx_distinct_within_two_percent(spark, sf01):
    exact = {}
    for r in table(sf01, "registry_staging"):
        exact.setdefault(r["date"], set()).add(r["hash_dc"])
    for r in L.approx_distinct_recipients_per_day(spark, sf01).collect():
        n = len(exact[r.date] - {None})
        assert abs(r.recipients_est - n) <= 0.02 * n


def test_quantiles_within_rank_bounds(spark, sf01):
    amounts = {}
    for r in table(sf01, "registry_mirror"):
        if r["deleted_flag"] == "N":
            amounts.setdefault(r["vd"], []).append(r["sm"])
    for r in S.approx_amount_quantiles(spark, sf01).collect():
        xs = sorted(amounts[r.vd])
        n = len(xs)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert xs[lo - 1] <= v <= xs[hi - 1]


def test_heavy_documents_are_exact(spark, sf01):
    per_day, per_doc = {}, {}
    for r in table(sf01, "registry_staging"):
        per_day[r["date"]] = per_day.get(r["date"], 0) + 1
        per_doc[(r["date"], r["hash_dc"])] = per_doc.get((r["date"], r["hash_dc"]), 0) + 1
    want = {k for k, c in per_doc.items() if c >= 0.01 * per_day[k[0]]}
    got = L.approx_heavy_documents_per_day(spark, sf01).collect()
    assert {(r.date, r.hash_dc) for r in got} == want
    assert all(abs(r.rows_est - per_doc[(r.date, r.hash_dc)]) <= 0.005 * per_day[r.date] for r in got)


def test_audit_sample_properties(spark, sf01):
    live = [r for r in table(sf01, "registry_mirror") if r["deleted_flag"] == "N"]
    sizes = {}
    for r in live:
        sizes[r["vd"]] = sizes.get(r["vd"], 0) + 1
    a = rows_of(S.payment_audit_sample(spark, sf01, seed=1))
    b = rows_of(S.payment_audit_sample(spark, sf01, seed=1))
    c = rows_of(S.payment_audit_sample(spark, sf01, seed=2))
    assert same_bag(a, b) and not same_bag(a, c)
    assert len(a) == len(set(a))
    counts = {}
    for r in a:
        counts[r[3]] = counts.get(r[3], 0) + 1
    assert counts == {k: min(50, n) for k, n in sizes.items()}
    live_rows = {tuple(round(v, 6) if isinstance(v, float) else v for v in r.values()) for r in live}
    assert set(a) <= live_rows


def test_probable_same_person_groups_people(spark, sf01, monkeypatch):
    got = R.probable_same_person(spark, sf01)
    per = got.groupBy("match_key").agg(F.count("*").alias("n"), F.max("identifiers").alias("m"))
    assert per.filter("n != m OR n < 2").count() == 0
    # Made-up people: one under two documents, one seen with and without a number, two who differ in a missing name.
    rows = [("h1", "d1", "Petrov", "Iv\u0301an", "P", "Main  1"), ("h2", "d2", " petrov", "Iv\u0301an", "P", "main 1"),
            ("h3", "d3", "Serov", "A", "B", "x"), (None, "d3", "Serov", "A", "B", "x"),
            ("h4", "d4", "Lisin", None, "B", "y"), ("h5", "d5", "Lisin", "B", None, "y")]
    staged = spark.createDataFrame(rows, "hash string, hash_dc string, nm_f string, nm_i string, nm_o string, ad string")
    stored = staged.limit(0).withColumn("nk", F.lit("k"))
    monkeypatch.setattr(R, "_both", lambda *_: (staged, stored))
    assert {(r.identifier, r.identifiers) for r in R.probable_same_person(spark, "").collect()} == {("d1", 2), ("d2", 2)}


def test_overlong_values_counts(spark, sf01):
    rows = table(sf01, "receiver_staging")
    ad = [len(r["ad"]) for r in rows if r["ad"] is not None]
    got = {r.column_name: r for r in R.overlong_values(spark, sf01).collect()}
    assert got["ad"].overlong_rows == sum(1 for n in ad if n > 500)
    assert got["ad"].max_length == max(ad)


def test_capture_plan_reads_only_the_day(spark, sf01):
    from snapsync.model import RunContext
    from snapsync.operators.changes import registry_compare
    staged = spark.read.parquet(f"{sf01}/registry_staging.parquet")
    mirror = spark.read.parquet(f"{sf01}/registry_mirror.parquet")
    plan = registry_compare(staged, mirror, RunContext.for_date("2024-03-01")) \
        ._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(date,2024-03-01\)", plan)
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_capture_ignores_input_order_and_partitioning(spark, odd):
    from snapsync.model import RunContext
    from snapsync.operators.changes import receiver_capture, registry_capture
    ctx = RunContext.for_date("2024-03-11")
    for cap, ent in ((registry_capture, "registry"), (receiver_capture, "receiver")):
        staged = spark.read.parquet(f"{odd}/{ent}_staging.parquet")
        mirror = spark.read.parquet(f"{odd}/{ent}_mirror.parquet")
        a = cap(staged, mirror, ctx)
        b = cap(staged.orderBy(F.rand(3)).repartition(5), mirror.repartition(3), ctx)
        for x, y in zip(a, b):
            if ent == "receiver":
                x, y = x.drop("nk"), y.drop("nk")
            assert same_bag(rows_of(x), rows_of(y))
