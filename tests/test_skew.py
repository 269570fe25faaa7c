"""Skew-safe operators give the same answers as the plain window/join forms, hot keys included."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from snapsync.functions.ordering import asc_last
from readings import union_find
from snapsync.operators.graph import connected_components, edge_components
from snapsync.operators.skew import attach_group_stats, group_counts, rank_in_groups, top1


def _key(row):
    return tuple((v is None, "" if v is None else v) for v in row)


def skewed(spark, n=3000):
    # One key holds about a third of the rows, one key is NULL, the rest are small.
    rows = [("hot" if i % 3 == 0 else (None if i % 50 == 1 else f"k{i % 97}"), i % 7, i)
            for i in range(n)]
    return spark.createDataFrame(rows, "k string, v int, id long")


def test_rank_in_groups_matches_row_number(spark):
    df = skewed(spark)
    order = asc_last(["v", "id"])
    got = rank_in_groups(df, ["k"], order, "r", max_hot_keys=10, min_hot_rows=2)
    want = df.withColumn("r", F.row_number().over(Window.partitionBy("k").orderBy(*order)))
    assert sorted(map(_key, got.select("k", "id", "r").collect())) == \
        sorted(map(_key, want.select("k", "id", "r").collect()))


def test_rank_with_ties_is_a_permutation(spark):
    df = skewed(spark).drop("id")
    got = rank_in_groups(df, ["k"], asc_last(["v"]), "r", max_hot_keys=10, min_hot_rows=2)
    per = got.groupBy("k").agg(F.count("r").alias("n"), F.count_distinct("r").alias("d"),
                               F.min("r").alias("lo"), F.max("r").alias("hi")).collect()
    assert all(p.n == p.d and p.lo == 1 and p.hi == p.n for p in per)
    # ranks follow the order: a smaller v never ranks after a larger v
    w = Window.partitionBy("k").orderBy("r")
    bad = got.withColumn("pv", F.lag("v").over(w)).filter(F.col("pv") > F.col("v")).count()
    assert bad == 0


@pytest.mark.parametrize("broadcast_rows", [0, 100_000])
def test_attach_group_stats_matches_join(spark, broadcast_rows):
    df = skewed(spark)
    stats = group_counts(df, ["k"])
    got = attach_group_stats(df, stats, ["k"], max_hot_keys=10, broadcast_rows=broadcast_rows,
                             min_hot_rows=2)
    a, b = df.alias("a"), stats.alias("b")
    want = a.join(b, F.col("a.k").eqNullSafe(F.col("b.k"))).select("a.k", "v", "id", "group_size")
    assert sorted(map(_key, got.select("k", "v", "id", "group_size").collect())) == \
        sorted(map(_key, want.collect()))


def test_top1_plans_a_partial_limit(spark):
    plan = top1(skewed(spark), ["k"], asc_last(["v"]))._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 5)), min_size=1, max_size=40))
def test_top1_ignores_input_order(spark, pairs):
    df = spark.createDataFrame(pairs, "k int, v int")
    a = top1(df, ["k"], asc_last(["v"])).collect()
    b = top1(df.orderBy(F.rand(7)).repartition(3), ["k"], asc_last(["v"])).collect()
    assert sorted(a) == sorted(b) == sorted((k, min(v for kk, v in pairs if kk == k))
                                            for k in {k for k, _ in pairs})


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 12)), max_size=50))
def test_components_match_union_find(spark, links):
    nodes = sorted({f"n{i:02d}" for i in range(31)})
    links = [(f"n{a:02d}", f"l{b}") for a, b in links]
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node string"),
                               spark.createDataFrame(links or [("n00", "x")], "node string, link string"))
    want = union_find(nodes, links or [("n00", "x")])
    assert {r.node: r.cluster for r in got.collect()} == want


@pytest.mark.parametrize("broadcast_rows", [0, 100_000])
@pytest.mark.parametrize("how", ["left", "inner"])
def test_skew_join_matches_join(spark, broadcast_rows, how):
    from snapsync.operators.skew import skew_join
    left = skewed(spark).select(F.col("k").alias("lk"), F.col("id").alias("lid"))
    right = spark.createDataFrame([("hot", 1), ("hot", 2), ("k5", 3), (None, 4), ("zz", 5)],
                                  "rk string, rid int")
    got = skew_join(left, right, "lk", "rk", how, max_hot_keys=10, broadcast_rows=broadcast_rows,
                    salts=4, min_hot_rows=2)
    want = left.join(right, left.lk == right.rk, how)
    assert sorted(map(_key, got.collect())) == sorted(map(_key, want.select(*got.columns).collect()))


def test_long_chain_is_one_component(spark):
    edges = spark.range(1, 400).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    found = edge_components(edges).collect()
    assert len(found) == 400 and {r.component for r in found} == {0}
