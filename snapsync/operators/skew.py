"""Skew-safe building blocks for per-key work.

A single key (an institution's document, an empty pseudonym, a repeated record)
may hold a large share of all rows. Plain ``Window.partitionBy(key)`` or a
shuffle join on that key sends the whole group to one task. The helpers here
keep per-key results exact while bounding the work of any one task:

* ``top1`` keeps the first row per key with ``row_number() == 1``; Spark plans
  a partial ``WindowGroupLimit`` before the exchange, so each map task ships
  at most one row per key.
* ``group_counts`` is a hash aggregate with map-side partial counts.
* ``attach_group_stats`` joins per-key statistics back to the rows. Keys that
  hold at least ``1 / max_hot_keys`` of all rows (so at most ``max_hot_keys``
  of them, a proven bound) and at least ``min_hot_rows`` rows are joined
  through a broadcast, map-side; the rest through an ordinary shuffle join.
* ``skew_join`` joins two tables on a key whose hot values are joined
  map-side (size-checked broadcast) or salted over several tasks.
* ``find_hot_keys`` finds the largest groups (a bounded top-k) worth splitting.
* ``rank_in_groups`` gives every row its exact 1-based position in its group.
  Cold groups use a window; hot groups are range-partitioned on
  ``(key, order)`` so that one group spreads over many tasks, ranked locally
  and shifted by the row counts of the earlier slices of the same group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Row, Window
from pyspark.sql import functions as F

# Keys holding at least this share of all rows count as hot (so at most 1000 of them).
MAX_HOT_KEYS = 1000
# A per-key statistics table of at most this many rows is broadcast whole (a few MB).
BROADCAST_ROWS = 100_000
# A key is split only once it holds this many rows; smaller groups fit one task easily.
MIN_HOT_ROWS = 100_000


def top1(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """First row per key (NULL keys equal) under ``order``; other columns kept whole."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")


def group_counts(df: DataFrame, keys: Sequence[str], name: str = "group_size") -> DataFrame:
    """Rows per key, NULL keys equal."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def _hot_threshold(counts: DataFrame, count_col: str, max_hot_keys: int,
                   min_hot_rows: int) -> Column:
    """Row count from which a key is hot, as an in-plan scalar (no driver round trip)."""
    total = counts.agg(F.sum(count_col).alias("t")).scalar()
    return F.greatest(F.lit(max(2, min_hot_rows)), F.ceil(total / F.lit(max_hot_keys)))


def split_hot(counts: DataFrame, keys: Sequence[str], count_col: str,
              max_hot_keys: int = MAX_HOT_KEYS,
              min_hot_rows: int = MIN_HOT_ROWS) -> tuple[DataFrame, DataFrame]:
    """Split per-key counts into (hot, cold); ``hot`` has at most ``max_hot_keys`` rows."""
    thr = _hot_threshold(counts, count_col, max_hot_keys, min_hot_rows)
    return counts.filter(F.col(count_col) >= thr), counts.filter(F.col(count_col) < thr)


def find_hot_keys(df: DataFrame, keys: Sequence[str], max_hot_keys: int = MAX_HOT_KEYS,
                  min_hot_rows: int = MIN_HOT_ROWS) -> DataFrame | None:
    """The up to ``max_hot_keys`` largest groups holding at least ``min_hot_rows`` rows.

    Any key with at least ``min_hot_rows`` rows that holds ``1 / max_hot_keys``
    of all rows is among them, since fewer than ``max_hot_keys`` keys can. Keys are
    counted by a digest first, so only few bytes a key are moved; where no digest is
    hot, no key is. The keys of hot digests are then counted themselves. A top-k keeps
    ``max_hot_keys`` rows per task, so at most that many reach the driver. Returns a small
    DataFrame of keys, or None when there is none. Detection only steers how
    rows are joined or ranked, never which rows come out.
    """
    spark = df.sparkSession
    if df.count() < min_hot_rows:
        return None
    digest = F.xxhash64(*keys)

    def largest(groups: GroupedData, *names: str) -> list[Row]:
        return (groups.agg(F.count(F.lit(1)).alias("__n")).filter(F.col("__n") >= max(2, min_hot_rows))
                .orderBy(F.col("__n").desc()).limit(max_hot_keys).select(*names).collect())

    digests = [r[0] for r in largest(df.groupBy(digest.alias("__digest")), "__digest")]
    rows = largest(df.filter(digest.isin(digests)).groupBy(*keys), *keys) if digests else []
    if not rows:
        return None
    return spark.createDataFrame(rows, df.select(*keys).schema)


def _join_on_keys(rows: DataFrame, stats: DataFrame, keys: Sequence[str], how: str,
                  broadcast: bool) -> DataFrame:
    """Join ``rows`` to per-key ``stats`` with NULL keys equal, keeping the rows' key columns."""
    ren = stats.select(*[F.col(k).alias(f"__k_{k}") for k in keys],
                       *[c for c in stats.columns if c not in keys])
    if broadcast:
        ren = F.broadcast(ren)
    cond = None
    for k in keys:
        c = rows[k].eqNullSafe(ren[f"__k_{k}"])
        cond = c if cond is None else cond & c
    out = rows.join(ren, cond, how)
    if how in ("left_anti", "left_semi"):
        return out
    return out.drop(*[f"__k_{k}" for k in keys])


def attach_group_stats(rows: DataFrame, stats: DataFrame, keys: Sequence[str],
                       count_col: str = "group_size",
                       max_hot_keys: int = MAX_HOT_KEYS,
                       broadcast_rows: int = BROADCAST_ROWS,
                       min_hot_rows: int = MIN_HOT_ROWS) -> DataFrame:
    """Inner-join per-key ``stats`` (one row per key, with ``count_col``) to ``rows``.

    ``stats`` are about the keys of ``rows`` (or fewer), so few rows have few
    stats, which are broadcast at once. Otherwise the stats are computed once and
    checkpointed (one row per key). When they have at most ``broadcast_rows`` rows (counted on the checkpoint), they are
    broadcast whole and joined map-side. Otherwise hot keys go through a
    broadcast of at most ``max_hot_keys`` stats rows, so their rows never
    gather in one task, and cold keys use a shuffle join.
    """
    if rows.count() <= broadcast_rows:
        return _join_on_keys(rows, stats, keys, "inner", broadcast=True)
    stats = stats.checkpoint(eager=True)
    if stats.count() <= broadcast_rows:
        return _join_on_keys(rows, stats, keys, "inner", broadcast=True)
    hot, cold = split_hot(stats, keys, count_col, max_hot_keys, min_hot_rows)
    hot_rows = _join_on_keys(rows, hot, keys, "inner", broadcast=True)
    cold_in = _join_on_keys(rows, hot.select(*keys), keys, "left_anti", broadcast=True)
    cold_rows = _join_on_keys(cold_in, cold, keys, "inner", broadcast=False)
    return hot_rows.unionByName(cold_rows)


def rank_in_groups(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                   rank_col: str = "row_rank", partitions: int | None = None,
                   max_hot_keys: int = MAX_HOT_KEYS,
                   min_hot_rows: int = MIN_HOT_ROWS) -> DataFrame:
    """Exact ``row_number()`` within each key (NULL keys equal) under ``order``.

    Identical rows take consecutive ranks. Hot groups are range-partitioned on
    the key and the order, ranked per slice, and shifted by the sizes of the
    preceding slices of the group (a table of at most ``max_hot_keys`` times
    ``partitions`` rows). The slice assignment is checkpointed to the session's
    checkpoint directory so that a retried task sees the same slices.
    """
    spark = df.sparkSession
    hot_keys = find_hot_keys(df, keys, max_hot_keys, min_hot_rows)
    w = Window.partitionBy(*keys).orderBy(*order)
    if hot_keys is None:
        return df.withColumn(rank_col, F.row_number().over(w).cast("int"))
    cold = _join_on_keys(df, hot_keys, keys, "left_anti", broadcast=True)
    cold_ranked = cold.withColumn(rank_col, F.row_number().over(w))

    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    hot_rows = _join_on_keys(df, hot_keys, keys, "left_semi", broadcast=True)
    sort_keys = [F.col(k).asc_nulls_last() for k in keys] + list(order)
    sliced = (hot_rows.repartitionByRange(n, *sort_keys)
              .withColumn("__slice", F.spark_partition_id())
              .checkpoint(eager=True))
    local = sliced.withColumn(
        "__local", F.row_number().over(Window.partitionBy("__slice", *keys).orderBy(*order)))
    sizes = sliced.groupBy("__slice", *keys).agg(F.count(F.lit(1)).alias("__cnt"))
    before = Window.partitionBy(*keys).orderBy("__slice").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("__off", F.coalesce(F.sum("__cnt").over(before), F.lit(0))) \
        .drop("__cnt")
    hot_ranked = _join_on_keys(local, offsets, ["__slice", *keys], "inner", broadcast=True) \
        .withColumn(rank_col, (F.col("__local") + F.col("__off")).cast("int")) \
        .drop("__slice", "__local", "__off")
    return cold_ranked.withColumn(rank_col, F.col(rank_col).cast("int")) \
        .unionByName(hot_ranked)


__all__ = ["top1", "group_counts", "split_hot", "find_hot_keys", "attach_group_stats",
           "rank_in_groups", "skew_join", "MAX_HOT_KEYS", "BROADCAST_ROWS", "MIN_HOT_ROWS"]


def skew_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
              how: str = "left", max_hot_keys: int = MAX_HOT_KEYS,
              broadcast_rows: int = BROADCAST_ROWS, salts: int | None = None,
              min_hot_rows: int = MIN_HOT_ROWS) -> DataFrame:
    """Equi-join ``left`` to ``right`` (``inner`` or ``left``) with hot left keys split.

    Left keys holding at least ``1 / max_hot_keys`` of the left rows (and at
    least ``min_hot_rows``) are hot.
    Their right rows are counted: up to ``broadcast_rows`` they are broadcast
    and joined map-side; beyond that, hot left rows are spread over ``salts``
    sub-keys and the hot right rows are copied once per sub-key, so each hot
    key's work splits over ``salts`` tasks. Cold keys use an ordinary join.
    Column names of the two sides must be distinct. A NULL key never matches.
    """
    spark = left.sparkSession
    hot_keys = find_hot_keys(left.filter(F.col(left_key).isNotNull()), [left_key],
                             max_hot_keys, min_hot_rows)
    if hot_keys is None:
        return left.join(right, left[left_key] == right[right_key], how)
    hot_keys = hot_keys.withColumnRenamed(left_key, "__hk")
    is_hot_left = left[left_key] == F.col("__hk")
    left_hot = left.join(F.broadcast(hot_keys), is_hot_left, "left_semi")
    left_cold = left.join(F.broadcast(hot_keys), is_hot_left, "left_anti")
    right_hot = right.join(F.broadcast(hot_keys), right[right_key] == F.col("__hk"), "left_semi")
    cold = left_cold.join(right, left_cold[left_key] == right[right_key], how)
    if right_hot.count() <= broadcast_rows:
        hot_part = left_hot.join(F.broadcast(right_hot),
                                 left_hot[left_key] == right_hot[right_key], how)
    else:
        n = salts or int(spark.conf.get("spark.sql.shuffle.partitions"))
        salted_left = left_hot.withColumn("__salt", F.pmod(F.xxhash64(*left_hot.columns), F.lit(n)))
        salted_right = right_hot.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
        hot_part = salted_left.join(
            salted_right.withColumnRenamed("__salt", "__rsalt"),
            (salted_left[left_key] == salted_right[right_key])
            & (F.col("__salt") == F.col("__rsalt")), how).drop("__salt", "__rsalt")
    return hot_part.unionByName(cold)
