"""Reports over the stored payment state and change log.

All are aggregations or per-key orderings. Aggregations use map-side partial
aggregation, so a hot document is pre-reduced before any shuffle. Histories are
ordered per payment key, which has at most one row per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapsync.functions.checks import exact_sum
from snapsync.functions.ordering import asc_last, differs
from snapsync.operators.changes import REGISTRY_KEYS, REGISTRY_MIRROR_COLS, REGISTRY_TRACKED
from snapsync.operators.skew import top1
from snapsync.sources.tables import read_table


def _live_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "registry_mirror").filter(F.col("deleted_flag") == "N")


def live_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current live payments: stored state without tombstones."""
    return _live_payments(spark, tables_dir).drop("deleted_flag")


def payment_totals_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (period, kind): live payments, distinct documents, total and mean amount."""
    return (_live_payments(spark, tables_dir).groupBy("d", "vd")
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.count_distinct("hash_dc").alias("recipients"),
                 exact_sum("sm").alias("total_sm"))
            .withColumn("avg_sm", F.col("total_sm") / F.col("payments")))


def payment_period_changes(spark: SparkSession, tables_dir: str, earlier: str = "2024-01",
                           later: str = "2024-02") -> DataFrame:
    """Per document and payment kind: how live payments changed from one period to another.

    One aggregation sums both periods side by side, so nothing is joined and a
    document's many payments are added up before the shuffle.
    """
    rows = _live_payments(spark, tables_dir).filter(F.col("d").isin(earlier, later))
    sums = rows.groupBy("hash_dc", "vd").agg(
        exact_sum(F.when(F.col("d") == earlier, F.col("sm"))).alias("before_sm"),
        exact_sum(F.when(F.col("d") == later, F.col("sm"))).alias("after_sm"))
    change = (F.when(F.col("before_sm").isNull(), "started").when(F.col("after_sm").isNull(), "stopped")
              .when(F.abs(F.col("after_sm") - F.col("before_sm")) < 0.005, "same")
              .when(F.col("after_sm") > F.col("before_sm"), "raised").otherwise("lowered"))
    return sums.withColumn("change", change)


def recipient_payment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: live payments, periods, kinds, total amount, last time seen."""
    return (_live_payments(spark, tables_dir).groupBy("hash_dc")
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.count_distinct("d").alias("periods"),
                 F.count_distinct("vd").alias("kinds"),
                 exact_sum("sm").alias("total_sm"),
                 F.max("insert_date").alias("last_seen")))


def amount_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live (document, period, kind) stored under several amounts, with the latest one."""
    live = _live_payments(spark, tables_dir).filter(F.col("d").isNotNull() & F.col("vd").isNotNull())
    latest = F.max(F.struct("insert_date", "sm"))["sm"]
    return (live.groupBy("hash_dc", "d", "vd")
            .agg(F.count_distinct("sm").alias("amounts"), F.min("sm").alias("min_sm"),
                 F.max("sm").alias("max_sm"), latest.alias("latest_sm"))
            .filter(F.col("amounts") > 1))


def hot_documents_topk(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` documents with the most staged payment rows and their share of all rows.

    A top-k report: counts are a partial aggregation, the ranking a
    ``TakeOrderedAndProject`` that keeps ``k`` rows per task.
    """
    staged = read_table(spark, tables_dir, "registry_staging")
    counts = staged.groupBy("hash_dc").agg(F.count(F.lit(1)).alias("rows"))
    total = staged.agg(F.count(F.lit(1))).scalar()
    top = counts.orderBy(F.col("rows").desc(), F.col("hash_dc").asc_nulls_first()).limit(k)
    w = Window.orderBy(F.col("rows").desc(), F.col("hash_dc").asc_nulls_first())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "hash_dc", "rows",
                      (F.col("rows") / total).cast("double").alias("share"))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str,
                            accuracy: int = 10000) -> DataFrame:
    """Per payment kind: exact row count and approximate 50/90/99th amount percentiles.

    ``percentile_approx`` keeps a mergeable summary per task; with ``accuracy``
    10000 the rank error is at most n/10000.
    """
    q = F.percentile_approx("sm", [0.5, 0.9, 0.99], accuracy)
    return (_live_payments(spark, tables_dir).groupBy("vd")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("vd", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def payment_audit_sample(spark: SparkSession, tables_dir: str, seed: int = 1,
                         per_stratum: int = 50) -> DataFrame:
    """A reproducible sample of up to ``per_stratum`` live payments per kind.

    Each row gets a pseudo-random rank from a 64-bit hash of the seed and its
    key, so the draw is uniform without replacement, identical for the same seed
    and independent of partitioning. Keeping the first rows per stratum is a
    window limit that Spark applies partially before the shuffle.
    """
    live = _live_payments(spark, tables_dir)
    u = F.xxhash64(F.lit(seed), *[F.col(c) for c in REGISTRY_MIRROR_COLS])
    w = Window.partitionBy("vd").orderBy(u, *asc_last(REGISTRY_MIRROR_COLS))
    return live.withColumn("__r", F.row_number().over(w)) \
        .filter(F.col("__r") <= per_stratum).select(*REGISTRY_MIRROR_COLS)


def stale_mirror_rows(spark: SparkSession, tables_dir: str, cutoff: str = "2024-02-01") -> DataFrame:
    """Live payments whose last load is before ``cutoff``, with the days since then."""
    seen = F.to_date(F.substring("insert_date", 1, 10))
    x = F.to_date(F.lit(cutoff))
    return (_live_payments(spark, tables_dir).filter(F.col("insert_date") < cutoff)
            .select("hash_dc", "d", "vd", "sm", "dws_job", "insert_date",
                    F.datediff(x, seen).cast("int").alias("days_unseen")))


def registry_revivals(spark: SparkSession, tables_dir: str, load_date: str = "2024-03-01") -> DataFrame:
    """Tombstoned payments that the day's staging brings back, with matching row counts."""
    run_ts = f"{load_date} 06:00:00"
    staged = read_table(spark, tables_dir, "registry_staging").filter(F.col("date") == load_date)
    counts = staged.groupBy(*REGISTRY_KEYS).agg(F.count(F.lit(1)).alias("staged_rows"))
    dead = read_table(spark, tables_dir, "registry_mirror") \
        .filter((F.col("deleted_flag") == "Y") & (F.col("insert_date") < F.lit(run_ts)))
    return dead.join(counts, REGISTRY_KEYS, "inner") \
        .select(*REGISTRY_KEYS, F.col("insert_date").alias("deleted_since"), "staged_rows")


# ---------------------------------------------------------------- change log


def registry_actions_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load date of the change log: rows per action, all rows and distinct keys."""
    delta = read_table(spark, tables_dir, "registry_delta")
    act = F.col("dws_act")

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return delta.groupBy("date").agg(
        n(act == "I").alias("inserted"), n(act == "U").alias("updated"),
        n(act == "D").alias("deleted"), n(act.isNull()).alias("unchanged"),
        F.count(F.lit(1)).alias("total"),
        F.count_distinct(F.struct(*REGISTRY_KEYS)).alias("keys"))


HISTORY_ORDER = ["insert_date", "date", "dws_job"]


def _history(delta: DataFrame) -> DataFrame:
    """Change-log rows with their version number and previous tracked values, in one window.

    A key has at most one row per run, so its history is as short as the run log
    and fits one task, however many payments a document has.
    """
    w = Window.partitionBy(*REGISTRY_KEYS).orderBy(*asc_last(HISTORY_ORDER))
    numbered = delta.withColumns({"version": F.row_number().over(w)} | {
        f"prev_{c}": F.lag(c).over(w) for c in REGISTRY_TRACKED})
    changed = F.col("version") == 1
    for c in REGISTRY_TRACKED:
        changed = changed | differs(F.col(c), F.col(f"prev_{c}"))
    return numbered.withColumn("changed", changed)


def registry_key_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change-log row with its version number and the previous tracked values."""
    return _history(read_table(spark, tables_dir, "registry_delta")).select(
        "hash_dc", "d", "vd", "sm", "dws_job", "date", "insert_date", "dws_act", "po", "pm", "hash",
        "version", "prev_po", "prev_pm", "prev_hash", "changed")


def registry_validity_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct run of tracked values of each key, with its validity range."""
    key = Window.partitionBy(*REGISTRY_KEYS)
    rows = _history(read_table(spark, tables_dir, "registry_delta")).withColumn(
        "last_version", F.max("version").over(key))
    later = key.orderBy("version")
    return rows.filter("changed").select(
        *REGISTRY_KEYS, "po", "pm", "hash", F.col("insert_date").alias("valid_from"),
        F.lead("insert_date").over(later).alias("valid_to"),
        F.lead("version").over(later).isNull().alias("is_current"),
        (F.coalesce(F.lead("version").over(later), F.col("last_version") + 1) - F.col("version"))
        .cast("bigint").alias("rows"))


def registry_state_as_of(spark: SparkSession, tables_dir: str, as_of: str = "2024-02-15") -> DataFrame:
    """Payment state as of a past load date, rebuilt from the change log."""
    delta = read_table(spark, tables_dir, "registry_delta").filter(F.col("date") <= as_of)
    order = [F.col(c).desc_nulls_last() for c in HISTORY_ORDER]
    last = top1(delta, REGISTRY_KEYS, order)
    return last.select("dws_job",
                       F.when(F.col("dws_act") == "D", "Y").otherwise("N").alias("deleted_flag"),
                       *[c for c in REGISTRY_MIRROR_COLS if c not in ("dws_job", "deleted_flag")])
