"""Lineage and data-quality reports over the two staging tables.

Staged payments and staged recipients come from the same records, so their
per-day and per-file counts must agree; these reports show where they do not
(repeated appends, partial loads, re-sent files, late files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapsync.functions.files import name_token, token_count, yymmdd_to_iso
from snapsync.functions.ordering import asc_last, null_safe_on
from snapsync.model import RECEIVER_STAGING, REGISTRY_STAGING
from snapsync.operators.changes import REGISTRY_KEYS
from snapsync.operators.skew import group_counts, top1
from snapsync.sources.tables import read_table

FILE_KEYS = ["date", "table_name", "hash_table"]


def _staging(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "registry_staging"), \
        read_table(spark, tables_dir, "receiver_staging")


def late_file_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged files loaded more than one day after their file date, with row counts."""
    reg = read_table(spark, tables_dir, "registry_staging")
    lag = F.datediff(F.to_date("date"), F.to_date("creation_date"))
    return (reg.withColumn("lag_days", lag.cast("int")).filter(F.col("lag_days") > 1)
            .groupBy(*FILE_KEYS)
            .agg(F.min("creation_date").alias("creation_date"),
                 F.count(F.lit(1)).alias("rows"), F.max("lag_days").alias("lag_days")))


def load_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load date: rows and files in each staging table and whether rows balance."""
    reg, rec = _staging(spark, tables_dir)
    a = reg.groupBy("date").agg(F.count(F.lit(1)).alias("registry_rows"),
                                F.count_distinct(F.struct("table_name", "hash_table"))
                                .alias("registry_files"),
                                F.count_distinct("hash_dc").alias("documents"))
    b = rec.groupBy("date").agg(F.count(F.lit(1)).alias("receiver_rows"),
                                F.count_distinct(F.struct("table_name", "hash_table"))
                                .alias("receiver_files"))
    j = a.join(b, "date", "full")
    z = F.lit(0).cast("bigint")
    return j.select("date", F.coalesce("registry_rows", z).alias("registry_rows"),
                    F.coalesce("receiver_rows", z).alias("receiver_rows"),
                    F.coalesce("registry_files", z).alias("registry_files"),
                    F.coalesce("receiver_files", z).alias("receiver_files"),
                    F.coalesce("documents", z).alias("documents")) \
        .withColumn("balanced", F.col("registry_rows") == F.col("receiver_rows"))


def file_load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (load date, file): rows in payment staging and in recipient staging."""
    reg, rec = _staging(spark, tables_dir)
    a = reg.groupBy(*FILE_KEYS).agg(F.min("creation_date").alias("c1"),
                                    F.count(F.lit(1)).alias("registry_rows"))
    b = rec.groupBy(*FILE_KEYS).agg(F.min("creation_date").alias("c2"),
                                    F.count(F.lit(1)).alias("receiver_rows"))
    z = F.lit(0).cast("bigint")
    return a.join(b, FILE_KEYS, "full").select(
        *FILE_KEYS, F.coalesce("c1", "c2").alias("creation_date"),
        F.coalesce("registry_rows", z).alias("registry_rows"),
        F.coalesce("receiver_rows", z).alias("receiver_rows"))


def file_checksum_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw-table names staged with more than one file checksum (a re-sent, changed file)."""
    reg, rec = _staging(spark, tables_dir)
    both = reg.select("table_name", "hash_table", "date") \
        .unionByName(rec.select("table_name", "hash_table", "date"))
    return (both.groupBy("table_name")
            .agg(F.count_distinct("hash_table").alias("checksums"),
                 F.count_distinct("date").alias("dates"), F.count(F.lit(1)).alias("rows"))
            .filter(F.col("checksums") > 1))


def registry_staging_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment staging rows repeated exactly, with their number of copies."""
    reg = read_table(spark, tables_dir, "registry_staging")
    cols = REGISTRY_STAGING.fieldNames()
    return reg.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).filter("copies > 1")


def receiver_staging_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recipient staging rows repeated exactly, with their number of copies."""
    rec = read_table(spark, tables_dir, "receiver_staging")
    cols = RECEIVER_STAGING.fieldNames()
    return rec.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).filter("copies > 1")


def registry_staging_survivors(spark: SparkSession, tables_dir: str,
                               load_date: str = "2024-03-11") -> DataFrame:
    """One row per payment key of a load date (its first row), with the key's group size."""
    day = read_table(spark, tables_dir, "registry_staging").filter(F.col("date") == load_date)
    cols = REGISTRY_STAGING.fieldNames()
    first = top1(day, REGISTRY_KEYS, asc_last([c for c in cols if c != "date"]))
    sizes = group_counts(day, REGISTRY_KEYS)
    a, b = first.alias("a"), sizes.alias("b")
    out = a.join(b, null_safe_on(a, b, REGISTRY_KEYS), "inner").select("a.*", "b.group_size")
    return out.select("vd", "po", "sm", "pm", "d", "hash", "hash_dc", "table_name", "hash_table",
                      "snapshot", "creation_date", "deleted_flag", "system_id", "date",
                      "group_size")


def approx_distinct_recipients_per_day(spark: SparkSession, tables_dir: str,
                                       rsd: float = 0.004) -> DataFrame:
    """Per load date: estimated distinct documents (HyperLogLog++) and exact rows.

    ``rsd`` 0.004 puts the 2% error bound at five standard errors.
    """
    reg = read_table(spark, tables_dir, "registry_staging")
    return reg.groupBy("date").agg(
        F.approx_count_distinct("hash_dc", rsd).cast("double").alias("recipients_est"),
        F.count(F.lit(1)).alias("rows"))


def approx_heavy_documents_per_day(spark: SparkSession, tables_dir: str,
                                   share: float = 0.01) -> DataFrame:
    """Per load date, documents holding at least ``share`` of the day's staged rows.

    Counts per (day, document) come from a partially aggregated group-by, which
    is exact, so every reported estimate has zero error and nothing below the
    threshold is reported.
    """
    reg = read_table(spark, tables_dir, "registry_staging")
    per_doc = reg.groupBy("date", "hash_dc").agg(F.count(F.lit(1)).alias("c"))
    per_day = reg.groupBy("date").agg(F.count(F.lit(1)).alias("n"))
    return (per_doc.join(F.broadcast(per_day), "date")
            .filter(F.col("c") >= F.col("n") * share)
            .select("date", "hash_dc", F.col("c").cast("double").alias("rows_est"),
                    (F.col("c") / F.col("n")).alias("share_est")))


def missing_deliveries(spark: SparkSession, tables_dir: str, run_date: str = "2024-03-29") -> DataFrame:
    """Runs of dates before ``run_date`` for which a region delivered no payment file, since its first one.

    Each file date is compared with the region's next one, so only distinct dates are
    ordered. Late files count for their own date and close its gap.
    """
    name = F.col("file_name")
    dated = read_table(spark, tables_dir, "landing_log").filter(
        name.endswith(".xml") & (token_count(name) >= 4) & (name_token(name, 0) == "SZN"))
    dates = dated.select(name_token(name, 1).alias("region"), F.to_date(yymmdd_to_iso(name_token(name, 2))).alias("day"))
    dates = dates.filter(F.col("day") < F.to_date(F.lit(run_date))).distinct()
    following = F.coalesce(F.lead("day").over(Window.partitionBy("region").orderBy("day")), F.to_date(F.lit(run_date)))
    gaps = dates.withColumn("missing", F.datediff(following, "day") - 1).filter("missing > 0")
    return gaps.select("region", F.date_format(F.date_add("day", 1), "yyyy-MM-dd").alias("first_missing"),
                       F.date_format(F.date_add("day", F.col("missing")), "yyyy-MM-dd").alias("last_missing"),
                       F.col("missing").alias("days"))
