"""Reports over recipients: identity conflicts, pseudonym checks, timelines, clusters.

Identities here are pseudonyms: ``hash`` (personal number) and ``hash_dc``
(document). Missing personal numbers appear as NULL or, from the older loader,
as ''; reports that count people ignore both.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapsync.functions.checks import exact_sum
from snapsync.functions.hashing import pseudonym
from snapsync.functions.ordering import asc_last
from snapsync.model import RECEIVER_STAGING, RECEIVER_WIDTHS, SAMPLE_SALT
from snapsync.operators.graph import connected_components
from snapsync.operators.skew import attach_group_stats, group_counts, rank_in_groups
from snapsync.sources.tables import read_table


def _both(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "receiver_staging"), \
        read_table(spark, tables_dir, "receiver_mirror")


def _person(c: str = "hash"):
    return F.col(c).isNotNull() & (F.col(c) != "")


def verify_pseudonyms(spark: SparkSession, tables_dir: str, salt: str = SAMPLE_SALT,
                      bits: int = 512) -> DataFrame:
    """Staged recipients whose stored pseudonyms differ from the salted hashes of their ids."""
    rec = read_table(spark, tables_dir, "receiver_staging")
    exp = F.when(_person("gn"), pseudonym("gn", salt, bits))
    exp_dc = pseudonym("dc", salt, bits)
    bad = ~F.col("hash").eqNullSafe(exp) | ~F.col("hash_dc").eqNullSafe(exp_dc)
    return rec.filter(bad).select("date", "table_name", "gn", "dc", "hash", "hash_dc",
                                  exp.alias("expected_hash"), exp_dc.alias("expected_hash_dc"))


def overlong_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of recipient staging holding values longer than the downstream widths.

    One aggregation pass computes, per column, the overlong row count and the
    maximum length; the result is then unpivoted to one row per column.
    """
    rec = read_table(spark, tables_dir, "receiver_staging")
    widths = {**{c: w for c, w in RECEIVER_WIDTHS["double"].items()
                 if c in RECEIVER_STAGING.fieldNames()},
              "creation_date": 20, "date": 20, "system_id": 20}
    aggs = []
    for c, w in widths.items():
        n = F.char_length(F.col(c))
        aggs += [F.sum(F.when(n > w, 1).otherwise(0)).cast("bigint").alias(f"{c}__over"),
                 F.max(n).cast("int").alias(f"{c}__max")]
    wide = rec.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(w).alias("width"),
                              F.col(f"{c}__over").alias("overlong_rows"),
                              F.col(f"{c}__max").alias("max_length"))
                     for c, w in widths.items()])
    return wide.select(F.inline(rows)).filter(F.col("overlong_rows") > 0)


def recipient_address_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per change of staged address of a person, with old and new address.

    Rows with a NULL address are skipped (a missing address never clears one).
    Identical (person, date, file, address) rows cannot change anything, so
    they are collapsed first; then each row is paired with its predecessor by
    rank within the person instead of an ordered window over the whole person.
    """
    rec = read_table(spark, tables_dir, "receiver_staging")
    rows = rec.filter(_person() & F.col("ad").isNotNull()) \
        .select("hash", "date", "table_name", "ad").distinct()
    ranked = rank_in_groups(rows, ["hash"], asc_last(["date", "table_name", "ad"]), "__r")
    prev = ranked.select("hash", (F.col("__r") + 1).alias("__r"), F.col("ad").alias("old_ad"))
    j = ranked.join(prev, ["hash", "__r"], "inner")
    return j.filter(F.col("ad") != F.col("old_ad")).select(
        "hash", "date", "table_name", "old_ad", F.col("ad").alias("new_ad"))


def recipient_number_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents seen with more than one personal-number pseudonym across state and staging."""
    rec, mir = _both(spark, tables_dir)
    pairs = rec.filter(_person()).select("hash_dc", "hash", F.lit(1).alias("src")) \
        .unionByName(mir.filter(_person()).select("hash_dc", "hash", F.lit(2).alias("src"))) \
        .distinct()
    per_doc = pairs.groupBy("hash_dc").agg(
        F.count_distinct("hash").alias("numbers"),
        F.count(F.when(F.col("src") == 1, 1)).alias("staged_numbers"),
        F.count(F.when(F.col("src") == 2, 1)).alias("mirror_numbers")
    ).filter(F.col("numbers") > 1)
    keys = mir.groupBy("hash_dc").agg(F.count_distinct("nk").alias("keys"))
    return per_doc.join(keys, "hash_dc", "left").select(
        "hash_dc", "numbers", "staged_numbers", "mirror_numbers",
        F.coalesce("keys", F.lit(0).cast("bigint")).alias("keys"))


def recipient_document_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People seen with more than one document across state and staging."""
    rec, mir = _both(spark, tables_dir)
    staged = rec.filter(_person()).groupBy("hash", "hash_dc").agg(F.min("date").alias("first"))
    stored = mir.filter(_person()).select("hash", "hash_dc").distinct() \
        .withColumn("in_mirror", F.lit(True))
    j = staged.join(stored, ["hash", "hash_dc"], "full")
    return (j.groupBy("hash").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count(F.col("first")).alias("staged_documents"),
        F.count(F.col("in_mirror")).alias("mirror_documents"),
        F.min(F.when(F.col("in_mirror").isNull(), F.col("first"))).alias("first_new_date"))
        .filter(F.col("documents") > 1))


def receiver_nk_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surrogate keys held by more than one stored recipient row."""
    mir = read_table(spark, tables_dir, "receiver_mirror")
    return (mir.groupBy("nk").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("hash").alias("hashes"),
        F.count_distinct("hash_dc").alias("documents"),
        F.count(F.when(F.col("deleted_flag") == "N", 1)).alias("live"))
        .filter(F.col("rows") > 1))


def receiver_document_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored documents shared by recipients with different personal-number pseudonyms."""
    mir = read_table(spark, tables_dir, "receiver_mirror")
    return (mir.groupBy("hash_dc").agg(
        F.count_distinct("hash").alias("hashes"), F.count_distinct("nk").alias("keys"),
        F.count(F.lit(1)).alias("rows"))
        .filter(F.col("hashes") > 1))


def new_recipients_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per staged load date: documents staged for the first time and not in the state."""
    rec, mir = _both(spark, tables_dir)
    first = rec.groupBy("hash_dc").agg(F.min("date").alias("date"))
    new = first.join(mir.select("hash_dc").distinct(), "hash_dc", "left_anti") \
        .groupBy("date").agg(F.count(F.lit(1)).alias("new_documents"))
    staged = rec.groupBy("date").agg(F.count_distinct("hash_dc").alias("staged_documents"))
    return staged.join(new, "date", "left").select(
        "date", F.coalesce("new_documents", F.lit(0).cast("bigint")).alias("new_documents"),
        "staged_documents")


def orphan_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents of live payments that no stored recipient row holds.

    Payments are aggregated per document first (map-side partial sums), so a
    document with many payments reaches the anti-join as one row.
    """
    reg = read_table(spark, tables_dir, "registry_mirror").filter(F.col("deleted_flag") == "N")
    per_doc = reg.groupBy("hash_dc").agg(
        F.count(F.lit(1)).alias("payments"), exact_sum("sm").alias("total_sm"),
        F.max("insert_date").alias("last_seen"))
    mir = read_table(spark, tables_dir, "receiver_mirror").select("hash_dc").distinct()
    return per_doc.join(mir, "hash_dc", "left_anti")


def idle_recipients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live stored recipients without any live stored payment."""
    reg = read_table(spark, tables_dir, "registry_mirror").filter(F.col("deleted_flag") == "N") \
        .select("hash_dc").distinct()
    mir = read_table(spark, tables_dir, "receiver_mirror").filter(F.col("deleted_flag") == "N")
    return mir.join(reg, "hash_dc", "left_anti").select("nk", "hash", "hash_dc", "insert_date")


@F.pandas_udf(T.StringType())
def nfc_words_lower(s: pd.Series) -> pd.Series:
    """NFC form, white-space runs collapsed to one space, trimmed, lower-cased."""
    return s.map(lambda v: None if v is None else
                 " ".join(unicodedata.normalize("NFC", v).split()).lower())


def name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Family names of one person that differ only by case, white space or Unicode form.

    Rows are counted per (person, raw name) first, so a name repeated on many
    rows is normalised once.
    """
    rec = read_table(spark, tables_dir, "receiver_staging") \
        .filter(_person() & F.col("nm_f").isNotNull())
    per_name = rec.groupBy("hash", "nm_f").agg(F.count(F.lit(1)).alias("__rows"))
    return (per_name.withColumn("name_norm", nfc_words_lower("nm_f")).groupBy("hash", "name_norm")
            .agg(F.count(F.lit(1)).alias("variants"), F.sum("__rows").alias("rows"))
            .filter(F.col("variants") > 1))


def document_clusters(rows: DataFrame) -> DataFrame:
    """``hash_dc``, ``cluster`` and ``cluster_size``: documents linked by shared numbers (``hash``) or keys (``nk``)."""
    rows = rows.filter(F.col("hash_dc").isNotNull())
    by_person = rows.filter(_person()).select("hash_dc", F.concat(F.lit("h:"), "hash").alias("link"))
    by_key = rows.filter(F.col("nk").isNotNull()).select("hash_dc", F.concat(F.lit("k:"), "nk").alias("link"))
    labels = connected_components(rows.select(F.col("hash_dc").alias("node")).distinct(),
                                  by_person.unionByName(by_key).distinct().withColumnRenamed("hash_dc", "node"))
    sizes = labels.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "cluster").select(F.col("node").alias("hash_dc"), "cluster", "cluster_size")


def identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents grouped into clusters linked by shared personal numbers or surrogate keys."""
    rec, mir = _both(spark, tables_dir)
    seen = rec.select("hash_dc", "hash", F.lit(None).cast("string").alias("nk"))
    return document_clusters(seen.unionByName(mir.select("hash_dc", "hash", "nk")))


def receiver_identity_ranks(spark: SparkSession, tables_dir: str,
                            load_date: str = "2024-03-11") -> DataFrame:
    """Rank one day's staged recipients within their identity, with group sizes.

    A row with ``hash`` ranks among the rows of that ``hash``; a row without one
    ranks among all rows of its ``hash_dc``, whatever their ``hash``.
    """
    cols = RECEIVER_STAGING.fieldNames()
    first = ["gn", "nm_f", "nm_i", "nm_o", "dc", "ad", "hash", "table_name", "hash_table",
             "hash_dc"]
    order = asc_last(first + [c for c in cols if c not in first])
    day = read_table(spark, tables_dir, "receiver_staging").filter(F.col("date") == load_date)
    by_hash = rank_in_groups(day.filter(F.col("hash").isNotNull()), ["hash"], order)
    a = attach_group_stats(by_hash, group_counts(day.filter(F.col("hash").isNotNull()), ["hash"]), ["hash"]) \
        .withColumn("identity_key", F.lit("hash"))
    by_doc = rank_in_groups(day, ["hash_dc"], order).filter(F.col("hash").isNull())
    b = attach_group_stats(by_doc, group_counts(day, ["hash_dc"]), ["hash_dc"]) \
        .withColumn("identity_key", F.lit("hash_dc"))
    return a.unionByName(b).select(*cols, "identity_key", "row_rank", "group_size")


def probable_same_person(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People known under different identifiers whose names and address normalise alike.

    Documents that share a personal number or a surrogate key are one person
    already (see ``identity_clusters``). Where several such people have the same
    normalised family, given and patronymic names and address, each is reported
    with the group's size; no pairs are enumerated. A missing name equals only
    another missing name.
    """
    cols = ["hash_dc", "nm_f", "nm_i", "nm_o", "ad"]
    known = F.col("nm_f").isNotNull() & F.col("ad").isNotNull() & F.col("hash_dc").isNotNull()
    rec, mir = _both(spark, tables_dir)
    people = rec.select(*cols).unionByName(mir.select(*cols)).filter(known).distinct()
    key = F.to_json(F.array(*map(nfc_words_lower, cols[1:])))
    keyed = people.select("hash_dc", key.alias("match_key")).distinct()
    clusters = identity_clusters(spark, tables_dir).select("hash_dc", F.col("cluster").alias("identifier"),
                                                           F.col("cluster_size").alias("documents"))
    persons = keyed.join(clusters, "hash_dc").select("match_key", "identifier", "documents").distinct()
    sizes = group_counts(persons, ["match_key"], "identifiers").filter(F.col("identifiers") > 1)
    return attach_group_stats(persons, sizes, ["match_key"], count_col="identifiers").select(
        "match_key", "identifier", "identifiers", "documents")
