"""People across the recipient tables: what is stored about them, who they are, and where one counts as several."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapsync.functions.hashing import pseudonym
from snapsync.model import SAMPLE_SALT
from snapsync.operators.skew import skew_join, top1
from snapsync.plans import registry
from snapsync.plans.recipient_reports import document_clusters, identity_clusters, nfc_words_lower
from snapsync.sources.tables import checkpoint_base, read_table

#: Tables that hold rows about people.
PERSON_TABLES = ["registry_staging", "registry_delta", "registry_mirror", "receiver_staging", "receiver_delta", "receiver_mirror"]
#: Requested documents and numbers up to this many are looked up by their values, which files can skip by; more are joined.
MOST_LOOKED_UP = 1000
PROOF = ["source", "hash_dc", "hash", "nk", "table_name"]


def _person(c: str = "hash") -> Column:
    return F.col(c).isNotNull() & (F.col(c) != "")


# ---------------------------------------------------------------- everything about a person


def identifiers(documents: list[str], recipients: DataFrame, salt: str) -> tuple[DataFrame, DataFrame]:
    """The pseudonyms of requested documents, and the numbers that recipient rows hold under them."""
    spark = recipients.sparkSession
    checkpoint_base(spark)
    asked = spark.createDataFrame([(d,) for d in sorted(set(documents))], "document string").select(
        "document", pseudonym("document", salt).alias("document_dc"))
    numbers = recipients.filter(_person()).select("hash", "hash_dc").join(
        F.broadcast(asked), F.col("hash_dc") == F.col("document_dc")).select(
        "document", "document_dc", F.col("hash").alias("number")).distinct().checkpoint()
    return asked, numbers


def _look_up(rows: DataFrame, column: str, values: DataFrame, key: str) -> DataFrame:
    """Join rows to values of a column; few values also become a filter that reaches the files."""
    some = [r[0] for r in values.select(key).distinct().limit(MOST_LOOKED_UP + 1).collect()]
    if len(some) > MOST_LOOKED_UP:
        return skew_join(rows, values, column, key, "inner")
    return rows.filter(F.col(column).isin(some)).join(F.broadcast(values), F.col(column) == F.col(key))


def records_of(tables: dict[str, DataFrame], documents: list[str], salt: str) -> DataFrame:
    """Every stored row about the people who hold ``documents``, as one row for each document that it matches.

    A row matches by its document, or by a number that ``receiver_mirror`` holds under the
    document; one that matches both ways appears once. Repeated rows stay repeated.
    """
    asked, numbers = identifiers(documents, tables["receiver_mirror"], salt)
    found = []
    for name, table in tables.items():
        seen = F.substring("insert_date", 1, 10) if name.endswith("_mirror") else F.col("date")
        rows = table.select("hash_dc", "hash", "table_name", seen.alias("seen_on"),
                            F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("record"))
        by_document = _look_up(rows, "hash_dc", asked, "document_dc")
        by_number = _look_up(rows, "hash", numbers, "number").filter(~F.col("hash_dc").eqNullSafe(F.col("document_dc")))
        found += [part.select("document", F.lit(name).alias("source"), *rows.columns) for part in (by_document, by_number)]
    return reduce(DataFrame.unionByName, found)


def write_lookup(tables: dict[str, DataFrame], root: str) -> None:
    """Copy tables to ORC files sorted by document, with Bloom filters, so that few rows are read to find one person."""
    for name, table in tables.items():
        (table.repartitionByRange("hash_dc", "hash").sortWithinPartitions("hash_dc", "hash").write
         .option("orc.bloom.filter.columns", "hash_dc,hash").option("orc.row.index.stride", 10_000).orc(f"{root}/{name}"))


def read_lookup(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables written by ``write_lookup``, for ``records_of``."""
    return {name: spark.read.orc(f"{root}/{name}") for name in PERSON_TABLES}


def person_records(spark: SparkSession, tables_dir: str, salt: str = SAMPLE_SALT,
                   documents: tuple[str, ...] = ("4000 000001", "4000 000002", "ORG 000001")) -> DataFrame:
    """All that staging, change logs and states hold about the people behind some documents."""
    return records_of({n: read_table(spark, tables_dir, n) for n in PERSON_TABLES}, list(documents), salt)


# ---------------------------------------------------------------- unknown recipients


def one_letter_forms(name: Column) -> Column:
    """Hashes of a text and of all texts that leave out one of its letters; near texts have one in common."""
    left_out = F.transform(F.sequence(F.lit(1), F.greatest(F.length(name), F.lit(1))), lambda i: F.xxhash64(
        F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name)))))
    return F.array_distinct(F.array_append(left_out, F.xxhash64(name)))


def match_unknown(seen: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored recipients with the address of an unknown one and a name at most one letter off.

    Names are compared through the forms that leave out a letter, each distinct
    name once per address, so no pairs of people are tried.
    """
    def named(rows: DataFrame, *keys: str) -> DataFrame:
        raw = rows.select(*keys, "nm_f", "nm_i", "nm_o", "ad").distinct()
        plain = {c: F.coalesce(nfc_words_lower(c), F.lit("")) for c in ("nm_f", "nm_i", "nm_o", "ad")}
        return raw.withColumns(plain).filter("ad <> '' and nm_f <> ''").select(
            *keys, "ad", F.concat_ws(" ", "nm_f", "nm_i", "nm_o").alias("name")).distinct()

    checkpoint_base(seen.sparkSession)
    known_numbers = stored.filter(_person()).select("hash").distinct()
    known = seen.join(stored.select("hash_dc").distinct(), "hash_dc", "left_semi").select("hash_dc").unionByName(
        seen.join(known_numbers, "hash", "left_semi").select("hash_dc")).distinct()
    strange = named(seen.filter(F.col("hash_dc").isNotNull()).join(known, "hash_dc", "left_anti"), "hash_dc").checkpoint()
    people = named(stored.filter(F.col("nk").isNotNull()), "nk").join(strange.select("ad").distinct(), "ad", "left_semi").checkpoint()
    forms = [rows.select("ad", F.col("name").alias(side)).distinct().withColumn("form", F.explode(one_letter_forms(F.col(side))))
             for side, rows in (("seen_name", strange), ("stored_name", people))]
    pairs = forms[0].join(forms[1], ["ad", "form"]).select("ad", "seen_name", "stored_name").distinct().withColumn(
        "edits", F.levenshtein("seen_name", "stored_name")).filter("edits <= 1")
    return pairs.join(strange.withColumnRenamed("name", "seen_name"), ["ad", "seen_name"]).join(
        people.withColumnRenamed("name", "stored_name"), ["ad", "stored_name"]).groupBy("hash_dc", "nk").agg(F.min("edits").alias("edits"))


def match_unknown_recipients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likely stored recipients behind those that neither document nor number identifies."""
    columns = ["hash_dc", "hash", "nm_f", "nm_i", "nm_o", "ad"]
    seen = [read_table(spark, tables_dir, n).select(*columns) for n in ("receiver_staging", "receiver_delta")]
    return match_unknown(seen[0].unionByName(seen[1]), read_table(spark, tables_dir, "receiver_mirror"))


# ---------------------------------------------------------------- surrogate keys of one person


def merge_candidates(staged: DataFrame, state: DataFrame, changes: DataFrame) -> DataFrame:
    """Surrogate keys to replace by another one of the same person, each with the chain of rows that proves it.

    From each person's lasting key, the search goes on to rows that share a document,
    number or key with what it has reached, all people at once, one link further each round. What it
    reaches first keeps the rows that led there, so every proof is a shortest one.
    """
    tables = {"receiver_staging": staged.withColumn("nk", F.lit(None).cast("string")), "receiver_mirror": state,
              "receiver_delta": changes}
    rows = reduce(DataFrame.unionByName, [t.select(F.lit(n).alias("source"), *PROOF[1:]) for n, t in tables.items()]).filter(
        F.col("hash_dc").isNotNull()).groupBy(*PROOF[:-1]).agg(F.min("table_name").alias("table_name")).checkpoint()
    owner = document_clusters(rows).select("hash_dc", "cluster").checkpoint()
    keyed = rows.filter(F.col("nk").isNotNull()).select("hash_dc", "nk").distinct().join(owner, "hash_dc")
    keys = keyed.select("cluster", "nk").distinct()
    several = keys.groupBy("cluster").agg(F.count(F.lit(1)).alias("keys"), F.min("nk").alias("least")).filter("keys > 1")
    newest = top1(state.filter(F.col("nk").isNotNull()).select("hash_dc", "nk", "insert_date").join(owner, "hash_dc"), ["cluster"],
                  [F.col("insert_date").desc_nulls_last(), F.col("nk").asc()]).select("cluster", F.col("nk").alias("newest"))
    kept = several.join(newest, "cluster", "left").select("cluster", F.coalesce("newest", "least").alias("keep_nk")).checkpoint()
    key = lambda kind, c: F.when(_person(c) if c == "hash" else F.col(c).isNotNull(), F.concat(F.lit(kind), c))
    near = rows.join(owner, "hash_dc").join(kept.select("cluster"), "cluster", "left_semi").select(
        F.struct(*PROOF).alias("row"), F.array_compact(F.array(key("d:", "hash_dc"), key("h:", "hash"), key("k:", "nk"))).alias("links"))
    near = near.select("row", "links", F.explode("links").alias("link")).checkpoint()
    proof = near.schema["row"].dataType.simpleString()
    front = kept.select(F.concat(F.lit("k:"), "keep_nk").alias("at"), F.expr(f"cast(array() as array<{proof}>)").alias("proof"))
    reached = front.checkpoint()
    while True:
        onward = skew_join(near, front, "link", "at", "inner").select(
            F.explode("links").alias("at"), F.concat(F.array("row"), "proof").alias("proof"))
        front = onward.join(reached.select("at"), "at", "left_anti").groupBy("at").agg(F.min("proof").alias("proof")).checkpoint()
        if front.isEmpty():
            break
        reached = reached.unionByName(front).checkpoint()
    return keys.join(kept, "cluster").filter("nk <> keep_nk").withColumn("at", F.concat(F.lit("k:"), "nk")).join(
        reached, "at").select(F.col("nk").alias("merge_nk"), "keep_nk", "proof")


def recipient_merge_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proposed merges of surrogate keys over staging, state and change log."""
    return merge_candidates(*(read_table(spark, tables_dir, f"receiver_{t}") for t in ("staging", "mirror", "delta")))


# ---------------------------------------------------------------- payments under several documents


def several_documents(payments: DataFrame, clusters: DataFrame) -> DataFrame:
    """People whose live payments of one kind and period are stored under more than one document.

    Payments are summed per document first, so one with many payments reaches the join as few rows.
    """
    keys = ["cluster", "d", "vd"]
    per_document = payments.filter("deleted_flag = 'N' and d is not null and vd is not null").groupBy("hash_dc", "d", "vd").agg(
        F.count(F.lit(1)).alias("payments"), F.sum(F.col("sm").cast("decimal(28,10)")).alias("sm"), F.max("insert_date").alias("latest"))
    owned = per_document.join(clusters.select("hash_dc", "cluster"), "hash_dc", "left").withColumn(
        "cluster", F.coalesce("cluster", "hash_dc"))
    found = owned.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("documents"), F.sum("payments").alias("payments"), F.sum("sm").cast("double").alias("total_sm"),
        F.max("sm").cast("double").alias("largest_sm")).filter("documents > 1")
    latest = top1(owned, keys, [F.col("latest").desc_nulls_last(), F.col("hash_dc").asc()])
    return found.join(latest.select(*keys, F.col("hash_dc").alias("latest_dc")), keys)


def payments_under_several_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same over the payment state after all staged load dates."""
    return several_documents(registry.replay_job(spark, tables_dir), identity_clusters(spark, tables_dir))
