"""Snapshot-to-state change capture and latest-wins merge.

Two entities share the machinery:

* payments ("registry"): a composite key ``(hash_dc, d, vd, sm)``; tracked
  columns ``po, pm, hash``; one state row per key.
* recipients ("receiver"): joined on the document pseudonym ``hash_dc`` (which
  can fan out when one document has several state rows), deduplicated on the
  personal-number pseudonym ``hash``, falling back to ``hash_dc`` for rows
  without one; surrogate key ``nk``; only the address is tracked.

Every function is a pure DataFrame transform. Constants of the run come from a
``RunContext``; nothing reads the clock or collects rows to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapsync.functions.hashing import packed, unpacked, uuid_text
from snapsync.functions.ordering import asc_last, differs
from snapsync.model import PSEUDONYMS, RunContext
from snapsync.operators.skew import attach_group_stats, group_counts, skew_join, top1

# ---------------------------------------------------------------- payments

REGISTRY_KEYS = ["hash_dc", "d", "vd", "sm"]
REGISTRY_TRACKED = ["po", "pm", "hash"]
REGISTRY_PAYLOAD = ["vd", "po", "sm", "pm", "d", "hash", "table_name", "hash_table", "hash_dc"]
REGISTRY_DELTA_COLS = ["dws_job", "dws_act", "insert_date", *REGISTRY_PAYLOAD, "date"]
REGISTRY_MIRROR_COLS = ["dws_job", "deleted_flag", "insert_date", *REGISTRY_PAYLOAD]
# Winner among staged rows of one key.
REGISTRY_CAPTURE_ORDER = ["po", "pm", "hash", "table_name", "hash_table", "dws_act"]
# Winner among state rows of one key, after insert_date (desc) and change-before-state.
REGISTRY_MERGE_ORDER = ["po", "pm", "hash", "table_name", "hash_table", "dws_job"]


def _stamp(ctx: RunContext) -> list[Column]:
    return [F.lit(ctx.job_id).alias("dws_job"), F.lit(ctx.run_ts).alias("insert_date")]


def _key_or_null(cols: Sequence[str]) -> Column:
    """The composite key as one value, NULL when any part is NULL (so it never matches)."""
    present = F.lit(True)
    for c in cols:
        present = present & F.col(c).isNotNull()
    return F.when(present, F.struct(*[F.col(c) for c in cols]))


def registry_compare(staged: DataFrame, mirror: DataFrame, ctx: RunContext) -> DataFrame:
    """Pair each staged payment of ``ctx.load_date`` with its state row and classify it.

    Plain equality on the four key columns, so a NULL key part never matches
    (the row is new). The join is a ``skew_join`` on the composite key, so a
    key repeated on a large share of the day's rows (repeated appends of one
    record) is joined map-side or salted. Columns come from the staged row,
    else from the state row. Returns change-log columns, one row per staged
    row (before deduplication).
    """
    day = staged.filter(F.col("date") == ctx.load_date)
    s = day.select(_key_or_null(REGISTRY_KEYS).alias("s___key"),
                   *[F.col(c).alias(f"s_{c}") for c in day.columns])
    m = mirror.select(_key_or_null(REGISTRY_KEYS).alias("m___key"),
                      *[F.col(c).alias(f"m_{c}") for c in mirror.columns],
                      F.lit(True).alias("m___present"))
    j = skew_join(s, m, "s___key", "m___key", "left")
    T = F.lit(ctx.run_ts)
    matched = F.col("m___present").isNotNull()
    tracked_diff = F.lit(False)
    for c in REGISTRY_TRACKED:
        tracked_diff = tracked_diff | differs(F.col(f"s_{c}"), F.col(f"m_{c}"))
    act = (F.when(~matched, "I")
           .when((F.col("m_deleted_flag") == "Y") & (T > F.col("m_insert_date")), "I")
           .when((F.col("m_deleted_flag") == "N") & tracked_diff, "U"))
    payload = [F.coalesce(F.col(f"s_{c}"), F.col(f"m_{c}")).alias(c) for c in REGISTRY_PAYLOAD]
    return j.select(F.lit(ctx.job_id).alias("dws_job"), act.alias("dws_act"),
                    T.alias("insert_date"), *payload, F.lit(ctx.load_date).alias("date"))


def registry_capture(staged: DataFrame, mirror: DataFrame, ctx: RunContext,
                     detect_deletes: bool = False,
                     compared: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Change log (one row per key) and duplicate report for one load date.

    The report holds every compared row whose key occurs more than once, the
    kept row included. With ``detect_deletes`` live state rows whose key no
    staged row of the day carries become 'D' rows; they take no part in the
    deduplication or the report. Pass a persisted ``registry_compare`` result as
    ``compared`` to share one comparison between both outputs.
    """
    if compared is None:
        compared = registry_compare(staged, mirror, ctx)
    delta = top1(compared, REGISTRY_KEYS, asc_last(REGISTRY_CAPTURE_ORDER))
    counts = group_counts(compared.withColumn("hash_dc", packed("hash_dc")), REGISTRY_KEYS) \
        .withColumn("hash_dc", unpacked("hash_dc"))
    doubles = attach_group_stats(compared, counts.filter("group_size > 1"), REGISTRY_KEYS) \
        .select(*REGISTRY_DELTA_COLS)
    if detect_deletes:
        delta = delta.unionByName(registry_deletes(staged, mirror, ctx))
    return delta.select(*REGISTRY_DELTA_COLS), doubles


def registry_deletes(staged: DataFrame, mirror: DataFrame, ctx: RunContext) -> DataFrame:
    """'D' rows: live state rows whose key (NULLs equal) no staged row of the day has."""
    keys = staged.filter(F.col("date") == ctx.load_date).select(*REGISTRY_KEYS).distinct()
    live = mirror.filter(F.col("deleted_flag") == "N")
    cond = None
    for k in REGISTRY_KEYS:
        c = live[k].eqNullSafe(keys[k])
        cond = c if cond is None else cond & c
    gone = live.join(keys, cond, "left_anti")
    return gone.select(F.lit(ctx.job_id).alias("dws_job"), F.lit("D").alias("dws_act"),
                       F.lit(ctx.run_ts).alias("insert_date"), *REGISTRY_PAYLOAD,
                       F.lit(ctx.load_date).alias("date"))


def registry_merge(mirror: DataFrame, changes: DataFrame, ctx: RunContext, reached: bool = False) -> DataFrame:
    """New payment state: state rows plus restamped change rows, latest version per key.

    A change row becomes a state row stamped with the run; 'D' becomes a
    tombstone (deleted_flag 'Y'). Per key the greatest insert_date wins, a
    change row beats a state row of the same second, then the tie columns.
    State rows whose key has no change row pass straight through: only touched
    keys are ranked, so a small day moves little of a large state.

    ``reached`` says that hardly any state row lacks a change row. Then all rows are shuffled
    together once, instead of looking for the touched ones first.
    """
    keys = changes.select(*[F.col(k).alias(f"changed_{k}") for k in REGISTRY_KEYS]).distinct()
    same_key = F.lit(True)
    for k in REGISTRY_KEYS:
        same_key = same_key & F.col(k).eqNullSafe(F.col(f"changed_{k}"))
    c = changes.select(*_stamp(ctx)[:1],
                       F.when(F.col("dws_act") == "D", "Y").otherwise("N").alias("deleted_flag"),
                       _stamp(ctx)[1], *REGISTRY_PAYLOAD, F.lit(0).alias("__src"))
    state = mirror.select(*REGISTRY_MIRROR_COLS)
    order = [F.col("insert_date").desc_nulls_last(), F.col("__src").asc(),
             *asc_last(REGISTRY_MERGE_ORDER)]
    if reached:
        rows = state.withColumn("__src", F.lit(1)).unionByName(c).withColumn(
            "__key", F.xxhash64("hash_dc", "d", "vd", F.col("sm") + F.lit(0.0)))  # 0.0 equals -0.0
        rows = rows.withColumns({p: packed(p) for p in PSEUDONYMS}).repartition("__key").withColumns(
            {p: unpacked(p) for p in PSEUDONYMS})
        group = Window.partitionBy("__key", *REGISTRY_KEYS)
        ranked = rows.withColumns({"__rn": F.row_number().over(group.orderBy(*order)), "__first": F.min("__src").over(group)})
        return ranked.filter("__rn = 1 or __first = 1").select(*REGISTRY_MIRROR_COLS)
    touched = state.join(keys, same_key, "left_semi").withColumn("__src", F.lit(1))
    latest = top1(touched.unionByName(c), REGISTRY_KEYS, order).select(*REGISTRY_MIRROR_COLS)
    return state.join(keys, same_key, "left_anti").unionByName(latest)


# ---------------------------------------------------------------- recipients

RECEIVER_PAYLOAD = ["gn", "nm_f", "nm_i", "nm_o", "dc", "ad", "hash", "table_name",
                    "hash_table", "hash_dc"]
RECEIVER_DELTA_COLS = ["nk", "dws_job", "dws_act", "dws_uniact", "insert_date", "deleted_flag",
                       "default_flag", *RECEIVER_PAYLOAD, "date"]
RECEIVER_DOUBLE_COLS = ["dws_job", "insert_date", "effective_flag", "algorithm_ncode", "nk",
                        "deleted_flag", "default_flag", *RECEIVER_PAYLOAD, "date"]
RECEIVER_MIRROR_COLS = ["nk", "dws_job", "deleted_flag", "default_flag", "insert_date",
                        *RECEIVER_PAYLOAD]
RECEIVER_TRACKED = ["ad"]
# Winner among the pairs of one identity (the pair id only separates identical pairs).
RECEIVER_CAPTURE_ORDER = ["gn", "nm_f", "nm_i", "nm_o", "dc", "ad", "hash", "table_name",
                          "hash_table", "nk", "dws_act", "deleted_flag", "default_flag",
                          "hash_dc", "__sid", "__mid"]
# Winner among state rows of one identity, after insert_date (desc) and change-before-state.
RECEIVER_MERGE_ORDER = ["gn", "nm_f", "nm_i", "nm_o", "dc", "ad", "hash", "table_name",
                        "hash_table", "hash_dc", "nk", "dws_job", "deleted_flag",
                        "default_flag"]
# Identities of a day whose group sizes are broadcast, about 250 bytes each.
MOST_REPORTED = 10_000


def sentinel_missing_ids(staged: DataFrame) -> DataFrame:
    """The original loader's convention: a missing personal number is '' with hash ''."""
    miss = F.col("gn").isNull()
    return staged.withColumn("hash", F.when(miss, F.lit("")).otherwise(F.col("hash"))) \
        .withColumn("gn", F.coalesce(F.col("gn"), F.lit("")))


def fallback_survivors(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Rows first within their identity: ``hash``, else (hash NULL) all rows of ``hash_dc``.

    A row without ``hash`` competes with every row of its document, including
    rows that have a ``hash``; a row with a ``hash`` competes only within it.
    Both winners come from ``top1``, so a hot identity never lands in one task.
    """
    by_hash = top1(df.filter(F.col("hash").isNotNull()), ["hash"], order)
    by_doc = top1(df, ["hash_dc"], order).filter(F.col("hash").isNull())
    return by_hash.unionByName(by_doc)


def receiver_pairs(staged: DataFrame, mirror: DataFrame, ctx: RunContext) -> DataFrame:
    """Pair each staged recipient of the day with every state row of its ``hash_dc``.

    The pairing is a ``skew_join``: a document holding a large share of the
    day's rows (an institution) is joined map-side or salted instead of landing
    in one task. Adds ``__sid`` / ``__mid`` row ids to tell identical pairs
    apart. The ids depend on input order, so callers materialise the pairs once
    (see ``receiver_capture``) before deriving more than one output from them.
    State rows are shuffled, not broadcast, as a broadcast passes through the driver on every load date.
    """
    day = staged.filter(F.col("date") == ctx.load_date) \
        .withColumn("__sid", F.monotonically_increasing_id())
    s = day.select(*[F.col(c).alias(f"s_{c}") for c in day.columns])
    state = mirror.withColumn("__mid", F.monotonically_increasing_id())
    m = state.select(*[F.col(c).alias(f"m_{c}") for c in state.columns])
    j = skew_join(s, m.hint("merge"), "s_hash_dc", "m_hash_dc", "left")
    T = F.lit(ctx.run_ts)
    matched = F.col("m___mid").isNotNull()
    same_person = (F.col("s_hash") == F.col("m_hash")) | \
        (F.col("s_hash").isNull() & F.col("m_hash").isNull())
    act = (F.when(~matched, "I")
           .when((F.col("m_deleted_flag") == "Y") & (T > F.col("m_insert_date")), "I")
           .when(differs(F.col("s_ad"), F.col("m_ad")) & F.coalesce(same_person, F.lit(False)),
                 "U"))
    new_key = uuid_text(F.lit(ctx.job_id), F.coalesce(F.col("s_hash"), F.lit("")),
                        F.col("s_hash_dc"))
    payload = [F.coalesce(F.col(f"s_{c}"), F.col(f"m_{c}")).alias(c) for c in RECEIVER_PAYLOAD]
    return j.select(F.coalesce(F.col("m_nk"), new_key).alias("nk"),
                    F.lit(ctx.job_id).alias("dws_job"), act.alias("dws_act"),
                    F.lit("I").alias("dws_uniact"), T.alias("insert_date"),
                    F.col("m_deleted_flag").alias("deleted_flag"),
                    F.col("m_default_flag").alias("default_flag"), *payload,
                    F.lit(ctx.load_date).alias("date"), F.col("s___sid").alias("__sid"),
                    F.col("m___mid").alias("__mid"))


def receiver_capture(staged: DataFrame, mirror: DataFrame, ctx: RunContext,
                     detect_deletes: bool = False, missing_id: str = "null",
                     pairs: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Recipient change log and survivor report for one load date.

    ``missing_id="sentinel"`` reproduces the original loader, where every
    recipient without a personal number shares the identity ''.
    ``detect_deletes`` adds a 'D' row for each live state row whose document no
    staged row of the day carries. The pairs carry row ids that tell identical
    pairs apart, so they are materialised once (reliable checkpoint) and both
    outputs read the same ids; pass an already materialised ``receiver_pairs``
    result as ``pairs`` to reuse it.
    """
    if missing_id == "sentinel":
        staged = sentinel_missing_ids(staged)
    if pairs is None:
        pairs = receiver_pairs(staged, mirror, ctx).checkpoint(eager=True)
    order = asc_last(RECEIVER_CAPTURE_ORDER)
    kept = fallback_survivors(pairs, order).checkpoint(eager=True)
    delta = kept.select(*RECEIVER_DELTA_COLS)
    if detect_deletes:
        delta = delta.unionByName(receiver_deletes(staged, mirror, ctx))
    doubles = receiver_report(pairs, kept)
    return delta, doubles


def identity_of(df: DataFrame) -> Column:
    """The identity a recipient row is ranked in: 'h:' + hash, else 'd:' + hash_dc."""
    return F.when(F.col("hash").isNotNull(), F.concat(F.lit("h:"), F.col("hash"))) \
        .otherwise(F.concat(F.lit("d:"), F.col("hash_dc")))


def receiver_report(pairs: DataFrame, kept: DataFrame) -> DataFrame:
    """Every pair whose identity group has more than one pair, the kept one flagged.

    A pair with ``hash`` is grouped with the pairs of that ``hash``; a pair
    without one with all pairs of its ``hash_dc``. Both kinds of group sizes
    go into one table keyed by identity, joined back once.
    """
    by_hash = group_counts(pairs.filter(F.col("hash").isNotNull()), ["hash"]) \
        .select(F.concat(F.lit("h:"), "hash").alias("__ident"), "group_size")
    by_doc = group_counts(pairs, ["hash_dc"]) \
        .select(F.concat(F.lit("d:"), "hash_dc").alias("__ident"), "group_size")
    win = kept.select(identity_of(kept).alias("__ident"), F.col("__sid").alias("__wsid"),
                      F.col("__mid").alias("__wmid")).hint("merge")
    stats = by_hash.unionByName(by_doc).filter("group_size > 1").join(win, "__ident", "left")
    flagged = attach_group_stats(pairs.withColumn("__ident", identity_of(pairs)), stats,
                                 ["__ident"], broadcast_rows=MOST_REPORTED).withColumn(
        "effective_flag",
        F.coalesce((F.col("__sid") == F.col("__wsid")) & F.col("__mid").eqNullSafe(F.col("__wmid")),
                   F.lit(False)))
    return flagged.withColumn("algorithm_ncode", F.lit(0)).select(*RECEIVER_DOUBLE_COLS)


def receiver_deletes(staged: DataFrame, mirror: DataFrame, ctx: RunContext) -> DataFrame:
    """'D' rows: live state rows whose ``hash_dc`` equals no staged ``hash_dc`` of the day."""
    docs = staged.filter(F.col("date") == ctx.load_date).select("hash_dc").distinct()
    gone = mirror.filter(F.col("deleted_flag") == "N").join(docs, "hash_dc", "left_anti")
    return gone.select("nk", F.lit(ctx.job_id).alias("dws_job"), F.lit("D").alias("dws_act"),
                       F.lit("I").alias("dws_uniact"), F.lit(ctx.run_ts).alias("insert_date"),
                       "deleted_flag", "default_flag", *RECEIVER_PAYLOAD,
                       F.lit(ctx.load_date).alias("date"))


def receiver_merge(mirror: DataFrame, changes: DataFrame, ctx: RunContext,
                   detect_deletes: bool = False, settled: bool = False) -> DataFrame:
    """New recipient state: state rows plus restamped change rows, one per identity.

    Change rows get the run's id and time and both flags 'N' (with
    ``detect_deletes`` a 'D' row becomes a tombstone instead). Rows are kept
    whole: the first of each ``hash``, or for rows without ``hash`` the first of
    all rows of their ``hash_dc``, by insert_date descending, change rows first,
    then the tie columns.

    ``settled`` says that ``mirror`` is the result of such a merge. Then only rows that
    share a ``hash`` or ``hash_dc`` with a change row are ranked, and all others pass
    through: each is still the first of its identity, as nothing new competes with it.
    """
    flag = F.when(F.col("dws_act") == "D", "Y").otherwise("N") if detect_deletes else F.lit("N")
    c = changes.select("nk", F.lit(ctx.job_id).alias("dws_job"), flag.alias("deleted_flag"),
                       F.lit("N").alias("default_flag"), F.lit(ctx.run_ts).alias("insert_date"),
                       *RECEIVER_PAYLOAD, F.lit(0).alias("__src"))
    m = mirror.select(*RECEIVER_MIRROR_COLS, F.lit(1).alias("__src"))
    order = [F.col("insert_date").desc_nulls_last(), F.col("__src").asc(),
             *asc_last(RECEIVER_MERGE_ORDER)]
    if settled:
        for key in ("hash", "hash_dc"):
            seen = changes.select(F.col(key).alias(f"changed_{key}")).distinct()
            m = m.join(seen.hint("merge"), F.col(key) == F.col(f"changed_{key}"), "left")
        m = m.checkpoint(eager=True)  # read three times below
        touched = F.col("changed_hash").isNotNull() | F.col("changed_hash_dc").isNotNull()
        ranked = m.filter(touched).drop("changed_hash", "changed_hash_dc").unionByName(c)
        return m.filter(~touched).select(*RECEIVER_MIRROR_COLS).unionByName(
            fallback_survivors(ranked, order).select(*RECEIVER_MIRROR_COLS))
    return fallback_survivors(m.unionByName(c), order).select(*RECEIVER_MIRROR_COLS)


def key_link(mirror: DataFrame) -> DataFrame:
    """Surrogate key to document link: one row per state row, no filter, repeats kept."""
    return mirror.select("nk", "hash_dc", "dws_job", "insert_date")
