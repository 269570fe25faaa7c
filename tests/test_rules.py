"""The documented change-capture rules on small hand-made rows.

All values are made up for the tests: 'k', 'h', 'D1' and the like stand for
pseudonyms and documents.
"""

import random

from pyspark.sql import functions as F

from readings import rows_of, same_bag
from snapsync.model import (RECEIVER_DELTA, RECEIVER_MIRROR, RECEIVER_STAGING, REGISTRY_MIRROR, REGISTRY_STAGING,
                            RunContext)
from snapsync.operators.changes import (receiver_capture, receiver_merge, registry_capture,
                                        registry_merge)

DAY2 = RunContext("job-2", "2024-01-02 06:00:00", "2024-01-02")
T1 = "2024-01-01 06:00:00"
BASE = dict(vd="A", po=1, sm=100.0, pm=1, d="2024-01", hash="h", hash_dc="k",
            table_name="f_raw", hash_table="md5")


def reg_staged(spark, *rows, date="2024-01-02"):
    full = [{**BASE, "snapshot": 2, "creation_date": "2024-01-01", "deleted_flag": False,
             "system_id": "x", "date": date, **r} for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in REGISTRY_STAGING.fieldNames()) for r in full],
                                 REGISTRY_STAGING)


def reg_mirror(spark, *rows):
    full = [{**BASE, "dws_job": "job-1", "deleted_flag": "N", "insert_date": T1, **r} for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in REGISTRY_MIRROR.fieldNames()) for r in full],
                                 REGISTRY_MIRROR)


def run_registry(spark, staged, mirror, detect_deletes=False):
    delta, doubles = registry_capture(staged, mirror, DAY2, detect_deletes)
    after = registry_merge(mirror, delta, DAY2)
    return delta.collect(), doubles.count(), after.collect()


def test_new(spark):
    delta, dups, after = run_registry(spark, reg_staged(spark, {}), reg_mirror(spark).limit(0))
    assert [r.dws_act for r in delta] == ["I"] and dups == 0
    assert len(after) == 1 and after[0].insert_date == DAY2.run_ts


def test_unchanged_is_restamped(spark):
    delta, dups, after = run_registry(spark, reg_staged(spark, {}), reg_mirror(spark, {}))
    assert [r.dws_act for r in delta] == [None]
    assert after[0].insert_date == DAY2.run_ts and after[0].dws_job == "job-2"


def test_tracked_and_pseudonym_change(spark):
    for change in ({"po": 2}, {"hash": "h2"}):
        delta, _, after = run_registry(spark, reg_staged(spark, change), reg_mirror(spark, {}))
        assert [r.dws_act for r in delta] == ["U"]
        k, v = next(iter(change.items()))
        assert after[0][k] == v


def test_absent_keeps_state_unless_deletes_detected(spark):
    staged = reg_staged(spark, {}).limit(0)
    delta, _, after = run_registry(spark, staged, reg_mirror(spark, {}))
    assert delta == [] and after[0].insert_date == T1
    delta, _, after = run_registry(spark, staged, reg_mirror(spark, {}), detect_deletes=True)
    assert [r.dws_act for r in delta] == ["D"] and after[0].deleted_flag == "Y"
    delta, _, after = run_registry(spark, staged, reg_mirror(spark, {"deleted_flag": "Y"}),
                                   detect_deletes=True)
    assert delta == [] and after[0].insert_date == T1


def test_revival_and_same_second_tombstone(spark):
    delta, _, after = run_registry(spark, reg_staged(spark, {}),
                                   reg_mirror(spark, {"deleted_flag": "Y"}))
    assert [r.dws_act for r in delta] == ["I"] and after[0].deleted_flag == "N"
    delta, _, after = run_registry(spark, reg_staged(spark, {}),
                                   reg_mirror(spark, {"deleted_flag": "Y", "insert_date": DAY2.run_ts}))
    assert [r.dws_act for r in delta] == [None] and after[0].deleted_flag == "N"


def test_duplicates_keep_first_and_report_both(spark):
    delta, dups, after = run_registry(spark, reg_staged(spark, {"po": 1}, {"po": 2}),
                                      reg_mirror(spark).limit(0))
    assert [(r.dws_act, r.po) for r in delta] == [("I", 1)] and dups == 2
    assert [r.po for r in after] == [1]


def test_amount_is_part_of_the_key(spark):
    delta, _, after = run_registry(spark, reg_staged(spark, {"sm": 101.0}), reg_mirror(spark, {}))
    assert [r.dws_act for r in delta] == ["I"] and len(after) == 2


def test_null_key_part_never_matches_but_groups(spark):
    delta, _, after = run_registry(spark, reg_staged(spark, {"d": None}), reg_mirror(spark, {"d": None}))
    assert [r.dws_act for r in delta] == ["I"] and len(after) == 1
    assert after[0].insert_date == DAY2.run_ts


def test_null_attribute_keeps_stored_value(spark):
    delta, _, after = run_registry(spark, reg_staged(spark, {"pm": None}), reg_mirror(spark, {}))
    assert [(r.dws_act, r.pm) for r in delta] == [("U", 1)] and after[0].pm == 1


def test_other_load_date_is_ignored(spark):
    delta, _, after = run_registry(spark, reg_staged(spark, {}, date="2024-01-01"),
                                   reg_mirror(spark).limit(0))
    assert delta == [] and after == []


# ---------------------------------------------------------------- recipients

RBASE = dict(gn="1", nm_f="F", nm_i=None, nm_o=None, dc="D1", ad="A", hash="h1",
             table_name="f_raw", hash_table="md5", hash_dc="k1")


def rec_staged(spark, *rows):
    full = [{**RBASE, "snapshot": 2, "creation_date": "2024-01-01", "deleted_flag": False,
             "date": DAY2.load_date, "system_id": "x", **r} for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in RECEIVER_STAGING.fieldNames()) for r in full],
                                 RECEIVER_STAGING)


def rec_mirror(spark, *rows):
    full = [{**RBASE, "nk": "n1", "dws_job": "job-1", "deleted_flag": "N", "default_flag": "N",
             "insert_date": T1, **r} for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in RECEIVER_MIRROR.fieldNames()) for r in full],
                                 RECEIVER_MIRROR)


def run_receiver(spark, staged, mirror, **kw):
    delta, doubles = receiver_capture(staged, mirror, DAY2, **kw)
    delta = delta.checkpoint(eager=True)
    after = receiver_merge(mirror, delta, DAY2)
    return delta.collect(), doubles.collect(), after.collect()


def test_receiver_new_gets_a_key(spark):
    delta, dups, after = run_receiver(spark, rec_staged(spark, {}), rec_mirror(spark).limit(0))
    assert [r.dws_act for r in delta] == ["I"] and delta[0].nk and delta[0].deleted_flag is None
    assert len(after) == 1 and (after[0].deleted_flag, after[0].default_flag) == ("N", "N")


def test_receiver_address_change_and_drop(spark):
    delta, _, after = run_receiver(spark, rec_staged(spark, {"ad": "B"}), rec_mirror(spark, {}))
    assert [(r.dws_act, r.nk) for r in delta] == [("U", "n1")] and after[0].ad == "B"
    delta, _, after = run_receiver(spark, rec_staged(spark, {"ad": None}), rec_mirror(spark, {}))
    assert [(r.dws_act, r.ad) for r in delta] == [("U", "A")] and after[0].ad == "A"


def test_receiver_name_change_is_not_an_update(spark):
    delta, _, after = run_receiver(spark, rec_staged(spark, {"nm_f": "G"}), rec_mirror(spark, {}))
    assert [r.dws_act for r in delta] == [None] and after[0].nm_f == "G"


def test_receiver_new_document_and_new_number(spark):
    delta, _, after = run_receiver(spark, rec_staged(spark, {"dc": "D2", "hash_dc": "k2"}),
                                   rec_mirror(spark, {}))
    assert [r.dws_act for r in delta] == ["I"] and delta[0].nk != "n1"
    assert [r.dc for r in after] == ["D2"]
    delta, _, after = run_receiver(spark, rec_staged(spark, {"gn": "2", "hash": "h2"}),
                                   rec_mirror(spark, {}))
    assert [(r.dws_act, r.nk) for r in delta] == [(None, "n1")]
    assert sorted(r.nk for r in after) == ["n1", "n1"]


def test_receiver_fan_out(spark):
    mirror = rec_mirror(spark, {}, {"gn": "2", "hash": "h2"})
    delta, dups, after = run_receiver(spark, rec_staged(spark, {"gn": "2", "hash": "h2"}), mirror)
    assert [r.dws_act for r in delta] == [None] and len(dups) == 2 and len(after) == 2


def test_receiver_no_number_address_change(spark):
    delta, _, after = run_receiver(spark, rec_staged(spark, {"gn": None, "hash": None, "ad": "B"}),
                                   rec_mirror(spark, {"gn": None, "hash": None}))
    assert [r.dws_act for r in delta] == ["U"] and [r.ad for r in after] == ["B"]


def test_receiver_one_person_two_documents(spark):
    delta, dups, after = run_receiver(spark, rec_staged(spark, {}, {"dc": "D2", "hash_dc": "k2"}),
                                      rec_mirror(spark).limit(0))
    assert [(r.dws_act, r.dc) for r in delta] == [("I", "D1")]
    assert len(dups) == 2 and [r.dc for r in dups if r.effective_flag] == ["D1"]
    assert len(after) == 1


def test_receiver_shared_document(spark):
    delta, dups, after = run_receiver(spark, rec_staged(spark, {}, {"gn": None, "hash": None}),
                                      rec_mirror(spark).limit(0))
    assert [(r.dws_act, r.gn) for r in delta] == [("I", "1")]
    assert len(dups) == 1 and dups[0].gn is None and not dups[0].effective_flag
    assert len(after) == 1


def test_receiver_two_people_without_number(spark):
    staged = rec_staged(spark, {"gn": None, "hash": None},
                        {"gn": None, "hash": None, "dc": "D2", "hash_dc": "k2"})
    delta, dups, after = run_receiver(spark, staged, rec_mirror(spark).limit(0))
    assert len(delta) == 2 and dups == [] and len(after) == 2
    delta, dups, _ = run_receiver(spark, staged, rec_mirror(spark).limit(0), missing_id="sentinel")
    assert len(delta) == 1 and len(dups) == 2


def test_receiver_absent(spark):
    delta, _, after = run_receiver(spark, rec_staged(spark, {}).limit(0), rec_mirror(spark, {}))
    assert delta == [] and after[0].insert_date == T1


def test_new_keys_are_stable(spark):
    a, _, _ = run_receiver(spark, rec_staged(spark, {}), rec_mirror(spark).limit(0))
    b, _, _ = run_receiver(spark, rec_staged(spark, {}), rec_mirror(spark).limit(0))
    assert a[0].nk == b[0].nk and len(a[0].nk) == 36 and a[0].nk.count("-") == 4


def test_registry_output_has_no_clear_identity(spark):
    delta, _ = registry_capture(reg_staged(spark, {}), reg_mirror(spark, {}), DAY2)
    assert not {"gn", "dc", "nm_f", "ad"} & set(delta.columns)
    assert delta.filter(F.col("dws_act").isNull()).count() == 1


def test_run_context_uses_local_business_time():
    from datetime import datetime, timezone
    ctx = RunContext.at(datetime(2024, 3, 28, 22, 30, tzinfo=timezone.utc))
    assert (ctx.run_ts, ctx.load_date) == ("2024-03-29 01:30:00", "2024-03-29")
    assert len(ctx.job_id) == 36


def test_local_time_columns(spark):
    from snapsync.functions.clock import local_date_text, local_time_text
    df = spark.createDataFrame([("2024-03-28 22:30:00",)], "t string") \
        .select(F.to_timestamp("t").alias("t"))
    r = df.select(local_time_text(F.col("t")).alias("a"),
                  local_date_text(F.col("t"), days=-1).alias("b")).first()
    assert (r.a, r.b) == ("2024-03-29 01:30:00", "2024-03-28")


def test_merging_only_touched_recipients_equals_ranking_all(spark):
    """Random rows over few identities, so that they meet in every way: by number, by document, with neither."""
    rnd = random.Random(8)

    def rows(schema, stamps):
        value = {"hash": lambda: rnd.choice([None, "", "h1", "h2", "h3", "h4"]), "hash_dc": lambda: rnd.choice(["d1", "d2", "d3", "d4", "d5"]),
                 "insert_date": lambda: rnd.choice(stamps), "ad": lambda: rnd.choice(["x", "y"]), "nk": lambda: rnd.choice("abc")}
        return spark.createDataFrame([tuple(value.get(f.name, lambda: None)() for f in schema) for _ in range(rnd.randint(2, 7))], schema)

    ctx = RunContext.for_date("2024-03-02")
    for _ in range(6):
        first = rows(RECEIVER_MIRROR, ["2024-01-01", "2024-02-01"])
        state = receiver_merge(first, rows(RECEIVER_DELTA, ["x"]), RunContext.for_date("2024-03-01")).checkpoint()
        changes = rows(RECEIVER_DELTA, ["x"]).limit(2).checkpoint()
        assert same_bag(rows_of(receiver_merge(state, changes, ctx, settled=True)), rows_of(receiver_merge(state, changes, ctx)))
