"""Reports about people against plain-Python versions that look at every row or pair."""

import hashlib
import os
import unicodedata
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from readings import same_bag, union_find
from snapsync.model import SAMPLE_SALT
from snapsync.plans import people

FOLDERS = ["sf001", "odd"]


def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


@pytest.fixture(params=FOLDERS)
def folder(request):
    return request.getfixturevalue(request.param)


def expected_records(folder, documents):
    tables, out = {n: table(folder, n) for n in people.PERSON_TABLES}, []
    for document in set(documents):
        own = hashlib.sha512((SAMPLE_SALT + document).encode()).hexdigest()
        numbers = {r["hash"] for r in tables["receiver_mirror"] if r["hash_dc"] == own and r["hash"]}
        for name, rows in tables.items():
            out += [(document, name, r["hash_dc"], r["hash"], r["table_name"],
                     r["insert_date"][:10] if name.endswith("mirror") else r["date"])
                    for r in rows if r["hash_dc"] == own or r["hash"] in numbers]
    return out


def test_person_records_list_every_row(spark, folder, tmp_path, monkeypatch):
    asked = ["4000 000001", "4000 000002", "ORG 000001", "4000 000001", "nobody"]
    found = people.person_records(spark, folder, documents=asked)
    expected = expected_records(folder, asked)
    assert expected and same_bag([tuple(r)[:6] for r in found.collect()], expected)
    assert found.filter("record is null or record not like '%table_name%'").count() == 0
    people.write_lookup({n: spark.read.parquet(f"{folder}/{n}.parquet") for n in people.PERSON_TABLES}, f"{tmp_path}/copy")
    monkeypatch.setattr(people, "MOST_LOOKED_UP", 2)
    again = people.records_of(people.read_lookup(spark, f"{tmp_path}/copy"), asked, SAMPLE_SALT)
    assert same_bag([tuple(r)[:6] for r in again.collect()], expected)


def one_letter_off(a, b):
    if len(a) > len(b):
        a, b = b, a
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) < 2 and (a[k:] == b[k + 1:] or a[k + 1:] == b[k + 1:])


def expected_matches(seen, stored):
    plain = lambda t: " ".join(unicodedata.normalize("NFC", t or "").split()).lower()
    who = lambda r: (plain(r["ad"]), plain(r["nm_f"]), " ".join(plain(r[c]) for c in ("nm_f", "nm_i", "nm_o")))
    documents, numbers = {r["hash_dc"] for r in stored}, {r["hash"] for r in stored if r["hash"]}
    known = {r["hash_dc"] for r in seen if r["hash_dc"] in documents or r["hash"] in numbers}
    at, out = defaultdict(set), {}
    for r in stored:
        at[who(r)[0]].add((who(r)[2], r["nk"], bool(who(r)[1])))
    for r in seen:
        address, family, name = who(r)
        if r["hash_dc"] not in known and address and family:
            for other, nk, named in at[address]:
                if named and one_letter_off(name, other):
                    out[r["hash_dc"], nk] = min(out.get((r["hash_dc"], nk), 1), int(name != other))
    return {(*k, v) for k, v in out.items()}


def test_unknown_recipients_match_a_search_of_all_pairs(spark, folder):
    found = people.match_unknown_recipients(spark, folder).collect()
    seen = table(folder, "receiver_staging") + table(folder, "receiver_delta")
    assert {tuple(r) for r in found} == expected_matches(seen, table(folder, "receiver_mirror"))


def test_names_one_letter_off(spark):
    columns = "hash_dc string, hash string, nm_f string, nm_i string, nm_o string, ad string, nk string"
    # People made up for the test.
    stored = [("s1", "h1", "Petrova", "Éva", None, "Main 1", "k1"), ("s2", None, "Li", "", "", "Main 1", "k2"),
              ("s3", "", "", "Ann", "B", "Main 1", "k3")]
    seen = [("a", "x1", "petrov", "Éva ", "", " main  1", ""), ("b", None, "Petrovna", "Éva", "", "main 1", ""),
            ("c", None, "Petrowna", "Éva", "", "main 1", ""), ("d", "", "L", None, None, "MAIN 1", ""), ("e", "h1", "Li", "", "", "main 1", ""),
            ("f", None, "Lo", "", "", "main 1", ""), ("f", None, "LI", "", "", "main 1", ""), ("g", None, "Li", "", "", "Main 2", "")]
    frames = [spark.createDataFrame(rows, columns) for rows in (seen, stored)]
    found = {tuple(r) for r in people.match_unknown(*frames).collect()}
    assert found == {("a", "k1", 1), ("b", "k1", 1), ("d", "k2", 1), ("f", "k2", 0)}
    assert found == expected_matches(*[[r.asDict() for r in f.collect()] for f in frames])


def check_proofs(found, tables):
    """Every proof is a chain of different stored rows from the one key to the other."""
    rows = {(name, r["hash_dc"], r["hash"], None if name == "receiver_staging" else r["nk"], r["table_name"])
            for name, own in tables.items() for r in own}
    for r in found:
        proof = [tuple(p) for p in r.proof]
        assert proof[0][3] == r.merge_nk and proof[-1][3] == r.keep_nk
        assert len(set(proof)) == len(proof) and set(proof) <= rows
        for a, b in zip(proof, proof[1:]):
            assert a[1] == b[1] or a[2] and a[2] == b[2] or a[3] and a[3] == b[3]


def expected_merges(tables):
    everything = [r for own in tables.values() for r in own]
    links = [(r["hash_dc"], "h" + r["hash"]) for r in everything if r["hash"]]
    links += [(r["hash_dc"], "k" + r["nk"]) for r in everything if r.get("nk")]
    cluster = union_find(sorted({r["hash_dc"] for r in everything}), links)
    keys, newest = defaultdict(set), {}
    for r in everything:
        if r.get("nk"):
            keys[cluster[r["hash_dc"]]].add(r["nk"])
    for r in sorted(tables["receiver_mirror"], key=lambda r: r["nk"], reverse=True):
        c = cluster[r["hash_dc"]]
        if c not in newest or r["insert_date"] >= newest[c][0]:
            newest[c] = r["insert_date"], r["nk"]
    return {(nk, keep) for c, own in keys.items() for keep in [newest.get(c, (0, min(own)))[1]] for nk in own - {keep}}


def test_merge_candidates_have_proofs(spark, folder):
    tables = {f"receiver_{t}": table(folder, f"receiver_{t}") for t in ("staging", "mirror", "delta")}
    found = people.recipient_merge_candidates(spark, folder).collect()
    assert found and {(r.merge_nk, r.keep_nk) for r in found} == expected_merges(tables) and len(found) == len({r.merge_nk for r in found})
    check_proofs(found, tables)


def test_payments_under_several_documents(spark):
    columns = "hash_dc string, d string, vd string, sm double, insert_date string, deleted_flag string"
    rows = [("a", "m", "P", 1.5, "2", "N"), ("a", "m", "P", 2.0, "1", "N"), ("b", "m", "P", 3.0, "2", "N"), ("b", "m", "P", 9.0, "3", "Y"),
            ("b", None, "P", 1.0, "1", "N"), ("a", None, "P", 1.0, "1", "N"), ("c", "m", "P", 1.0, "1", "N"), ("c", "m", "P", 2.0, "1", "N"),
            ("a", "", "P", 1.0, "1", "N"), ("b", "", "P", 1.0, "2", "N"), ("z", "m", "P", 1.0, "1", "N")]
    clusters = spark.createDataFrame([("a", "a"), ("b", "a"), ("c", "c")], "hash_dc string, cluster string")
    found = people.several_documents(spark.createDataFrame(rows, columns), clusters).collect()
    assert sorted(map(tuple, found)) == [("a", "", "P", 2, 2, 2.0, 1.0, "b"), ("a", "m", "P", 2, 3, 6.5, 3.5, "a")]
