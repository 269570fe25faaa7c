"""Fingerprints and their groups against a bit-by-bit reading and all pairs."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from snapsync.llm import near_duplicates as nd


def plain_fingerprint(text, size):
    words = nd.LOWER and "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    runs = [words[k:k + size] for k in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxh64_intdigest(b" ".join(r), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values, radius):
    """Smallest index reachable over pairs within the radius."""
    group = list(range(len(values)))
    for _ in values:
        new = [min(group[j] for j, w in enumerate(values) if (v ^ w).bit_count() <= radius) for v in values]
        if new == group:
            break
        group = new
    return group


def test_fingerprint():
    for text in [None, "", " \n", "One", "one TWO", "a b c", "É é B b " * 7, "x y\x85z\xa0w v " * 3, "w " * 40_000 + "end"]:
        assert nd.fingerprint(text and text.encode(), 3) == plain_fingerprint(text, 3)


@pytest.mark.parametrize("most_in_block", [4096, 40])
def test_groups_match_all_pairs(spark, monkeypatch, most_in_block):
    monkeypatch.setattr(nd, "MOST_IN_BLOCK", most_in_block)
    rnd = random.Random(5)
    values = [0, 1, (1 << 64) - 1, 7, 1 << 63]
    for _ in range(40):
        values.append(base := rnd.getrandbits(64))
        for _ in range(rnd.choice([0, 0, 1, 3])):
            values.append(base := base ^ sum(1 << b for b in rnd.sample(range(64), rnd.choice([2, 3, 4]))))
    dense = rnd.getrandbits(64)
    values += [dense ^ sum(1 << b for b in rnd.sample(range(20), 4)) for _ in range(150)]
    values = sorted(set(values))
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    frame = spark.createDataFrame([(v,) for v in signed], "fingerprint long").repartition(5)
    links = nd.links_between(frame, 3)
    found = {r.node: r.component for r in nd.edge_components(links).collect()}
    expected = plain_groups(values, 3)
    groups = {}
    for v, g in zip(signed, expected):
        groups.setdefault(g, set()).add(found.get(v, v))
    assert all(len(g) == 1 for g in groups.values()) and len(set.union(*groups.values())) == len(groups)


def test_odd_rows(spark):
    long = " ".join(f"word{k % 977}" for k in range(30_000))
    rows = [(9, "A b c d e"), (4, "a B  c\nd e"), (5, None), (3, ""), (7, long), (8, long + " end"), (9, "A b c d e"),
            (20, "quite another text stands here")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, fingerprint string")
    found = nd.near_duplicates(docs).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [
        (3, 3), (4, 4), (5, 3), (7, 7), (8, 7), (9, 4), (9, 4), (20, 20)]
    assert {r.doc_id: r.fingerprint for r in found} == {i: f"{plain_fingerprint(t, 3):016x}" for i, t in rows}
    assert nd.near_duplicates(docs.limit(0)).agg(F.count("doc_id")).first()[0] == 0
