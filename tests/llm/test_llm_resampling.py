"""The weighted draw of documents against plain counting over whole texts."""

import hashlib
import math
import random
import re
import zlib

from snapsync.llm.resampling import draw_documents, rank_documents

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return words, [zlib.crc32(r.encode()) % 10_000 for r in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def expected(docs, target):
    source, wanted = [0] * 10_000, [0] * 10_000
    for texts, counts in ((docs, source), (target, wanted)):
        for _, text in texts:
            for b in runs(text)[1]:
                counts[b] += 1
    total = [sum(c) + 10_000 for c in (source, wanted)]
    gain = [math.floor(1000 * math.log((t + 1) * total[0] / ((s + 1) * total[1]))) for s, t in zip(source, wanted)]
    rows, able = [], []
    for i, text in docs:
        words, own = runs(text)
        weight = sum(gain[b] for b in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((i, len(own), weight, score))
        if len(words) >= 20:
            able.append((-score, i))
    drawn = sorted(able)[:25 * len(able) // 100]
    rank = {i: k + 1 for k, (_, i) in enumerate(drawn)}
    return sorted((*r, rank.get(r[0])) for r in rows)


def test_draw_matches_plain_counting(spark):
    rnd = random.Random(4)
    words = ["the", "The", "x9", "É", "中文", "long" * 40, "a-b", "c\x00d", "e f", "\tg", "don't", "..."]
    docs = [(k, rnd.choice(["", " ", "\n"]) + " ".join(rnd.choice(words[k % 5:]) for _ in range(rnd.randint(0, 60))))
            for k in range(300)]
    docs += [(500, None), (501, ""), (502, "?!"), (503, "one"), (504, "the x9 " * 30_000)]
    target = [(1, "the x9 É the x9"), (2, None), (3, "don't " * 20)]
    frame = spark.createDataFrame([(i, t, "n", 1) for i, t in docs], "doc_id long, text string, weight string, rank int")
    items = spark.createDataFrame(target, "item_id long, text string")
    found = sorted(map(tuple, rank_documents(frame.repartition(5), items).collect()), key=lambda r: r[0])
    assert found == expected(docs, target)
    drawn = draw_documents(frame, items).collect()
    assert {r.doc_id for r in drawn} == {r[0] for r in found if r[4]} and drawn[0].weight == "n"


def test_repeated_rows_and_empty_tables(spark):
    text = "word " * 25
    frame = spark.createDataFrame([(1, text)] * 8 + [(None, text)], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    found = rank_documents(frame, items).collect()
    assert sorted(r.rank for r in found if r.rank) == [1, 2] and len(found) == 9
    assert [r.score for r in found if r.doc_id is None] == [None]
    assert rank_documents(frame.limit(0), items).count() == 0
