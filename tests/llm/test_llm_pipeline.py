"""Stages of the corpus pipeline on small tables made up for the test, and the whole run on given ones."""

import os
import sys

import pytest
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline
from snapsync.llm.contamination import without_spans

ITEM = " ".join(f"w{k}" for k in range(15))
LONG = " ".join(f"filler{k}" for k in range(900))
ROWS = [
    (1, "ka lo mi ren so vel", "en", 5.0), (2, "ka lo  mi ren so vel", "en", None), (3, f"{LONG} Start: {ITEM}. End {LONG}", "en", 1.0),
    (4, f"other {ITEM}", None, 1.0), (5, None, "en", 1.0), (6, "", "en", 1.0), (7, "is zwurg a zwurg or zwurg", "en", 1.0),
    (8, "repeated row of words", "en", 1.0), (8, "repeated row of words", "en", 1.0), (None, "no id here", "en", 1.0),
]


@pytest.fixture
def folder(spark, tmp_path):
    toxic = [(100 + k, f"zwurg tu{k} zwurg vel{k} zwurg" if k % 3 == 0 else f"so tu{k} ka vel{k} lo") for k in range(90)]
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in ROWS] + [(i, t, "en", 1.0, len(t)) for i, t in toxic],
                                 "doc_id long, text string, spans string, score double, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int("zwurg" in t)) for i, t in toxic], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.schema == docs.schema
        assert stage(spark, docs.limit(0), folder).count() == 0
        left[name] = [r for r in kept.collect() if r.doc_id is None or r.doc_id < 100]
    ids = {name: sorted(r.doc_id or 0 for r in rows) for name, rows in left.items()}
    assert ids == {"toxicity": [0, 1, 2, 3, 4, 5, 6, 8, 8], "near duplicates": [0, 1, 3, 4, 5, 7, 8],
                   "benchmark decontamination": [0, 1, 2, 3, 5, 6, 7, 8, 8]}
    cut = next(r for r in left["benchmark decontamination"] if r.doc_id == 3)
    assert cut.text == f"{LONG} Start: . End {LONG}" and cut.n_chars == len(cut.text) and cut.spans == "en"
    assert without_spans("é w1-w2 ü".encode(), [[1, 3]]).decode() == "é  ü"


def test_run(spark, folder, sf001):
    packed = corpus_pipeline.run(spark, folder)
    assert packed.where("doc_id = 3").agg(F.sum("length")).first()[0] == packed.where("doc_id = 3").first().doc_tokens
    assert corpus_pipeline.run(spark, sf001).count() > 50
