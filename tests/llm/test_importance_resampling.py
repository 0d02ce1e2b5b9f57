"""Importance resampling: which documents are drawn, on texts made up for the test."""

import random

import numpy as np

from frota.llm import importance_resampling, queries


def test_draws_documents_like_the_target(spark):
    rng = random.Random(2)
    good, junk = "the river runs below old stone bridges".split(), "buy cheap pills now click here".split()
    rows = [(i, " ".join(rng.choice(good if i % 3 else junk) for _ in range(30))) for i in range(600)]
    rows += [(1000, None), (1001, ""), (None, "river"), (5, "repeated id")]
    docs = spark.createDataFrame([(*r, True) for r in rows], "doc_id long, text string, selected boolean")
    ids = spark.createDataFrame([(i,) for i in range(0, 300) if i % 3] + [(None,)], "doc_id long")
    got = importance_resampling.resample(docs, ids, share=0.5).collect()
    assert len(got) == len(rows) and sum(r.selected for r in got) == 302
    drawn = [r.doc_id for r in got if r.selected and r.doc_id is not None and r.doc_id < 600]
    assert sum(i % 3 > 0 for i in drawn) / len(drawn) > 0.97
    assert {r.log_weight for r in got if r.doc_id in (1000, 1001)} == {0.0}
    again = importance_resampling.resample(docs.repartition(5), ids, share=0.5).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_long_texts_give_the_same_grams(monkeypatch):
    text = "One two three Four " * 20
    whole = np.sort(np.concatenate(list(importance_resampling.grams(text))))
    monkeypatch.setattr(importance_resampling, "WORDS_AT_ONCE", 7)
    assert (np.sort(np.concatenate(list(importance_resampling.grams(text)))) == whole).all() and len(whole) == 159


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert importance_resampling.resample(docs, docs.select("doc_id")).count() == 0


def test_as_many_are_drawn_as_the_labels_call_good(spark, tmp_path):
    docs = [(i, "clear river stone" if i % 5 < 3 else "cheap pills now") for i in range(100)]
    labels = [(i, int(i % 5 != 3), int(i % 5 == 4)) for i in range(50)] + [(50, None, 0)]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert queries.documents_like_good_ones(spark, str(tmp_path)).where("selected").count() == 60
