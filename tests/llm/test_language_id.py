"""Language identification on held-out documents and on odd rows made up for the test."""

import os

from pyspark.sql import functions as F

from frota.llm import language_id


def test_accuracy_on_held_out_documents(spark, sf_medium):
    docs = spark.read.parquet(os.path.join(sf_medium, "documents.parquet"))
    rows = language_id.identify(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert len(rows) > 150
    assert sum(r.lang_pred == r.lang for r in rows) / len(rows) > 0.97
    assert sum(r.accepted for r in rows) / len(rows) > 0.97


def test_odd_rows(spark):
    rows = [(i, t, l) for i in range(40) for t, l in (("the cat and the dog", "en"), ("el gato y el perro", "es"))]
    rows += [(90, None, "en"), (91, "", "es"), (92, "12 !? 34", None), (None, "the cow", None), (93, "перро", "en"), (94, "a" * 3_000_000, None)]
    docs = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, lang string, score double")
    got = language_id.identify(docs).collect()
    assert len(got) == len(rows)
    assert {r.doc_id for r in got if r.lang_pred == "und"} == {90, 91, 92}
    assert all(0 <= r.score <= 1 and r.lang_pred in ("en", "es", "und") for r in got)
    assert {r.lang_pred for r in got if r.doc_id is None} == {"en"}


def test_long_texts_give_the_same_subwords(monkeypatch):
    text = "One two, three! vier " * 9
    whole = language_id.counted(text)
    monkeypatch.setattr(language_id, "AT_ONCE", 10)
    parts = language_id.counted(text)
    assert (whole[0] == parts[0]).all() and (whole[1] == parts[1]).all()


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert [r.lang_pred for r in language_id.identify(docs).collect()] == ["und"]
    assert language_id.identify(docs.where(F.lit(False))).count() == 0
