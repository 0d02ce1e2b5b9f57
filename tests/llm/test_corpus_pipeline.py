"""Stages of the corpus pipeline on rows made up for the test."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string"
TEXTS = ["the old river runs below seven stone bridges", "a lamp was lit in every window of the town", "ninety boats left the harbour before dawn broke",
         "nobody had wound the clock since last winter"]


def test_rows_of_one_id_are_judged_apart(spark):
    rows = [(1, TEXTS[0], "a"), (5, TEXTS[0], "a"), (5, TEXTS[1], "a"), (5, TEXTS[1], "a"), (5, TEXTS[2], "a"), (None, TEXTS[2], "a"), (None, TEXTS[3], "a")]
    kept = corpus_pipeline.one_of_each_group(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[0], rows[2], rows[4], rows[6]], key=str)


def test_only_rows_with_benchmark_passages_leave(spark, tmp_path):
    passage = "which of these three metals melts first when the oven is heated slowly"
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(1, TEXTS[0], "a"), (1, f"so {passage} then", "a"), (None, f"and {passage} now", "a"), (None, TEXTS[1], "a")]
    kept = corpus_pipeline.without_benchmarks(spark, spark.createDataFrame(rows, SCHEMA), str(tmp_path)).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[0], rows[3]], key=str)


def test_the_mix_keeps_documents_without_id(spark):
    rows = [(None, f"{t} {i}", s) for i in range(10) for t in TEXTS for s in "ab"] + [(7, TEXTS[0], "b")] * 6 + [(7, TEXTS[1], "b")]
    mixed = corpus_pipeline.mixed(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    words = {s: sum(len(r.text.split()) for r in mixed if r.source == s) for s in "ab"}
    total = sum(len(t.split()) for _, t, _ in rows)
    assert abs(words["a"] - total * 5 / 7) < 12 and abs(words["b"] - total * 2 / 7) < 12
    assert max(r.copy for r in mixed) <= 3
