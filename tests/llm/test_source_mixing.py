"""Mixing against targets shared out one by one, on rows made up for the test."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from frota.llm import source_mixing


def slow_targets(sizes, weights=(5, 2, 1)):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, out = float(sum(sizes.values())), set(order), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        over = [s for s in open_ if level * weight[s] > 3 * sizes[s]]
        for s in over or list(open_):
            out[s] = 3.0 * sizes[s] if over else level * weight[s]
            left -= out[s]
            open_.discard(s)
    return out


def made_up_rows():
    rng = random.Random(3)
    rows = [(i, " ".join(["w"] * rng.choice([1, 3, 20, 80, 400])), rng.choice(["a", "a", "a", "b", "c", "é", None])) for i in range(900)]
    rows += [(2000 + i, "x y\tz" * 3, "tiny") for i in range(3)]
    return rows + [(7, "same words here", "b")] * 50 + [(None, "no id", "a"), (5000, None, "c"), (5001, "", "void"), (5002, " \n", "void")]


def test_targets_and_taken_words(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, source string, size int")
    got = source_mixing.mix(docs).collect()
    sizes, taken, at = defaultdict(int), defaultdict(int), {}
    for i, t, s in rows:
        sizes[s] += len((t or "").split())
        at[i, len((t or "").split())] = s
    want = slow_targets(sizes)
    assert sorted((r.doc_id or -1, r.size) for r in got) == sorted((i or -1, len((t or "").split())) for i, t, _ in rows)
    for r in got:
        s = at[r.doc_id, r.size]
        assert r.source_size == sizes[s] and r.target == pytest.approx(want[s])
        assert r.taken == r.copies * r.size <= 3 * r.size
        taken[s] += r.taken
    for s in sizes:
        assert abs(taken[s] - want[s]) <= 400, s
    again = source_mixing.mix(docs.repartition(7)).collect()
    assert sorted(again, key=str) == sorted(got, key=str)


def test_each_document_has_its_expected_copies(spark):
    docs = spark.createDataFrame([(i, "a b c d e"[:1 + 2 * (i % 5)], "xy"[i % 2]) for i in range(60)], "doc_id long, text string, source string")
    runs = [sorted(source_mixing.mix(docs, weights=(3, 1), seed=s).collect()) for s in range(12)]
    mean = sum(r.taken for run in runs for r in run) / 12
    assert mean == pytest.approx(sum(len(("a b c d e"[:1 + 2 * (i % 5)]).split()) for i in range(60)), abs=6)
    assert len({tuple(r.copies for r in run) for run in runs}) > 6


def test_no_document_is_favoured(spark, monkeypatch):
    """Many sources alike, each settled in three levels: documents of every size get their share on average."""
    monkeypatch.setattr(source_mixing, "GROUP", 4)
    rows = spark.range(8000).selectExpr("explode(sequence(1, 16)) as n", "format_string('%05d', id) as source", "id as s")
    docs = rows.selectExpr("s * 100 + n as doc_id", "repeat('w ', 20 + n) as text", "source")
    got = source_mixing.mix(docs, weights=(3, 7)).groupBy("size").agg(
        F.avg(F.when(F.col("target") < F.col("source_size"), F.col("copies"))).alias("few"), F.avg(F.when(F.col("target") > F.col("source_size"), F.col("copies"))).alias("many"))
    for r in got.collect():
        assert r.few == pytest.approx(0.6, abs=0.03) and r.many == pytest.approx(1.4, abs=0.03), r


def test_empty_table(spark):
    assert source_mixing.mix(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
