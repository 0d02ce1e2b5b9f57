"""Top-k search against all scores, on vectors made up for the test."""

import math
import random

import pytest
from pyspark.sql import functions as F

from frota.llm import vector_search


def slow(rows, k):
    units = {n: [math.floor(256 * x) for x in v] for n, (_, v) in enumerate(rows)
             if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for n, (i, _) in enumerate(rows):
        if i is None or i % 5 or n not in units:
            continue
        scores = sorted((-sum(a * b for a, b in zip(units[n], u)), rows[m][0] is None, rows[m][0] or 0) for m, u in units.items() if m != n)
        out += [(i, r + 1, None if none else j, -s) for r, (s, none, j) in enumerate(scores[:k])]
    return out


@pytest.mark.parametrize("k", [1, 5])
def test_matches_all_scores(spark, monkeypatch, k):
    monkeypatch.setattr(vector_search, "QUERY_BYTES", 20 * 6 * 8)
    monkeypatch.setattr(vector_search, "TOGETHER", 7)
    rng = random.Random(8)
    near = [rng.gauss(0, .3) for _ in range(6)]
    rows = [(i, [rng.gauss(0, .3) for _ in range(6)]) for i in range(200)] + [(300 + i, near) for i in range(90)]
    rows += [(400, None), (405, []), (410, [1.0, None, 0, 0, 0, 0]), (415, [float("nan")] * 6), (420, [float("inf")] + [0.0] * 5), (425, [0.5, 1.0]),
             (300, near), (None, near), (430, [0.0] * 6)]
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v]) for i, v in rows]
    table = spark.createDataFrame([(*r, 9) for r in rows], "vec_id long, embedding array<double>, rank int")
    got = [tuple(r) for r in vector_search.top_k(table, F.col("vec_id") % 5 == 0, k).collect()]
    assert sorted(got, key=str) == sorted(slow(rows, k), key=str)


def test_empty_and_single(spark):
    table = spark.createDataFrame([(0, [1.0])], "vec_id long, embedding array<float>")
    assert vector_search.top_k(table, F.lit(True)).count() == 0
    assert vector_search.top_k(table.limit(0), F.lit(True)).count() == 0


def test_few_exact_vectors_are_read(spark, monkeypatch):
    read = []
    scores = vector_search.exact_scores
    monkeypatch.setattr(vector_search, "exact_scores", lambda pairs, *rest: read.append(pairs) or scores(pairs, *rest))
    rng = random.Random(3)
    common = [rng.gauss(0, .1) for _ in range(32)]
    rows = [(i, common if i % 3 == 0 else [rng.gauss(0, .1) for _ in range(32)]) for i in range(3000)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert vector_search.top_k(table, F.col("vec_id") % 50 == 0).count() == 300
    queries = 41  # different vectors among the 60 that ask
    assert sum(pairs.count() for pairs in read) < 30 * queries
