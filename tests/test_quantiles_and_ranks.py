"""Nearest-rank quantiles and global positions against plain Python."""

import math
import random

from pyspark.sql import functions as F

from frota.operators.relational import global_position, latest_per_key, nearest_rank_quantiles


def nearest_rank(values, p):
    v = sorted(values)
    return v[max(1, math.ceil(p * len(v))) - 1]


def test_quantiles_with_repeats_and_a_hot_group(spark):
    rnd = random.Random(3)
    rows = [("hot", float(rnd.randint(1, 50))) for _ in range(3000)]
    rows += [(g, float(rnd.randint(1, 9))) for g in ["a", "b", None] for _ in range(rnd.randint(1, 40))]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.n, r.p25, r.p50, r.p75)
           for r in nearest_rank_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75], ["p25", "p50", "p75"]).collect()}
    for g in {r[0] for r in rows}:
        vals = [v for k, v in rows if k == g]
        assert got[g] == (len(vals), nearest_rank(vals, 0.25), nearest_rank(vals, 0.5), nearest_rank(vals, 0.75))


def test_global_position_is_dense_and_ordered(spark):
    rnd = random.Random(4)
    rows = [(i, rnd.randint(0, 30), f"k{rnd.randint(0, 999):03d}") for i in range(2000)]
    df = spark.createDataFrame(rows, "id int, s int, k string").repartition(7)
    out = global_position(df, [("s", "desc"), ("k", "asc"), ("id", "asc")]).collect()
    by_pos = [r.id for r in sorted(out, key=lambda r: r.position)]
    want = [r[0] for r in sorted(rows, key=lambda r: (-r[1], r[2], r[0]))]
    assert by_pos == want and sorted(r.position for r in out) == list(range(1, 2001))


def test_global_position_keeps_columns_of_any_name(spark):
    df = spark.createDataFrame([(i, i, i, i) for i in range(20)], "id long, row long, part long, _id long")
    got = global_position(df, [("id", "desc")], "place").collect()
    assert got[0].asDict().keys() == {"id", "row", "part", "_id", "place"}
    assert all(r.place == 20 - r.id and r.row == r.part == r._id == r.id for r in got)


def test_latest_per_key_total_order(spark):
    rows = [("k", 1, None), ("k", 2, 1.0), ("k", 2, None), ("j", None, 5.0)]
    df = spark.createDataFrame(rows, "k string, t int, v double")
    got = {r.k: (r.t, r.v) for r in latest_per_key(df, ["k"], [("t", "desc"), ("v", "desc")]).collect()}
    assert got == {"k": (2, 1.0), "j": (None, 5.0)}
    assert latest_per_key(df.where(F.lit(False)), ["k"], [("t", "desc")]).count() == 0
