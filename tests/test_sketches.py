"""Sketch-based estimates stay within their allowed error of exact answers."""

import os

import pytest
from pyspark.sql import functions as F

from frota import jobs
from frota.plans.silver import vehicle_key


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_vehicles_estimate_is_close(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    base = (jobs.silver_prices(spark, root).where(F.col("data_referencia").isNotNull())
            .select("data_referencia", vehicle_key("marca", "modelo").alias("k"), "ano_modelo", "tipo_combustivel")
            .where(F.col("k").isNotNull()))
    exact = {r[0]: (r[1], r[2]) for r in base.groupBy("data_referencia").agg(
        F.count(F.lit(1)), F.count_distinct(F.struct("k", "ano_modelo", "tipo_combustivel"))).collect()}
    got = {r.data_referencia: (r.rows, r.vehicles) for r in jobs.approx_distinct_vehicles(spark, root).collect()}
    assert set(got) == set(exact)
    errors = []
    for month, (rows, vehicles) in exact.items():
        assert got[month][0] == rows
        errors.append(abs(got[month][1] - vehicles) / vehicles)
    assert max(errors) <= 0.05
    assert sum(e <= 0.02 for e in errors) >= 0.95 * len(errors)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quartiles_are_close_in_rank(spark, data_root, folder):
    import bisect
    import math

    root = os.path.join(data_root, folder)
    prices = jobs.silver_prices(spark, root).where(
        F.col("valor_float").isNotNull() & F.col("data_referencia").isNotNull())
    groups = {}
    for r in prices.select("marca", "data_referencia", "valor_float").collect():
        groups.setdefault((r[0], r[1]), []).append(r[2])
    got = {(r.marca, r.data_referencia): r for r in jobs.brand_price_quantiles_approx(spark, root).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        row = got[key]
        assert row.n == n
        tol = math.ceil(0.01 * n)
        for p, v in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            exact_rank = max(1, math.ceil(p * n))
            lo, hi = bisect.bisect_left(values, v) + 1, bisect.bisect_right(values, v)
            assert lo <= hi, f"{key}: {v} is not a value of the group"
            distance = 0 if lo <= exact_rank <= hi else min(abs(exact_rank - lo), abs(exact_rank - hi))
            assert distance <= tol, (key, p, v)
