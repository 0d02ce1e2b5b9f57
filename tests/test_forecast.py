"""Price forecasts against least-squares lines fitted in numpy, and their backtest against a fit for each month."""

import datetime as dt
import math
import os
import random

import numpy as np
import pytest

from frota import jobs
from frota.plans import forecast


def add_months(d, k):
    m = d.month - 1 + k
    return d.replace(year=d.year + m // 12, month=m % 12 + 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_matches_numpy_fit(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    history = jobs.price_history(spark, root)
    series = {}
    for r in history.select("chave_join", "ano_modelo", "tipo_combustivel", "data_referencia", "preco_medio").collect():
        series.setdefault((r[0], r[1], r[2]), []).append((r[3], r[4]))
    want = {}
    latest = max(d for points in series.values() for d, _ in points)
    for key, points in series.items():
        if len(points) < 3:
            continue
        points.sort()
        t = np.array([d.year * 12 + d.month for d, _ in points], dtype=float)
        y = np.array([p for _, p in points])
        # Centre t so the fit is well conditioned; the line is the same.
        slope, intercept = np.polyfit(t - t.mean(), y, 1)
        last_d, last_p = points[-1]
        for h in (1, 2, 3):
            pred = max(intercept + slope * (latest.year * 12 + latest.month + h - t.mean()), 0.0)
            want[key + (h,)] = (add_months(latest, h), pred, slope, len(points), last_d, last_p)
    got = {}
    for r in forecast.price_forecast(history).collect():
        got[(r.chave_join, r.ano_modelo, r.tipo_combustivel, r.horizonte)] = (
            r.data_referencia, r.preco_previsto, r.slope, r.n_obs, r.ultimo_mes, r.ultimo_preco)
    assert set(got) == set(want)
    assert want
    for key, (d, pred, slope, n, last_d, last_p) in want.items():
        g = got[key]
        assert (g[0], g[3], g[4]) == (d, n, last_d)
        assert math.isclose(g[5], last_p, rel_tol=1e-12)
        assert math.isclose(g[2], slope, rel_tol=1e-6, abs_tol=1e-6)
        assert math.isclose(g[1], pred, rel_tol=1e-6, abs_tol=1e-4)


def test_backtest_matches_a_fit_for_each_month(spark):
    rng = random.Random(1)
    months = [dt.date(2023 + i // 12, i % 12 + 1, 1) for i in range(20) if i != 9]  # one month that no vehicle has
    rows = [(f"v{v}", None if v % 3 else 2020, "Flex", m, rng.choice([0.0, rng.uniform(1, 90), 500.0 - 40 * i]) if v else 100.0 + i)
            for v in range(12) for i, m in enumerate(months) if v == 0 or rng.random() < 0.6]
    errors = {}
    for origin in months:
        for v in {r[0] for r in rows}:
            known = sorted((r[3], r[4]) for r in rows if r[0] == v and r[3] <= origin)
            if len(known) < 3:
                continue
            t = np.array([d.year * 12 + d.month for d, _ in known], float)
            line = np.polyfit(t - t.mean(), [p for _, p in known], 1)
            for h in (1, 2, 3):
                for r in rows:
                    if r[0] == v and r[3] == add_months(origin, h) and r[4]:
                        guess = max(np.polyval(line, origin.year * 12 + origin.month + h - t.mean()), 0)
                        errors.setdefault((origin, h), []).append((abs(guess - r[4]) / r[4] * 100, abs(known[-1][1] - r[4]) / r[4] * 100))
    history = spark.createDataFrame(rows, "chave_join string, ano_modelo long, tipo_combustivel string, data_referencia date, preco_medio double")
    got = {(r.origem, r.horizonte): r for r in forecast.price_forecast_backtest(history).collect()}
    assert set(got) == set(errors) and len(got) > 30
    for key, pairs in errors.items():
        assert got[key].n == len(pairs)
        assert np.allclose([got[key].erro_pct, got[key].erro_ingenuo_pct], np.mean(pairs, axis=0), rtol=1e-6)
