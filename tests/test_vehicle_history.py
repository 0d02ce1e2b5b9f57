"""The view of past months against a search of all earlier rows for each of its rows."""

import datetime as dt
import random

from frota.plans import analytics, history, silver

PRICES = "chave_join string, ano_modelo long, tipo_combustivel string, data_referencia date, preco_medio double"
VERSIONS = "chave_join string, valid_from timestamp, indice_roubo_pct double, veiculos_expostos double, sinistros double"
QUOTES = "chave_join string, valor_seguro double, data_ingestao timestamp"


def next_month(d):
    return dt.datetime(d.year + d.month // 12, d.month % 12 + 1, 1)


def view(spark, prices, versions, quotes):
    rows = history.vehicle_360_history(spark.createDataFrame(prices, PRICES), spark.createDataFrame(versions, VERSIONS), spark.createDataFrame(quotes, QUOTES)).collect()
    return {(r.chave_join, r.ano_modelo, r.data_referencia): r for r in rows}


def made_up(rng):
    months = [dt.date(2024 + i // 12, i % 12 + 1, 1) for i in range(15)]
    time = lambda: dt.datetime(2023, 11, 1) + dt.timedelta(hours=rng.randrange(12_000))
    prices = [(f"k{k}", y, None, m, rng.choice([0.0, 1000.0, 2000.0])) for k in range(6) for y in (None, 2020) for m in months if rng.random() < 0.7]
    versions = {(f"k{rng.randrange(5)}", time()): (rng.choice([None, 0.5, 3.0]), rng.choice([None, 0.0, 50.0]), rng.choice([None, 2.0])) for _ in range(60)}
    versions[("k1", dt.datetime(2024, 5, 1))] = (7.5, 10.0, 1.0)  # the first instant after April
    quotes = [(rng.choice(["k1", "k2", "k3", "k9", None]), rng.choice([None, 10.0, 20.0, 45.5]), time()) for _ in range(300)]
    return prices, [(*k, *v) for k, v in versions.items()], quotes + [("k1", 1e6, dt.datetime(2024, 5, 1))]


def test_matches_search_of_earlier_rows(spark):
    prices, versions, quotes = made_up(random.Random(9))
    got = view(spark, prices, versions, quotes)
    assert len(got) == len(prices)
    for key, year, _, month, price in prices:
        row, end = got[key, year, month], next_month(month)
        known = sorted((v[1], v[2:]) for v in versions if v[0] == key and v[1] < end)[-1:] if any(v[0] == key and v[1] < end for v in versions) else []
        index, exposed, claims = known[0][1] if known else (None, None, None)
        premiums = [q[1] for q in quotes if q[0] == key and q[1] is not None and q[2] < end]
        mean = sum(premiums) / len(premiums) if premiums else None
        rate = claims / exposed * 100 if exposed and claims is not None else None
        assert row.indice_roubo_pct == index and row.sinistro_rate_pct == rate
        assert (row.premio_mensal_medio is None) == (mean is None) and abs((mean or 0) - (row.premio_mensal_medio or 0)) < 1e-6
        assert (row.premio_anual_vs_valor_pct is None) == (mean is None or price == 0)


def test_later_rows_change_nothing(spark):
    prices, versions, quotes = made_up(random.Random(10))
    cut = dt.datetime(2024, 9, 1)
    before = view(spark, prices, versions, quotes)
    after = view(spark, prices, [v for v in versions if v[1] < cut], [q for q in quotes if q[2] < cut])
    past = [k for k in before if next_month(k[2]) <= cut]
    assert past and all(before[k] == after[k] for k in past)


def test_prices_are_read_once(spark, capsys):
    tables = spark.createDataFrame([], PRICES), spark.createDataFrame([], VERSIONS), spark.createDataFrame([], QUOTES)
    capsys.readouterr()
    history.vehicle_360_history(*tables).explain()
    scans = [line for line in capsys.readouterr().out.splitlines() if "Scan" in line]
    assert sum("data_referencia#" in line for line in scans) == 1


def test_texts_of_prices_are_parsed_once(spark, capsys):
    texts = ["marca", "modelo", "combustivel", "valor", "data_consulta", "origem_arquivo"]
    row = ("Fiat", "Uno", "Flex", "R$ 10,00", "maio de 2024", "a.csv")
    rows = [row, row, (*row[:3], "n/d", *row[4:]), (*row[:4], "2024-05", "a.csv"), (None, *row[1:])]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in texts))
    raw = raw.selectExpr("*", "2020L AS ano", "timestamp '2024-05-02' AS data_ingestao")
    months = analytics.price_history(silver.silver_prices(raw))
    assert [(r.preco_medio, r.n_rows) for r in months.collect()] == [(10.0, 2)]
    capsys.readouterr()
    months.explain()
    filters = [line for line in capsys.readouterr().out.splitlines() if "Filter" in line]
    assert filters and not any("regexp" in line for line in filters)
