"""Vehicle documents and linked dashboard tables, with rows worked out by hand and laws on whole tables."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from frota import jobs
from frota.plans import star_schema
from frota.plans.documents import vehicle_documents

JAN, FEB = dt.date(2025, 1, 1), dt.date(2025, 2, 1)
NOON = dt.datetime(2025, 3, 1, 12)
HISTORY = "chave_join string, ano_modelo long, tipo_combustivel string, data_referencia date, preco_medio double, n_rows long"
QUOTES = "marca string, chave_join string, seguradora_padrao string, valor_seguro double, franquia_valor double, data_ingestao timestamp"


@pytest.fixture(scope="module")
def docs(spark):
    history = [("fiat_uno", None, "Flex", JAN, 5.0, 1), ("fiat_uno", 2020, None, JAN, 4.0, 1), ("fiat_uno", 2020, "Flex", FEB, 3.0, 1),
               ("fiat_uno", 2020, "Flex", JAN, 2.0, 2), ("ford_ka", 2019, "Flex", JAN, 9.0, 1)]
    prices = [("Fiat", "Uno"), ("FIAT", "Uno"), ("FIAT", "Uno"), ("Fiat", "UNO"), ("Fiat", "UNO"), ("Ford", "Ka"), ("Fiat", None)]
    risk = [("fiat_uno", 1.5, None, NOON), ("other", 1.0, 1.0, NOON)]
    quotes = [("Fiat", "fiat_uno", "Zeta", 10.0, None, NOON), ("Fiat", "fiat_uno", "ZETA", None, None, NOON), ("Fiat", "fiat_uno", "Alfa", 7.0, 3.0, NOON),
              ("Fiat", "fiat_uno", None, 1.0, 1.0, NOON), (None, None, "Alfa", 1.0, 1.0, NOON)]
    return vehicle_documents(
        spark.createDataFrame(history, HISTORY), spark.createDataFrame(prices, "marca string, modelo string"),
        spark.createDataFrame(risk, "chave_join string, indice_roubo_pct double, sinistro_rate_pct double, data_extracao timestamp"),
        spark.createDataFrame(quotes, QUOTES))


def test_documents(docs):
    uno, ka = (r.asDict(recursive=True) for r in docs.orderBy("chave_join").collect())
    assert (uno["marca"], uno["modelo"]) == ("FIAT", "Uno")
    assert [(v["ano_modelo"], v["combustivel"], [(p["mes"], p["preco"]) for p in v["precos"]]) for v in uno["versoes"]] == [
        (2020, "Flex", [(JAN, 2.0), (FEB, 3.0)]), (2020, None, [(JAN, 4.0)]), (None, "Flex", [(JAN, 5.0)])]
    assert uno["roubo"] == {"indice_roubo_pct": 1.5, "sinistro_rate_pct": None, "data_extracao": NOON}
    assert [tuple(o.values()) for o in uno["ofertas"]] == [("ALFA", 1, 7.0, 3.0), ("ZETA", 2, 10.0, None)]
    assert ka["roubo"] is None and ka["ofertas"] == []


def test_no_price_is_lost_in_documents(spark, sf_small):
    months = jobs.vehicle_documents(spark, sf_small).select(F.sum(F.size(F.flatten("versoes.precos")))).first()[0]
    assert months == jobs.price_history(spark, sf_small).count() > 0


def test_theft_figures_find_their_model(spark):
    history = spark.createDataFrame([("fiat_uno", 1, "G", JAN, 1.0, 1), ("fiat_toro", 1, "G", JAN, 1.0, 1)], HISTORY)
    risk = spark.createDataFrame([("fiat_uno",), ("fiat_torro",), ("fiat_x",)], "chave_join string")
    mapping = [("FIAT", "Uno", "Fiat", "Toro", "MATCH_ALTO"), ("FIAT", "Torro", "Fiat", "Toro", "MATCH_ALTO"), ("FIAT", "X", "Fiat", "Toro", "REVISAR")]
    mapping = spark.createDataFrame(mapping, "susep_marca string, susep_modelo string, fipe_marca string, fipe_modelo string, status string")
    assert sorted(map(tuple, star_schema.risk_models(history, risk, mapping).collect())) == [
        ("fiat_torro", "fiat_toro"), ("fiat_uno", "fiat_uno"), ("fiat_x", "fiat_x")]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_fact_is_counted_once(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    models = jobs.bi_star_schema(spark, root)
    sizes = models.agg(F.count("*"), F.count_distinct("id_modelo"), F.count("marca"), F.sum("precos"), F.sum("roubos"), F.sum("seguros")).first()
    assert sizes[0] == sizes[1] == sizes[2]
    quotes = jobs.silver_quotes(spark, root).where(F.col("chave_join").isNotNull())
    assert tuple(sizes[3:]) == (jobs.price_history(spark, root).count(), jobs.risk_history(spark, root).count(), quotes.count())


def test_spellings_are_counted_before_they_get_keys(docs, capsys):
    capsys.readouterr()
    docs.explain()
    groupings = [line for line in capsys.readouterr().out.splitlines() if "HashAggregate(keys=[" in line and "marca#" in line]
    assert groupings and not any("chave_join" in line for line in groupings)
