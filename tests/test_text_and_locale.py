"""Normalisation, parsing and bucket rules on hand-written values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from frota.functions import locale_br as br
from frota.functions import metrics as m
from frota.functions import text as tx


def one(spark, col, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(col(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("raw,norm,canon", [
    ("vw", "VW", "VOLKSWAGEN"),
    ("VW.", "VW", "VOLKSWAGEN"),
    ("Citroën", "CITROEN", "CITROEN"),
    ("VW - VOLKSWAGEN", "VW VOLKSWAGEN", "VW VOLKSWAGEN"),
    ("Mercedes-Benz", "MERCEDES BENZ", "MERCEDES-BENZ"),
    ("  gm ", "GM", "CHEVROLET"),
    (None, "", ""),
    ("Señor\tAçaí", "SENOR ACAI", "SENOR ACAI"),
])
def test_brand_normalisation(spark, raw, norm, canon):
    assert one(spark, tx.normalize_text, raw) == norm
    assert one(spark, tx.canonical_brand, raw) == canon


def test_model_key_drops_stop_tokens_keeps_order(spark):
    assert one(spark, tx.model_key, "Gol 1.0 16V Flex  Turbo Gol") == "GOL 1 0 GOL"


@pytest.mark.parametrize("raw,brand,model", [
    ("GM - Onix - LT", "GM", "ONIX - LT"),
    ("LAND ROVER DISCOVERY 3.0", "LAND ROVER", "DISCOVERY 3.0"),
    ("MERCEDES-BENZ C 180", "MERCEDES BENZ", "C 180"),
    ("AGRALE CAMINHOES X 1", "AGRALE CAMINHOES", "X 1"),
    ("FIAT", "FIAT", ""),
    ("fiat  uno   mille", "FIAT", "UNO MILLE"),
    (None, None, None),
])
def test_split_brand_model(spark, raw, brand, model):
    df = spark.createDataFrame([(raw,)], "v string").select(tx.split_brand_model("v").alias("s"))
    r = df.first()["s"]
    assert (r["marca"], r["modelo"]) == (brand, model)


def test_join_key(spark):
    df = spark.createDataFrame([("Fiat", "Uno 1.0"), ("FIAT", "UNO 1.0"), ("Citroën", "C3 Ação"), (None, "x")],
                               "a string, b string")
    got = [r[0] for r in df.select(tx.join_key("a", "b")).collect()]
    assert got == ["fiat_uno_1_0", "fiat_uno_1_0", "citroen_c3_acao", None]


def test_model_slug(spark):
    assert one(spark, tx.model_slug, "Uno 1.0 (Fire)") == "uno_1_0__fire_"


@pytest.mark.parametrize("raw,value", [
    ("R$ 45.000,00", 45000.0), ("n/d", None), ("R$ 0,00", 0.0), ("45.000,00", 45000.0),
    ("R$ 1.234,56", 1234.56), (None, None), ("Isento", None),
])
def test_parse_brl(spark, raw, value):
    assert one(spark, br.parse_brl, raw) == value


@pytest.mark.parametrize("raw,value", [
    ("1,25", 1.25), ("2.675", 2675.0), ("0,00 %", 0.0), ("-", None), ("", None), (None, None), ("1.141", 1141.0),
])
def test_parse_br_number(spark, raw, value):
    assert one(spark, br.parse_br_number, raw) == value


@pytest.mark.parametrize("raw,date", [
    ("março de 2024", dt.date(2024, 3, 1)), ("Março de 2024 ", dt.date(2024, 3, 1)),
    ("dezembro de 2025", dt.date(2025, 12, 1)), ("March 2024", None), ("2024-03", None), (None, None),
])
def test_reference_month(spark, raw, date):
    df = spark.createDataFrame([(raw,)], "v string")
    got = df.select(br.first_of_month(br.year_digits("v"), br.month_number(br.month_word("v")))).first()[0]
    assert got == date


@pytest.mark.parametrize("index,rate,bucket", [
    (None, None, "desconhecido"), (0.5, None, "muito baixo"), (None, 1.5, "baixo"), (2.0, 9.0, "médio"),
    (7.99, None, "alto"), (8.0, None, "muito alto"),
])
def test_risk_bucket(spark, index, rate, bucket):
    df = spark.createDataFrame([(index, rate)], "i double, r double")
    assert df.select(m.risk_bucket("i", "r")).first()[0] == bucket


def test_claim_rate_and_ratio_guard_zero(spark):
    df = spark.createDataFrame([(3.0, 0.0), (3.0, 150.0)], "c double, e double")
    assert [r[0] for r in df.select(m.claim_rate_pct("c", "e")).collect()] == [None, 2.0]
    assert df.select(m.premium_to_value_pct("c", "e")).collect()[0][0] is None


def test_normalisation_is_idempotent(spark):
    names = ["VW.", "Citroën C4", "  mercedes - benz ", "ALFA-ROMEO 147", "Ñandú 2.0"]
    df = spark.createDataFrame([(n,) for n in names], "v string")
    once = df.select(tx.normalize_text("v").alias("v"))
    twice = once.select(tx.normalize_text("v").alias("v"))
    assert once.collect() == twice.collect()
    keyed = df.select(tx.join_key("v").alias("v"))
    assert keyed.collect() == keyed.select(tx.join_key("v").alias("v")).collect()
