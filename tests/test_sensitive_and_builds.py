"""Masking, scanning, quality profile and the run-logged builds."""

import datetime as dt
import os

import pytest

from frota.operators import quality, sensitive
from frota.plans import  runlog
from frota.tables import read_table

T = dt.datetime(2024, 5, 6, 7, 8, 9)

# Made-up policyholders (names, tax ids, plates, mails and phones are invented).
HOLDERS = [
    (1, "Ana Teste", "123.456.789-09", "abc-1234", "ana.t@exemplo.invalid", "(11) 91234-5678", "Fiat", "Uno",
     "Placa XYZ 9876, CPF 98765432100, mail b.c@d.invalid, tel (21) 3456-7890.", T),
    (2, "Bruno Teste", "1234", "ABC1D23", None, None, "VW", "Gol", None, T),
    (3, "Caio Teste", None, "def 5678", "c@x.invalid", "(31)99999-0000", "VW", "Gol", "sem dados A1234567B", T),
]
COLS = ("holder_id bigint, nome string, cpf string, placa string, email string, telefone string, marca string, "
        "modelo string, observacao string, created_at timestamp")


def test_mask_rules(spark):
    df = spark.createDataFrame(HOLDERS, COLS)
    got = {r.holder_id: r for r in sensitive.mask_sensitive(df).collect()}
    assert got[1].cpf == "***.***.***-09" and got[1].placa == "ABC****"
    assert got[1].email == "a***@exemplo.invalid" and got[1].telefone == "(**) *****-5678"
    assert got[1].observacao == "Placa [REMOVIDO], CPF [REMOVIDO], mail [REMOVIDO], tel [REMOVIDO]."
    assert got[2].cpf == "***" and got[2].placa == "ABC****" and got[2].email is None
    assert got[3].cpf is None and got[3].placa == "DEF****" and got[3].observacao == "sem dados A1234567B"


def test_masked_notes_scan_clean(spark, sf_small):
    masked = sensitive.mask_sensitive(read_table(spark, sf_small, "policyholders"))
    rows = sensitive.scan_sensitive(masked.select("observacao")).collect()
    assert sum(r.matches for r in rows) == 0


def test_scan_counts(spark):
    df = spark.createDataFrame(HOLDERS, COLS)
    got = {(r.column_name, r.pattern): (r.rows_with_match, r.matches)
           for r in sensitive.scan_sensitive(df).collect()}
    assert got[("observacao", "placa")] == (1, 1)
    assert got[("observacao", "cpf")] == (1, 1)
    assert got[("cpf", "cpf")] == (1, 1)
    assert got[("placa", "placa")] == (3, 3)
    assert got[("telefone", "telefone")] == (2, 2)
    assert got[("observacao", "telefone")] == (1, 1)


def test_quality_report(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), (" ", None), (None, 2)], "s string, n int")
    got = {r.column_name: tuple(r)[2:] for r in quality.quality_report(df, "t").collect()}
    assert got == {"s": (4, 1, 1, 2, 1), "n": (4, 1, 0, 2, 1)}


def job_states(spark, lake):
    return {r.job: (r.status, r.error_message) for r in runlog.run_log(spark.read.parquet(lake.events)).collect()}
