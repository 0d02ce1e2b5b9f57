"""Ownership cost, conversion losses and name pairs, with rows worked out by hand."""

import datetime as dt

from frota.operators import clusters
from frota.plans.losses import conversion_losses
from frota.plans.ownership import ownership_cost

NOW, YEAR_AGO, BETWEEN = dt.date(2025, 12, 1), dt.date(2024, 12, 1), dt.date(2025, 6, 1)


def test_ownership_cost(spark):
    prices = [("a", 2020, "Flex", NOW, 900.0), ("a", 2020, "Flex", YEAR_AGO, 1000.0), ("a", 2020, "Flex", BETWEEN, 5.0),
              ("a", 32000, None, NOW, 2000.0), ("a", 32000, None, YEAR_AGO, 1900.0), ("b", None, None, NOW, 0.0), ("b", None, None, YEAR_AGO, 10.0),
              ("c", 2020, "Flex", NOW, 50.0), ("gone", 2020, "Flex", YEAR_AGO, 50.0)]
    history = spark.createDataFrame(prices, "chave_join string, ano_modelo long, tipo_combustivel string, data_referencia date, preco_medio double")
    stats = spark.createDataFrame([("a", 5.0), ("b", 1.0), ("x", 1.0)], "chave_join string, premio_mensal_medio double")
    assert sorted(map(tuple, ownership_cost(history, stats).collect()), key=str) == [
        ("a", 2020, "Flex", 900.0, 1000.0, 100.0, 60.0, 160.0, 160 / 9),
        ("a", 32000, None, 2000.0, None, None, 60.0, None, None),
        ("b", None, None, 0.0, 10.0, 10.0, 12.0, 22.0, None),
        ("c", 2020, "Flex", 50.0, None, None, None, None, None)]


def test_conversion_losses(spark):
    day = lambda n: dt.datetime(2025, 1, n)
    rows = [("n/d", "março de 2024", "f1", day(2)), ("n/d", "June 2024", "f1", day(1)), ("n/d", None, "f2", day(3)),
            ("R$ 0,00", "  ", "f2", day(3)), ("", "2024-03", "f2", day(4)), ("N/D", "Abril de 2024", "f2", day(4))]
    got = conversion_losses(spark.createDataFrame(rows, "valor string, data_consulta string, origem_arquivo string, data_ingestao timestamp"), "raw_fipe")
    assert sorted(map(tuple, got.collect())) == [
        ("raw_fipe", "data_consulta", "2024-03", 1, 1, day(4), day(4)), ("raw_fipe", "data_consulta", "June 2024", 1, 1, day(1), day(1)),
        ("raw_fipe", "valor", "N/D", 1, 1, day(4), day(4)), ("raw_fipe", "valor", "n/d", 3, 2, day(1), day(3))]
    risk = [("x", "-", "1", "VW - GOL", "f", day(1)), ("ÍNDICE", "EXPOSTOS", "SINISTROS", "Fabricante/Modelo", "f", day(1)), ("1,2", None, "?", None, "f", day(1))]
    got = conversion_losses(spark.createDataFrame(risk, "indice_roubo_percentual string, veiculos_expostos string, numero_sinistros string, "
                                                        "nome_completo string, origem_arquivo string, data_ingestao timestamp"), "raw_susep")
    assert sorted(r.raw_text for r in got.collect()) == ["-", "?", "x"]


def test_scored_names_are_the_links_of_clusters(spark):
    names = [("fipe", "FIAT", "UNO MILLE"), ("susep", "FIAT", "UNO MILLE"), ("seguros", "FIAT", "UNO MILE"), ("fipe", "FIAT", "TORO"), ("fipe", "FIAT", "UNO MILLE"),
             ("fipe", "FORD", "UNO MILLE"), ("susep", "FIAT", ""), ("fipe", "", "KA"), ("susep", "", "KA GL")]
    names = spark.createDataFrame(names, "fonte string, marca_norm string, modelo_chave string")
    pairs = {(r.marca_norm, r.modelo_a, r.modelo_b): r for r in clusters.scored_names(names).collect()}
    assert set(pairs) == {("FIAT", "TORO", "UNO MILE"), ("FIAT", "TORO", "UNO MILLE"), ("FIAT", "UNO MILE", "UNO MILLE"), ("", "KA", "KA GL")}
    close = pairs["FIAT", "UNO MILE", "UNO MILLE"]
    assert close.ligados and close.fontes_a == ["seguros"] and close.fontes_b == ["fipe", "susep"]
    assert not pairs["FIAT", "TORO", "UNO MILLE"].ligados
    together = {(r.marca_norm, r.modelo_chave): r.cluster_id for r in clusters.name_clusters(names.select("marca_norm", "modelo_chave").distinct()).collect()}
    assert all((together[b, x] == together[b, y]) == r.ligados for (b, x, y), r in pairs.items())
