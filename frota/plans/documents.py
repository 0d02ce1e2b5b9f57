"""One nested document per vehicle model, for a public lookup service."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frota.operators.relational import latest_per_key
from frota.plans.analytics import VEHICLE
from frota.plans.silver import vehicle_key


def last_if_null(column: str) -> list[Column]:
    """Sort fields that put NULL after all values."""
    return [F.col(column).isNull().alias(f"no_{column}"), F.col(column).alias(column)]


def vehicle_documents(history: DataFrame, prices: DataFrame, risk: DataFrame, quotes: DataFrame) -> DataFrame:
    """One row per join key of ``history`` with its versions, theft figures and offers.

    ``prices``, ``risk`` and ``quotes`` are the silver tables. A document holds
    one price for each version and month and one offer for each insurer, so it
    stays small however many rows a popular model has: all rows are reduced to
    these before a document is put together.
    """
    names = (prices.where(F.col("marca").isNotNull() & F.col("modelo").isNotNull()).groupBy("marca", "modelo").agg(F.count("*").alias("n"))
             .select(vehicle_key("marca", "modelo").alias("chave_join"), "marca", "modelo", "n"))
    common = latest_per_key(names, ["chave_join"], [("n", "desc"), ("marca", "asc"), ("modelo", "asc")]).drop("n")
    months = F.array_sort(F.collect_list(F.struct(F.col("data_referencia").alias("mes"), F.col("preco_medio").alias("preco"))))
    version = F.struct(*last_if_null("ano_modelo"), *last_if_null("tipo_combustivel"), "precos")
    versions = (history.groupBy(*VEHICLE).agg(months.alias("precos"))
                .groupBy("chave_join").agg(F.array_sort(F.collect_list(version)).alias("versoes"))
                .select("chave_join", F.transform("versoes", lambda v: F.struct(
                    v["ano_modelo"].alias("ano_modelo"), v["tipo_combustivel"].alias("combustivel"), v["precos"].alias("precos"))).alias("versoes")))
    theft = risk.select("chave_join", F.struct("indice_roubo_pct", "sinistro_rate_pct", "data_extracao").alias("roubo"))
    offers = (quotes.where(F.col("chave_join").isNotNull() & F.col("seguradora_padrao").isNotNull())
              .groupBy("chave_join", F.upper("seguradora_padrao").alias("seguradora"))
              .agg(F.count("*").alias("cotacoes"), F.avg("valor_seguro").alias("premio_mensal_medio"), F.avg("franquia_valor").alias("franquia_media"))
              .groupBy("chave_join")
              .agg(F.array_sort(F.collect_list(F.struct("seguradora", "cotacoes", "premio_mensal_medio", "franquia_media"))).alias("ofertas")))
    return (versions.join(common, "chave_join").join(theft, "chave_join", "left").join(offers, "chave_join", "left")
            .select("chave_join", "marca", "modelo", "versoes", "roubo", F.coalesce("ofertas", F.array()).alias("ofertas")))
