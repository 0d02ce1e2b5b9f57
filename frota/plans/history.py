"""The vehicle view of every reference month, as it stood at the month's end."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frota.functions import metrics as m
from frota.plans.analytics import VEHICLE


def month_of(time: str) -> Column:
    return F.trunc(F.to_date(time), "month")


def with_known(history: DataFrame, versions: DataFrame, quotes: DataFrame) -> DataFrame:
    """Rows of ``history`` with the newest risk version and the mean premium up to their month's end.

    Nothing that happens within a month tells two of its days apart here, so
    each key's versions and premiums are first reduced to one row a month. The
    running choice then passes over these and the key's prices, however many
    quotes a popular vehicle has. Prices are read once, not again for a join.
    """
    risk = (versions.where(F.col("chave_join").isNotNull())
            .groupBy("chave_join", month_of("valid_from").alias("data_referencia")).agg(
        F.max_by(F.struct("indice_roubo_pct", "veiculos_expostos", "sinistros"), "valid_from").alias("risco")))
    premiums = (quotes.where(F.col("chave_join").isNotNull() & F.col("valor_seguro").isNotNull())
                .groupBy("chave_join", month_of("data_ingestao").alias("data_referencia"))
                .agg(F.sum("valor_seguro").alias("premios"), F.count("*").alias("cotacoes")))
    priced = history.select(*VEHICLE, "data_referencia", "preco_medio", F.lit(True).alias("priced"))
    rows = priced.unionByName(risk, allowMissingColumns=True).unionByName(premiums, allowMissingColumns=True)
    # A range takes in all rows of the month, in whatever order they come.
    so_far = Window.partitionBy("chave_join").orderBy("data_referencia").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (rows.select(*VEHICLE, "data_referencia", "preco_medio", "priced",
                        F.last("risco", ignorenulls=True).over(so_far).alias("risco"),
                        F.try_divide(F.sum("premios").over(so_far), F.sum("cotacoes").over(so_far)).alias("premio_mensal_medio"))
            .where("priced").drop("priced"))


def vehicle_360_history(history: DataFrame, versions: DataFrame, quotes: DataFrame) -> DataFrame:
    """One row per vehicle and month of ``history`` with the risk and mean premium known at the month's end.

    ``versions`` is the risk history, ``quotes`` the silver quotes. What was
    extracted or loaded later than a month never changes its rows.
    """
    joined = with_known(history, versions, quotes)
    rate = m.claim_rate_pct("risco.sinistros", "risco.veiculos_expostos")
    return joined.select(
        *VEHICLE, "data_referencia", "preco_medio", F.col("risco.indice_roubo_pct").alias("indice_roubo_pct"), rate.alias("sinistro_rate_pct"),
        "premio_mensal_medio", m.premium_to_value_pct("premio_mensal_medio", "preco_medio").alias("premio_anual_vs_valor_pct"),
        m.risk_bucket("risco.indice_roubo_pct", rate).alias("risco_bucket"))
