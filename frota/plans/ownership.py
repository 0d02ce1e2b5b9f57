"""What owning a vehicle costs per year: loss of value plus insurance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frota.plans.analytics import VEHICLE

ZERO_KM = 32000  # model year of a new car, which was another car a year ago


def ownership_cost(history: DataFrame, stats: DataFrame) -> DataFrame:
    """One row for each vehicle priced in the latest month of ``history``; an incomplete cost is NULL.

    ``stats`` holds the quote statistics of each join key.
    """
    latest = history.select(F.max("data_referencia")).scalar()
    months_ago = F.months_between(latest, F.col("data_referencia"))
    price_then = lambda months: F.max(F.when(months_ago == months, F.col("preco_medio")))
    vehicles = (history.where(months_ago.isin(0, 12)).groupBy(*VEHICLE)
                .agg(price_then(0).alias("preco"), price_then(12).alias("_antes")).where(F.col("preco").isNotNull())
                .withColumn("preco_ano_antes", F.when(~F.col("ano_modelo").eqNullSafe(ZERO_KM), F.col("_antes"))))
    premiums = stats.select("chave_join", (F.col("premio_mensal_medio") * 12).alias("premio_anual"))
    loss = F.col("preco_ano_antes") - F.col("preco")
    cost = loss + F.col("premio_anual")
    return vehicles.join(premiums, "chave_join", "left").select(
        *VEHICLE, "preco", "preco_ano_antes", loss.alias("perda_valor"), "premio_anual", cost.alias("custo_anual"),
        (F.try_divide(cost, F.nullif("preco", F.lit(0.0))) * 100).alias("custo_pct"))
