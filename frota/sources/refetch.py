"""Which price-service requests a collection must still send or repeat.

The lists that the service has answered name the requests below them: brands,
their models, these models' years, and a price for each year and fuel. Each
level comes from joining the one above with its answered lists.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frota.sources import price_api as api

#: The codes that each endpoint's requests carry, beside that of the reference table.
CODES = {api.BRANDS: [], api.MODELS: ["marca_code"], api.YEARS: ["marca_code", "modelo_code"],
         api.PRICE: ["marca_code", "modelo_code", "ano_code", "fuel_code"]}
REQUEST = ["endpoint", "tabela", *CODES[api.PRICE]]


def attempts(responses: DataFrame) -> DataFrame:
    """For each request: how often it was answered, whether usably, and what was wrong with the latest answer."""
    keyed = api.with_reason(responses).where(F.col("codigo_tipo_veiculo") == 1).select(
        "endpoint", F.col("codigo_tabela_referencia").cast("bigint").alias("tabela"), api.code_text("codigo_marca").alias("marca_code"),
        api.code_text("codigo_modelo").alias("modelo_code"), F.col("ano_modelo").cast("bigint").alias("ano_code"),
        F.col("codigo_tipo_combustivel").cast("bigint").alias("fuel_code"), "reason", F.struct("fetched_at", "response_id").alias("time"))
    return keyed.groupBy(*REQUEST).agg(
        F.count("*").alias("attempts"), F.bool_or(F.col("reason").isNull()).alias("answered"), F.max_by("reason", "time").alias("last_reason"))


def needed_requests(responses: DataFrame) -> DataFrame:
    """Every request that the answered lists call for, once."""
    lists = api.usable(responses)
    named = api.current_reference(responses).select(F.col("codigo").alias("tabela"))
    tables = named.unionByName(responses.select(F.col("codigo_tabela_referencia").cast("bigint").alias("tabela"))).where(F.col("tabela").isNotNull()).distinct()
    brands = api._brands(lists).select("tabela", "marca_code").dropna().distinct()
    models = brands.join(api._models(lists).select("tabela", "marca_code", "modelo_code").dropna().distinct(), ["tabela", "marca_code"])
    years = api._years(lists).select("tabela", *CODES[api.PRICE]).dropna().distinct()
    prices = models.join(years, ["tabela", "marca_code", "modelo_code"])
    levels = [df.withColumn("endpoint", F.lit(e)) for e, df in zip(CODES, (tables, brands, models, prices))]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), reversed(levels)).select(*REQUEST)


def price_refetch_list(responses: DataFrame) -> DataFrame:
    """Needed requests without a usable answer, with the number of attempts and what was wrong with the last.

    What would stand below a list that is missing or unusable is unknown and not listed.
    """
    needed, tried = needed_requests(responses), attempts(responses)
    same = reduce(lambda a, b: a & b, (needed[c].eqNullSafe(tried[c]) for c in REQUEST))
    return (needed.join(tried, same, "left").where(~F.coalesce(tried["answered"], F.lit(False)))
            .select(needed["endpoint"], needed["tabela"].alias("codigo_tabela_referencia"), needed["marca_code"].alias("codigo_marca"),
                    needed["modelo_code"].alias("codigo_modelo"), needed["ano_code"].alias("ano_modelo"),
                    needed["fuel_code"].cast("int").alias("codigo_tipo_combustivel"), F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
                    "last_reason"))
