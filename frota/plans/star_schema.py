"""The gold data as linked tables for dashboards.

Brands, models and vehicles are dimensions; monthly prices, versions of theft
figures and insurance quotes are facts that refer to them. Ids are hashes of what
they stand for, so a later run gives the same ids, whatever rows are added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frota.functions import text as tx
from frota.operators.relational import latest_per_key
from frota.plans.analytics import VEHICLE
from frota.plans.silver import vehicle_key
from frota.session import materialize

#: Each dimension's id.
IDS = {"marcas": "id_marca", "modelos": "id_modelo", "veiculos": "id_veiculo"}
#: Which tables refer to which dimension.
REFERENCES = [("modelos", "marcas"), ("veiculos", "modelos"), ("precos", "veiculos"), ("roubos", "modelos"), ("seguros", "modelos")]


def model_id(key: str) -> Column:
    return F.xxhash64(key)


def risk_models(history: DataFrame, risk: DataFrame, mapping: DataFrame) -> DataFrame:
    """``(chave_join, chave_modelo)``: the model that each risk key's figures belong to.

    It is the key itself if the catalog has prices for it, else the catalog
    vehicle whose name surely matches, else the key itself.
    """
    priced = history.select(F.col("chave_join").alias("chave_join"), F.lit(True).alias("priced")).distinct()
    matched = (mapping.where(F.col("status") == "MATCH_ALTO")
               .select(vehicle_key("susep_marca", "susep_modelo").alias("chave_join"), vehicle_key("fipe_marca", "fipe_modelo").alias("matched")))
    return (risk.select("chave_join").join(priced, "chave_join", "left").join(matched, "chave_join", "left")
            .select("chave_join", F.when(F.col("priced"), F.col("chave_join")).otherwise(F.coalesce("matched", "chave_join")).alias("chave_modelo")))


def model_names(prices: DataFrame, raw_seguros: DataFrame, risk: DataFrame, owners: DataFrame) -> DataFrame:
    """Each model's brand and name in its most common spelling, from prices if it has any, else from quotes, else from risk rows."""
    # Spellings are counted before they get keys, and rows without month or price drop out by their count: either would
    # otherwise parse the texts of every row once more.
    priced = F.count(F.when(F.col("data_referencia").isNotNull(), F.col("valor_float")))
    own = vehicle_key("marca", "modelo").alias("chave_modelo")
    spelled = lambda rows, source, n: rows.groupBy("marca", "modelo").agg(n.alias("n")).select(own, F.lit(source).alias("fonte"), "marca", "modelo", "n")
    risky = risk.join(owners, "chave_join").groupBy("chave_modelo", "marca", "modelo").agg(F.count("*").alias("n"))
    counted = (spelled(prices, 1, priced).unionByName(spelled(raw_seguros, 2, F.count("*"))).unionByName(risky.withColumn("fonte", F.lit(3)))
               .where(F.col("chave_modelo").isNotNull() & (F.col("n") > 0)))
    return latest_per_key(counted, ["chave_modelo"], [("fonte", "asc"), ("n", "desc"), ("marca", "asc"), ("modelo", "asc")])


def star_schema(history: DataFrame, versions: DataFrame, quotes: DataFrame, prices: DataFrame, risk: DataFrame,
                raw_seguros: DataFrame, mapping: DataFrame) -> dict[str, DataFrame]:
    """The dimension and fact tables by name.

    ``history`` and ``versions`` are the price and risk histories; ``mapping``
    is the name mapping. Every row of the histories and every quote with a key
    is one fact, repeats included. What several tables are made of is stored
    once, without columns that none of them has, so they can be read repeatedly.
    """
    history = materialize(history.select(*VEHICLE, "data_referencia", "preco_medio", "n_rows"))
    owners = materialize(risk_models(history, risk, mapping))
    thefts = materialize(versions.join(owners, "chave_join", "left").withColumn("chave_modelo", F.coalesce("chave_modelo", "chave_join")))
    offers = materialize(quotes.where(F.col("chave_join").isNotNull())
                         .select("chave_join", "seguradora_padrao", "valor_seguro", "franquia_valor", "data_ingestao"))
    facts = {"precos": history.select(F.col("chave_join").alias("chave_modelo")), "roubos": thefts.select("chave_modelo"),
             "seguros": offers.select(F.col("chave_join").alias("chave_modelo"))}
    counted = None
    for name, keys in facts.items():
        part = keys.groupBy("chave_modelo").agg(F.count("*").alias(name))
        counted = part if counted is None else counted.unionByName(part, allowMissingColumns=True)
    counts = counted.groupBy("chave_modelo").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in facts))
    brand = tx.canonical_brand("marca")
    models = (counts.join(model_names(prices, raw_seguros, risk, owners), "chave_modelo", "left")
              .select(model_id("chave_modelo").alias("id_modelo"), F.xxhash64(brand).alias("id_marca"), F.col("chave_modelo").alias("chave_join"),
                      "marca", "modelo", *facts))
    models = materialize(models)  # one row per model, read by two dimensions
    vehicle = F.xxhash64(*VEHICLE).alias("id_veiculo")
    return {
        "marcas": models.select("id_marca", brand.alias("marca")).distinct(),
        "modelos": models,
        "veiculos": materialize(history.select(vehicle, model_id("chave_join").alias("id_modelo"), "ano_modelo", "tipo_combustivel").distinct()),
        "precos": history.select(vehicle, "data_referencia", "preco_medio", "n_rows"),
        "roubos": thefts.select(model_id("chave_modelo").alias("id_modelo"), "valid_from", "valid_to", "indice_roubo_pct", "veiculos_expostos",
                                "sinistros", "is_current"),
        "seguros": offers.select(model_id("chave_join").alias("id_modelo"), "seguradora_padrao", "valor_seguro", "franquia_valor", "data_ingestao"),
    }


def check_references(tables: dict[str, DataFrame]) -> None:
    """Raise an error if an id stands for two rows of a dimension, or a row refers to none."""
    for name, key in IDS.items():
        if not tables[name].groupBy(key).count().where("count > 1").isEmpty():
            raise ValueError(f"{name} has an {key} twice")
    for name, dimension in REFERENCES:
        key = IDS[dimension]
        known = tables[dimension].select(F.col(key).alias(key))
        if not tables[name].select(key).distinct().join(known, key, "left_anti").isEmpty():
            raise ValueError(f"{name} has rows without a row in {dimension}")
