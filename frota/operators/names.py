"""Name audits: raw brand spellings with their canonical brand, and the
brand/model split of raw risk name cells with the model's matching key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frota.functions import text as tx


def brand_alias_audit(sources: dict[str, DataFrame], column: str = "marca") -> DataFrame:
    """Per source and raw brand text (NULL included): row count, normalised
    and canonical brand. Rows are counted first, so each distinct spelling is
    normalised once."""
    counted = None
    for name, df in sources.items():
        part = df.groupBy(F.col(column).alias("marca_raw")).agg(F.count(F.lit(1)).alias("rows")) \
            .select(F.lit(name).alias("source"), "marca_raw", "rows")
        counted = part if counted is None else counted.unionByName(part)
    return counted.select(
        "source", "marca_raw",
        tx.normalize_text("marca_raw").alias("marca_norm"),
        tx.canonical_brand("marca_raw").alias("marca_canonica"),
        "rows")


def risk_name_split(raw_susep: DataFrame) -> DataFrame:
    """Brand, model and model key of every distinct non-NULL name cell."""
    names = raw_susep.select("nome_completo").where(F.col("nome_completo").isNotNull()).distinct()
    parts = names.select("nome_completo", tx.split_brand_model("nome_completo").alias("_s"))
    return parts.select(
        "nome_completo",
        F.col("_s.marca").alias("marca_split"),
        F.col("_s.modelo").alias("modelo_split"),
        tx.model_key(F.col("_s.modelo")).alias("modelo_chave"))
