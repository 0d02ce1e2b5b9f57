"""Silver layer: typed, cleaned and keyed rows of each source.

Each builder is a single projection (plus, for risk, a newest-row-per-key
aggregate), so Catalyst fuses it into one whole-stage-codegen span over the
scan and prunes the Parquet read to the columns used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frota.functions import locale_br as br
from frota.functions import metrics as m
from frota.functions import text as tx
from frota.operators.relational import latest_per_key

SILVER_PRICE_COLUMNS = [
    "marca", "modelo", "modelo_slug", "ano_modelo", "tipo_combustivel", "valor_float",
    "mes_extenso", "ano_referencia", "mes_referencia", "data_referencia",
    "origem_arquivo", "data_ingestao",
]

SILVER_RISK_COLUMNS = [
    "marca", "modelo", "chave_join", "indice_roubo_pct", "veiculos_expostos", "sinistros",
    "sinistro_rate_pct", "data_extracao",
]


def silver_prices(raw_fipe: DataFrame) -> DataFrame:
    """Type bronze price rows: numeric price, model slug and reference month.

    One row per input row (repeats kept). The month comes from the first run
    of Unicode letters of ``data_consulta`` (so 'março' parses) and the first
    four-digit run; non-Portuguese or ISO month texts give no date.
    """
    mes = br.month_word("data_consulta")
    ano_ref = br.year_digits("data_consulta")
    mes_num = br.month_number(mes)
    return raw_fipe.select(
        F.col("marca"),
        F.col("modelo"),
        tx.model_slug("modelo").alias("modelo_slug"),
        F.col("ano").cast("bigint").alias("ano_modelo"),
        F.col("combustivel").alias("tipo_combustivel"),
        br.parse_brl("valor").alias("valor_float"),
        mes.alias("mes_extenso"),
        ano_ref.alias("ano_referencia"),
        mes_num.alias("mes_referencia"),
        br.first_of_month(ano_ref, mes_num).alias("data_referencia"),
        F.col("origem_arquivo"),
        F.col("data_ingestao").cast("timestamp_ntz").alias("data_ingestao"),
    )


def vehicle_key(brand, model) -> Column:
    """The vehicle join key of a brand and a model (NULL if either is NULL)."""
    return tx.join_key(brand, model)


def clean_risk_rows(raw_susep: DataFrame, run_ts=None) -> DataFrame:
    """Bronze risk rows cleaned and keyed, before the newest-row choice.

    Stray header lines (name cell starting with FABRICANTE) are dropped; the
    brand falls back to the name cell's first word and the model to the rest;
    numbers are parsed once from their pt-BR text; a NULL extraction time
    becomes ``run_ts`` (default: the newest load time of the input).
    """
    if run_ts is None:
        run_ts_col = raw_susep.select(F.max("data_ingestao")).scalar()
    elif isinstance(run_ts, Column):
        run_ts_col = run_ts
    else:
        run_ts_col = F.lit(run_ts).cast("timestamp")
    if "nome_completo" not in raw_susep.columns:  # files with brand and model in columns of their own
        raw_susep = raw_susep.withColumn("nome_completo", F.lit(None).cast("string"))
    nome = tx.squash_ws(F.col("nome_completo"))
    first_word = F.substring_index(nome, " ", 1)
    rest = F.when(F.instr(nome, " ") > 0, F.substring(nome, F.instr(nome, " ") + 1, 1 << 30)).otherwise(F.lit(""))
    brand = tx.clean_name(F.coalesce(F.col("marca"), first_word), upper=True)
    model = tx.clean_name(F.coalesce(F.col("modelo_susep"), rest))
    header_line = F.upper(F.col("nome_completo")).startswith("FABRICANTE")
    types = dict(raw_susep.dtypes)
    indice, expostos, sinistros = (
        br.parse_br_number(c) if types[c] == "string" else F.col(c).cast("double")
        for c in ("indice_roubo_percentual", "veiculos_expostos", "numero_sinistros"))
    cleaned = (
        raw_susep
        .where(F.col("nome_completo").isNull() | ~header_line)
        .select(
            brand.alias("marca"),
            model.alias("modelo"),
            indice.alias("indice_roubo_pct"),
            expostos.alias("veiculos_expostos"),
            sinistros.alias("sinistros"),
            F.coalesce(F.col("data_extracao"), run_ts_col).alias("data_extracao"),
        )
        .where((F.coalesce(F.col("marca"), F.lit("")) != "") & (F.coalesce(F.col("modelo"), F.lit("")) != ""))
    )
    return cleaned.select(
        "marca", "modelo",
        vehicle_key("marca", "modelo").alias("chave_join"),
        "indice_roubo_pct", "veiculos_expostos", "sinistros",
        m.claim_rate_pct("sinistros", "veiculos_expostos").alias("sinistro_rate_pct"),
        "data_extracao",
    )


# Newest-row order of silver risk: newest extraction, then greater index,
# exposure and claims (NULL last), then smaller brand and model.
RISK_ORDER = [
    ("data_extracao", "desc"), ("indice_roubo_pct", "desc"), ("veiculos_expostos", "desc"),
    ("sinistros", "desc"), ("marca", "asc"), ("modelo", "asc"),
]


def silver_risk(raw_susep: DataFrame, run_ts=None) -> DataFrame:
    """Clean risk rows and keep the newest row per join key."""
    cleaned = clean_risk_rows(raw_susep, run_ts)
    return latest_per_key(cleaned, ["chave_join"], RISK_ORDER).select(*SILVER_RISK_COLUMNS)


def silver_quotes(raw_seguros: DataFrame, keep_quote_time: bool = False) -> DataFrame:
    """Type bronze quote rows: tidy insurer, numeric premium and deductible, key."""
    insurer = tx.clean_name("seguradora")
    cols = [
        F.col("marca"),
        vehicle_key("marca", "modelo").alias("chave_join"),
        F.nullif(insurer, F.lit("")).alias("seguradora_padrao"),
        br.parse_brl("valor_seguro").alias("valor_seguro"),
        br.parse_brl("franquia").alias("franquia_valor"),
        F.col("data_ingestao"),
    ]
    if keep_quote_time:
        cols.append(F.col("data_cotacao"))
    return raw_seguros.select(*cols)


def quote_stats(quotes: DataFrame) -> DataFrame:
    """Five insurance statistics per vehicle join key.

    One aggregate with map-side partial aggregation, so a vehicle holding a
    large share of the quotes is reduced on each task before the shuffle.
    """
    return (
        quotes.where(F.col("chave_join").isNotNull())
        .groupBy("chave_join")
        .agg(
            F.count_distinct(F.lower("seguradora_padrao")).alias("qtd_seguradoras"),
            F.avg("valor_seguro").alias("premio_mensal_medio"),
            F.stddev_samp("valor_seguro").alias("premio_mensal_dp"),
            F.avg("franquia_valor").alias("franquia_media"),
            F.max("data_ingestao").alias("seg_ult_extracao"),
        )
    )
