"""Analytical views over the silver and gold layers: price history and
change alerts, quantiles, depreciation, coverage, rankings and quote outliers.

All are aggregates with map-side partial aggregation followed, where a
per-group sequence is needed, by windows over already-aggregated rows (a few
dozen months per vehicle, a few buckets per brand), so no raw group is ever
gathered whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frota.functions import metrics as m
from frota.operators.relational import latest_per_key, nearest_rank_quantiles, order_columns
from frota.plans.silver import RISK_ORDER, SILVER_PRICE_COLUMNS, clean_risk_rows, vehicle_key

VEHICLE = ["chave_join", "ano_modelo", "tipo_combustivel"]


# ------------------------------------------------------------ price history

def price_history(prices: DataFrame) -> DataFrame:
    """Monthly mean price per vehicle version and change from the previous
    observed month (months without rows are skipped, not filled)."""
    # Rows without month or price drop out by their count: a filter before the
    # grouping would parse both texts of every row a second time.
    dated = F.when(F.col("data_referencia").isNotNull(), F.col("valor_float"))
    monthly = (prices
               .where(F.col("marca").isNotNull() & F.col("modelo").isNotNull())
               .select(vehicle_key("marca", "modelo").alias("chave_join"), "ano_modelo",
                       "tipo_combustivel", "data_referencia", "valor_float")
               .groupBy(*VEHICLE, "data_referencia")
               .agg(F.avg(dated).alias("preco_medio"), F.count(dated).alias("n_rows"))
               .where(F.col("n_rows") > 0))
    w = Window.partitionBy(*VEHICLE).orderBy("data_referencia")
    prev = F.lag("preco_medio").over(w)
    return (monthly
            .withColumn("preco_anterior", prev)
            .withColumn("variacao_pct",
                        (F.try_divide(F.col("preco_medio"), F.nullif(F.col("preco_anterior"), F.lit(0.0))) - 1) * 100)
            .select(*VEHICLE, "data_referencia", "preco_medio", "n_rows", "preco_anterior", "variacao_pct"))


def price_change_alerts(history: DataFrame, threshold_pct: float = 10.0) -> DataFrame:
    """Vehicle-months whose mean price moved more than ``threshold_pct``."""
    return (history
            .where(F.col("variacao_pct").isNotNull() & (F.abs("variacao_pct") > threshold_pct))
            .select(*VEHICLE, "data_referencia", "preco_medio", "preco_anterior", "variacao_pct",
                    F.when(F.col("variacao_pct") > 0, "alta").otherwise("queda").alias("direction")))


def price_last_12_months(history: DataFrame) -> DataFrame:
    """Per vehicle, mean prices of the twelve months ending at the latest one,
    newest first; entry i is i months before the latest month."""
    # A month of a vehicle inside the window ending at the global latest
    # month is always among that vehicle's own twelve latest months, so one
    # grouping per vehicle (at most twelve entries each) serves both the
    # global latest month and the output; the subquery reuses its shuffle
    # instead of parsing the prices a second time.
    newest = F.slice(F.sort_array(F.collect_list(F.struct("data_referencia", "preco_medio")), asc=False), 1, 12)
    by_vehicle = history.groupBy(*VEHICLE).agg(newest.alias("_last"))
    latest = by_vehicle.select(F.max(F.col("_last")[0]["data_referencia"])).scalar()

    def months_back(d):
        return F.months_between(F.col("_latest"), d).cast("int")

    by_month = F.map_from_entries(F.transform(
        "_last", lambda e: F.struct(months_back(e["data_referencia"]), e["preco_medio"])))
    precos = F.transform(F.sequence(F.lit(0), F.lit(11)), lambda i: F.try_element_at(F.col("_m"), i))
    return (by_vehicle.withColumn("_latest", latest)
            .where(months_back(F.col("_last")[0]["data_referencia"]) <= 11)
            .select(*VEHICLE, by_month.alias("_m"))
            .select(*VEHICLE, precos.alias("precos")))


# ---------------------------------------------------------------- quantiles

def brand_price_quantiles(prices: DataFrame) -> DataFrame:
    """Exact nearest-rank quartiles of price per brand and reference month."""
    base = prices.where(F.col("valor_float").isNotNull() & F.col("data_referencia").isNotNull())
    return nearest_rank_quantiles(base, ["marca", "data_referencia"], "valor_float",
                                  [0.25, 0.5, 0.75], ["p25", "p50", "p75"])


def brand_price_quantiles_approx(prices: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles from the mergeable percentile sketch (rank error <= n/accuracy)."""
    base = prices.where(F.col("valor_float").isNotNull() & F.col("data_referencia").isNotNull())
    q = F.percentile_approx("valor_float", [0.25, 0.5, 0.75], accuracy)
    return (base.groupBy("marca", "data_referencia")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("marca", "data_referencia", "n",
                    F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75")))


def approx_distinct_vehicles(prices: DataFrame, rsd: float = 0.007) -> DataFrame:
    """Rows and HyperLogLog++ estimate of distinct vehicle versions per month.

    rsd 0.007 selects 2^15 registers: the standard error is about 0.57 %, so an
    error above 2 % takes 3.5 standard errors.
    """
    base = (prices.where(F.col("data_referencia").isNotNull())
            .select("data_referencia", vehicle_key("marca", "modelo").alias("chave_join"),
                    "ano_modelo", "tipo_combustivel")
            .where(F.col("chave_join").isNotNull()))
    return (base.groupBy("data_referencia")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct(F.struct("chave_join", "ano_modelo", "tipo_combustivel"), rsd)
                 .alias("vehicles")))


# ------------------------------------------------------------- depreciation

def _aged(view: DataFrame) -> DataFrame:
    age = F.when(F.col("ano_modelo") == 32000, F.lit(0)).otherwise(
        F.year("fipe_data_ref") - F.col("ano_modelo")).cast("int")
    return (view.where(F.col("ano_modelo").isNotNull())
            .select("marca", age.alias("age"), "valor_fipe")
            .where(F.col("age") >= 0))


def depreciation_by_age(view: DataFrame) -> DataFrame:
    """Mean latest-month price by brand and vehicle age, relative to age 0."""
    agg = _aged(view).groupBy("marca", "age").agg(
        F.count(F.lit(1)).alias("n"), F.avg("valor_fipe").alias("preco_medio"))
    age0 = F.max(F.when(F.col("age") == 0, F.col("preco_medio"))).over(Window.partitionBy("marca"))
    return agg.select("marca", "age", "n", "preco_medio",
                      F.try_divide(F.col("preco_medio"), age0).alias("ratio_to_age0"))


def depreciation_curve_fit(view: DataFrame) -> DataFrame:
    """Per brand, least squares of ln(price) on age; yearly loss of value."""
    rows = _aged(view).where(F.col("valor_fipe") > 0).select(
        "marca", F.col("age").cast("double").alias("x"), F.ln("valor_fipe").alias("y"))
    fit = rows.groupBy("marca").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("x").alias("_ages"),
        F.regr_intercept("y", "x").alias("a"),
        F.regr_slope("y", "x").alias("b"),
        F.regr_r2("y", "x").alias("r2"))
    return (fit.where(F.col("_ages") >= 3)
            .select("marca", "n", "a", "b", "r2", ((1 - F.exp("b")) * 100).alias("annual_loss_pct")))


# --------------------------------------------------------------- gold views

def brand_summary_360(view: DataFrame) -> DataFrame:
    """Per brand of the latest month: rows, keys, means and bucket counts.

    A join key has exactly one risk bucket (risk is joined by key), so the
    distinct keys per brand are the sum of distinct keys per (brand, bucket),
    and one two-level aggregate gives every figure.
    """
    ratio = "premio_anual_vs_valor_pct"
    lvl1 = view.groupBy("marca", "risco_bucket").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("chave_join").alias("keys"),
        F.sum("valor_fipe").alias("sv"), F.count("valor_fipe").alias("cv"),
        F.sum("indice_roubo_pct").alias("si"), F.count("indice_roubo_pct").alias("ci"),
        F.sum(ratio).alias("sp"), F.count(ratio).alias("cp"))
    return lvl1.groupBy("marca").agg(
        F.sum("rows").alias("rows"),
        F.sum("keys").alias("keys"),
        F.try_divide(F.sum("sv"), F.sum("cv")).alias("valor_medio"),
        F.try_divide(F.sum("si"), F.sum("ci")).alias("indice_medio"),
        F.try_divide(F.sum("sp"), F.sum("cp")).alias("premio_pct_medio"),
        F.map_from_entries(F.collect_list(F.struct("risco_bucket", "rows"))).alias("buckets"))


PTV_COLUMNS = ["chave_join", "ano_modelo", "combustivel", "valor_fipe", "premio_anual_vs_valor_pct",
               "risco_bucket"]


def premium_to_value_ranking(view: DataFrame, k: int = 100) -> DataFrame:
    """Top ``k`` distinct latest-month vehicles by premium-to-value ratio."""
    order = order_columns([("premio_anual_vs_valor_pct", "desc"), ("chave_join", "asc"),
                           ("ano_modelo", "asc"), ("combustivel", "asc"), ("valor_fipe", "asc")])
    top = (view.where(F.col("premio_anual_vs_valor_pct").isNotNull())
           .select(*PTV_COLUMNS).distinct()
           .orderBy(*order).limit(k))
    pos = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(pos.alias("position"), *PTV_COLUMNS)


def key_coverage(view: DataFrame, prices: DataFrame, risk: DataFrame, stats: DataFrame) -> DataFrame:
    """Per brand, distinct latest-month price keys found in risk, quotes, both."""
    risk_keys = risk.select("chave_join", F.lit(1).alias("_r"))
    quote_keys = stats.select("chave_join", F.lit(1).alias("_q"))
    keys = (view.select("marca", "chave_join").distinct()
            .join(risk_keys, "chave_join", "left")
            .join(quote_keys, "chave_join", "left"))
    has = F.col("chave_join").isNotNull()
    r = has & F.col("_r").isNotNull()
    q = has & F.col("_q").isNotNull()
    price_keys = prices.select(vehicle_key("marca", "modelo").alias("chave_join")).where(
        F.col("chave_join").isNotNull()).distinct()
    unmatched = (risk.select("chave_join").join(price_keys, "chave_join", "left_anti")
                 .select(F.count(F.lit(1))).scalar())
    return keys.groupBy("marca").agg(
        F.count_if(has).alias("price_keys"),
        F.count_if(r).alias("with_risk"),
        F.count_if(q).alias("with_quotes"),
        F.count_if(r & q).alias("with_both"),
    ).select("*", unmatched.alias("unmatched_risk_keys"))


# ---------------------------------------------------------------- risk views

def theft_risk_top_models(risk: DataFrame, k: int = 10) -> DataFrame:
    """Models ranked by theft index within each brand (rank with gaps)."""
    w = Window.partitionBy("marca").orderBy(F.col("indice_roubo_pct").desc())
    ranked = (risk.where(F.col("indice_roubo_pct").isNotNull())
              .withColumn("rank", F.rank().over(w).cast("int"))
              .where(F.col("rank") <= k))
    return ranked.select("marca", "rank", "modelo", "chave_join", "indice_roubo_pct",
                         "veiculos_expostos", "sinistro_rate_pct")


def risk_history(raw_susep: DataFrame) -> DataFrame:
    """Validity intervals of each vehicle's theft figures across snapshots.

    One row per (key, extraction time) by the silver tie rules; consecutive
    rows with equal figures (NULL equal to NULL) merge into one version.
    """
    rows = clean_risk_rows(raw_susep.where(F.col("data_extracao").isNotNull()))
    snap = latest_per_key(rows, ["chave_join", "data_extracao"], RISK_ORDER[1:])
    w = Window.partitionBy("chave_join").orderBy("data_extracao")
    figs = ["indice_roubo_pct", "veiculos_expostos", "sinistros"]
    same = None
    for f in figs:
        eq = F.col(f).eqNullSafe(F.lag(f).over(w))
        same = eq if same is None else same & eq
    starts = snap.withColumn("_new", F.when(F.lag("data_extracao").over(w).isNull(), True)
                             .otherwise(~same))
    versions = starts.where("_new")
    wv = Window.partitionBy("chave_join").orderBy("data_extracao")
    nxt = F.lead("data_extracao").over(wv)
    return versions.select(
        "chave_join",
        F.col("data_extracao").alias("valid_from"),
        nxt.alias("valid_to"),
        "indice_roubo_pct", "veiculos_expostos", "sinistros",
        nxt.isNull().alias("is_current"))


# --------------------------------------------------------------- quote views

def insurer_market_share(quotes: DataFrame) -> DataFrame:
    """Quotes, vehicles and mean premium per insurer and month, with share."""
    base = (quotes.where(F.col("seguradora_padrao").isNotNull() & F.col("data_cotacao").isNotNull())
            .select(F.upper("seguradora_padrao").alias("seguradora"),
                    F.trunc(F.to_date("data_cotacao"), "month").alias("mes"),
                    "chave_join", "valor_seguro"))
    agg = base.groupBy("seguradora", "mes").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.count_distinct("chave_join").alias("vehicles"),
        F.avg("valor_seguro").alias("premio_medio"))
    month_total = F.sum("quotes").over(Window.partitionBy("mes"))
    return agg.select("*", (F.col("quotes") / month_total * 100).alias("share_pct"))


def quote_outliers(quotes: DataFrame, factor: float = 3.0) -> DataFrame:
    """Quotes whose premium is above factor x or below 1/factor x the median
    premium of the same vehicle (exact median, even counts averaged)."""
    base = quotes.where(F.col("chave_join").isNotNull() & F.col("valor_seguro").isNotNull())
    med = base.groupBy("chave_join").agg(F.median("valor_seguro").alias("mediana"))
    joined = base.join(med.where(F.col("mediana") != 0), "chave_join")
    v, md = F.col("valor_seguro"), F.col("mediana")
    return (joined.where((v > md * factor) | (v < md / factor))
            .select("chave_join", "seguradora_padrao", "valor_seguro", "mediana",
                    (v / md).alias("ratio"), "data_ingestao"))


# ------------------------------------------------------------- price layers

def silver_prices_dedup(prices: DataFrame) -> DataFrame:
    """One row per vehicle, model year, fuel and month from the latest load."""
    order = [("data_ingestao", "desc"), ("origem_arquivo", "desc"), ("valor_float", "desc"),
             ("mes_extenso", "asc"), ("modelo_slug", "asc")]
    keys = ["marca", "modelo", "ano_modelo", "tipo_combustivel", "data_referencia"]
    return latest_per_key(prices, keys, order).select(*SILVER_PRICE_COLUMNS)


def late_arrivals(prices: DataFrame, max_days: int = 31) -> DataFrame:
    """Files holding rows loaded more than ``max_days`` after their month's end."""
    lag = F.datediff(F.to_date("data_ingestao"), F.last_day("data_referencia"))
    late = (prices.where(F.col("data_referencia").isNotNull())
            .select("origem_arquivo", "data_referencia", lag.alias("_lag"))
            .where(F.col("_lag") > max_days))
    return late.groupBy("origem_arquivo").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("data_referencia").alias("first_ref"),
        F.max("_lag").cast("int").alias("max_lag_days"))
