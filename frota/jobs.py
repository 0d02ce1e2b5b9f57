"""Named jobs over a data folder: each takes ``(spark, root)`` and returns the
job's result DataFrame, reading the landed tables of ``root`` and composing the
layer builders and operators. Nothing is collected; Spark runs the plan when
the caller acts on it.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frota.functions import text as tx
from frota.operators import clusters, matching, names, ngram, pseudonyms, quality, sensitive
from frota.plans import (alternatives, analytics, build, documents, forecast, gold, history, incremental, losses, ownership,
                         price_index, runlog, silver, star_schema)
from frota.sources import landed_csv, price_api, refetch, risk_pages
from frota.session import materialize
from frota.streaming import streams
from frota.tables import read_table, table_path


# ---------------------------------------------------------------- silver ---

def silver_prices(spark: SparkSession, root: str) -> DataFrame:
    """Typed price rows: numeric price, model slug and reference month."""
    return silver.silver_prices(read_table(spark, root, "raw_fipe"))


def silver_risk(spark: SparkSession, root: str) -> DataFrame:
    """Clean risk rows with claim rate and join key, newest row per key."""
    return silver.silver_risk(read_table(spark, root, "raw_susep"))


def silver_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Typed quote rows: tidy insurer, numeric premium and deductible, key."""
    return silver.silver_quotes(read_table(spark, root, "raw_seguros"))


def quote_stats(spark: SparkSession, root: str) -> DataFrame:
    """Insurers, premium mean and spread, mean deductible, last load per key."""
    return silver.quote_stats(silver_quotes(spark, root))


# ------------------------------------------------------------------ gold ---

def vehicle_360(spark: SparkSession, root: str) -> DataFrame:
    """Latest-month priced vehicles with theft risk and insurance statistics."""
    return gold.vehicle_360(silver_prices(spark, root), silver_risk(spark, root),
                            quote_stats(spark, root))


def _view(spark: SparkSession, root: str) -> DataFrame:
    return vehicle_360(spark, root)


def vehicle_360_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The vehicle view after one whole run from responses, pages and landed files, into a lake folder of its own."""
    responses, pages, landed = _responses(spark, root), read_table(spark, root, "risk_pages"), _landed(spark, root)
    times = [responses.select(F.max("fetched_at").alias("t")), pages.select(F.max("fetched_at")), landed.select(F.max("modified_at"))]
    run_ts = times[0].union(times[1]).union(times[2]).select(F.max("t")).first()[0]
    lake = build.Lake(streams.fresh_folder(spark, "lake"))
    build.refresh_vehicle_view(spark, lake, responses, pages, landed, run_ts)
    return lake.read(spark, "gold", "veiculos_360")


def vehicle_documents(spark: SparkSession, root: str) -> DataFrame:
    """One nested document per vehicle model with prices, theft figures and offers."""
    prices = silver_prices(spark, root)
    return documents.vehicle_documents(analytics.price_history(prices), prices, silver_risk(spark, root), silver_quotes(spark, root))


def bi_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """The model dimension of the dashboard tables, which are published to a lake folder of their own."""
    prices, risk = silver_prices(spark, root), materialize(silver_risk(spark, root).select("chave_join", "marca", "modelo"))
    tables = star_schema.star_schema(
        analytics.price_history(prices), risk_history(spark, root), silver_quotes(spark, root), prices, risk,
        read_table(spark, root, "raw_seguros"), matching.name_mapping(risk, prices))
    lake = build.Lake(streams.fresh_folder(spark, "lake"))
    build.build_star_schema(spark, lake, tables)
    return lake.read(spark, "gold", "estrela_modelos").drop("id_marca")


# ------------------------------------------------------------- analytics ---

def price_history(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean price per vehicle version and change from the prior month."""
    return analytics.price_history(silver_prices(spark, root))


def price_change_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Vehicle-months whose mean price moved more than 10 %."""
    return analytics.price_change_alerts(price_history(spark, root))


def price_last_12_months(spark: SparkSession, root: str) -> DataFrame:
    """Twelve latest monthly mean prices per vehicle, side by side."""
    return analytics.price_last_12_months(price_history(spark, root))


def price_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each vehicle's prices in the three months after the latest known one, by its straight trend."""
    return forecast.price_forecast(price_history(spark, root))


def price_forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How far the forecasts of each past month would have missed."""
    return forecast.price_forecast_backtest(price_history(spark, root))


def vehicle_360_history(spark: SparkSession, root: str) -> DataFrame:
    """The vehicle view of every reference month, as it stood at the month's end."""
    return history.vehicle_360_history(price_history(spark, root), risk_history(spark, root), silver_quotes(spark, root))


def ownership_cost(spark: SparkSession, root: str) -> DataFrame:
    """Yearly loss of value plus insurance of each vehicle priced in the latest month."""
    return ownership.ownership_cost(price_history(spark, root), quote_stats(spark, root))


def safer_alternatives(spark: SparkSession, root: str) -> DataFrame:
    """Similarly priced models with less theft, for each vehicle of the latest month."""
    return alternatives.safer_alternatives(vehicle_360(spark, root))


def brand_price_index(spark: SparkSession, root: str) -> DataFrame:
    """Monthly price index per brand that follows the same vehicles."""
    return price_index.brand_price_index(silver_prices(spark, root))


def brand_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact nearest-rank price quartiles per brand and month."""
    return analytics.brand_price_quantiles(silver_prices(spark, root))


def brand_price_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based price quartiles per brand and month."""
    return analytics.brand_price_quantiles_approx(silver_prices(spark, root))


def approx_distinct_vehicles(spark: SparkSession, root: str) -> DataFrame:
    """Rows and estimated distinct vehicle versions priced per month."""
    return analytics.approx_distinct_vehicles(silver_prices(spark, root))


def depreciation_by_age(spark: SparkSession, root: str) -> DataFrame:
    """Mean latest-month price by brand and age, relative to new vehicles."""
    return analytics.depreciation_by_age(_view(spark, root))


def depreciation_curve_fit(spark: SparkSession, root: str) -> DataFrame:
    """Exponential depreciation fit per brand with the yearly loss of value."""
    return analytics.depreciation_curve_fit(_view(spark, root))


def brand_summary_360(spark: SparkSession, root: str) -> DataFrame:
    """Per brand of the latest month: counts, means and risk-bucket counts."""
    return analytics.brand_summary_360(_view(spark, root))


def premium_to_value_ranking(spark: SparkSession, root: str) -> DataFrame:
    """The 100 latest-month vehicles dearest to insure relative to price."""
    return analytics.premium_to_value_ranking(_view(spark, root))


def key_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Latest-month price keys with an exact risk key and a quote key."""
    return analytics.key_coverage(_view(spark, root), silver_prices(spark, root),
                                  silver_risk(spark, root), quote_stats(spark, root))


def theft_risk_top_models(spark: SparkSession, root: str) -> DataFrame:
    """Top ten models by theft index within each risk brand."""
    return analytics.theft_risk_top_models(silver_risk(spark, root))


def risk_history(spark: SparkSession, root: str) -> DataFrame:
    """Validity intervals of each vehicle's theft figures."""
    return analytics.risk_history(read_table(spark, root, "raw_susep"))


def insurer_market_share(spark: SparkSession, root: str) -> DataFrame:
    """Quotes, vehicles, mean premium and share per insurer and month."""
    quotes = silver.silver_quotes(read_table(spark, root, "raw_seguros"), keep_quote_time=True)
    return analytics.insurer_market_share(quotes)


def quote_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Quotes far (3x) from the median premium of the same vehicle."""
    return analytics.quote_outliers(silver_quotes(spark, root))


def silver_prices_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Silver prices with repeated loads removed (latest load wins)."""
    return analytics.silver_prices_dedup(silver_prices(spark, root))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Price files loaded more than 31 days after their month's end."""
    return analytics.late_arrivals(silver_prices(spark, root))


def holder_vehicle_risk(spark: SparkSession, root: str) -> DataFrame:
    """Masked policyholders with their vehicle's theft risk and quote figures."""
    return gold.holder_vehicle_risk(read_table(spark, root, "policyholders"),
                                    silver_risk(spark, root), quote_stats(spark, root))


# ------------------------------------------------------------ governance ---

def run_log(spark: SparkSession, root: str) -> DataFrame:
    """One run-log row per run folded from the run events."""
    return runlog.run_log(read_table(spark, root, "run_events"))


def job_health(spark: SparkSession, root: str) -> DataFrame:
    """OK / WARN / FAIL per job as of the newest event."""
    return runlog.job_health(read_table(spark, root, "run_events"))


def stuck_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs without an end more than six hours after they started."""
    return runlog.stuck_runs(read_table(spark, root, "run_events"))


def job_failure_summary(spark: SparkSession, root: str) -> DataFrame:
    """Runs, failures and the most common error per job and day."""
    return runlog.job_failure_summary(run_log(spark, root))


def job_duration_stats(spark: SparkSession, root: str) -> DataFrame:
    """Duration percentiles of successful runs per job."""
    return runlog.job_duration_stats(run_log(spark, root))


def mask_sensitive(spark: SparkSession, root: str) -> DataFrame:
    """Policyholders with tax ids, plates, mails and phones masked."""
    return sensitive.mask_sensitive(read_table(spark, root, "policyholders"))


def pseudonymize_holders(spark: SparkSession, root: str) -> DataFrame:
    """Policyholders with keyed pseudonyms; the key comes from the environment."""
    return pseudonyms.pseudonymize_holders(read_table(spark, root, "policyholders"), pseudonyms.secret_key())


def scan_sensitive(spark: SparkSession, root: str) -> DataFrame:
    """Sensitive-pattern hits per text column of the policyholder table."""
    return sensitive.scan_sensitive(read_table(spark, root, "policyholders"))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Column profile of the three bronze tables."""
    out = None
    for t in ["raw_fipe", "raw_susep", "raw_seguros"]:
        part = quality.quality_report(read_table(spark, root, t), t)
        out = part if out is None else out.unionByName(part)
    return out


def conversion_losses(spark: SparkSession, root: str) -> DataFrame:
    """Source texts of the three bronze tables that typing turns into NULL."""
    out = None
    for t in losses.CONVERSIONS:
        part = losses.conversion_losses(read_table(spark, root, t), t)
        out = part if out is None else out.unionByName(part)
    return out


def brand_alias_audit(spark: SparkSession, root: str) -> DataFrame:
    """Raw brand spellings per source with canonical brand and row count."""
    return names.brand_alias_audit({
        "fipe": read_table(spark, root, "raw_fipe"),
        "susep": read_table(spark, root, "raw_susep"),
        "seguros": read_table(spark, root, "raw_seguros"),
    })


def risk_name_split(spark: SparkSession, root: str) -> DataFrame:
    """Brand/model split and model key of each distinct raw risk name."""
    return names.risk_name_split(read_table(spark, root, "raw_susep"))


# ------------------------------------------------------------ landed CSV ---

def _landed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_csv")


def bronze_ingest_prices(spark: SparkSession, root: str) -> DataFrame:
    """Every landed price CSV as one bronze price table with lineage."""
    return landed_csv.bronze_rows(_landed(spark, root), "fipe")


def bronze_ingest_risk(spark: SparkSession, root: str) -> DataFrame:
    """Every landed theft-risk CSV as one bronze risk table with lineage."""
    return landed_csv.bronze_rows(_landed(spark, root), "susep")


def bronze_ingest_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Every landed quote CSV as one bronze quote table with lineage."""
    return landed_csv.bronze_rows(_landed(spark, root), "seguros")


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Data lines of the newest landed file of each source."""
    return landed_csv.latest_snapshot(_landed(spark, root))


def landed_file_profile(spark: SparkSession, root: str) -> DataFrame:
    """Header, encoding marks, line count and column drift per landed file."""
    return landed_csv.file_profile(_landed(spark, root)).drop("modified_at")


def schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Distinct header layouts per source with file counts and dates."""
    return landed_csv.schema_drift_report(landed_csv.file_profile(_landed(spark, root)))


# ---------------------------------------------------------- price service ---

def _responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "price_api_responses")


def response_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Unusable price-service responses with the reason."""
    return price_api.response_quarantine(_responses(spark, root))


def current_reference(spark: SparkSession, root: str) -> DataFrame:
    """The reference table code of each reference-list response."""
    return price_api.current_reference(_responses(spark, root))


def vehicle_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Brand, model and year-fuel lists flattened to one row per version."""
    return price_api.vehicle_catalog(_responses(spark, root))


def price_extract(spark: SparkSession, root: str) -> DataFrame:
    """Price records from the landed price-service responses."""
    return price_api.price_records(_responses(spark, root))


def capped_price_extract(spark: SparkSession, root: str) -> DataFrame:
    """Price records limited to 90 brands, 20 models each and 1 year each."""
    return price_api.price_records(_responses(spark, root), brand_cap=90, model_cap=20, year_cap=1)


def price_refetch_list(spark: SparkSession, root: str) -> DataFrame:
    """Price-service requests that are still without a usable answer."""
    return refetch.price_refetch_list(_responses(spark, root))


# -------------------------------------------------------------- matching ---

def _risk_and_catalog(spark: SparkSession, root: str):
    left = materialize(matching.risk_names(silver_risk(spark, root)))
    catalog = materialize(matching.catalog_names(silver_prices(spark, root)))
    return left, catalog


def name_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Similarity of each risk model key to each catalog key of its brand."""
    left, catalog = _risk_and_catalog(spark, root)
    return matching.name_similarity(left, catalog)


def brand_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Five most similar catalog brands per canonical risk brand."""
    left, catalog = _risk_and_catalog(spark, root)
    return matching.brand_candidates(left, catalog)


def name_mapping(spark: SparkSession, root: str) -> DataFrame:
    """Best catalog vehicle, scores and review status per risk row."""
    return matching.name_mapping(silver_risk(spark, root), silver_prices(spark, root))


def review_queue(spark: SparkSession, root: str) -> DataFrame:
    """The name mapping in review order with positions."""
    return matching.review_queue(name_mapping(spark, root))


def crosswalk(spark: SparkSession, root: str) -> DataFrame:
    """Distinct risk-to-catalog name pairs with normalised join keys."""
    return matching.crosswalk(name_mapping(spark, root))


def match_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Name-match outcomes per canonical risk brand."""
    return matching.match_status_summary(name_mapping(spark, root))


def vehicle_360_matched(spark: SparkSession, root: str) -> DataFrame:
    """The vehicle view with risk found through the name mapping on a miss."""
    prices, risk = silver_prices(spark, root), silver_risk(spark, root)
    mapping = matching.name_mapping(risk, prices)
    return gold.vehicle_360_matched(prices, risk, quote_stats(spark, root), mapping)


def mapping_drift(spark: SparkSession, root: str) -> DataFrame:
    """Risk names whose best match or status changed between two load times.

    The later time is the newest load of either source and the earlier one
    180 days before it.
    """
    raw_susep, raw_fipe = read_table(spark, root, "raw_susep"), read_table(spark, root, "raw_fipe")
    t2 = raw_susep.select("data_ingestao").unionByName(raw_fipe.select("data_ingestao")) \
        .select(F.max("data_ingestao")).scalar()
    t1 = t2 - F.make_dt_interval(days=F.lit(180))

    risk, prices = None, None
    for load, t in (("old", t1), ("new", t2)):
        r = silver.silver_risk(raw_susep.where(F.col("data_ingestao") <= t), run_ts=t).withColumn("load", F.lit(load))
        p = silver.silver_prices(raw_fipe.where(F.col("data_ingestao") <= t)).withColumn("load", F.lit(load))
        risk, prices = (r, p) if risk is None else (risk.unionByName(r), prices.unionByName(p))
    mapping = materialize(matching.name_mapping(risk, prices, by=["load"]))
    return matching.mapping_drift(mapping.where(F.col("load") == "old"), mapping.where(F.col("load") == "new"))


def risk_extract(spark: SparkSession, root: str) -> DataFrame:
    """Risk records from the fetched theft-ranking pages."""
    return risk_pages.risk_records(read_table(spark, root, "risk_pages"))


# ------------------------------------------------------------- streaming ---

def bronze_ingest_stream(spark: SparkSession, root: str) -> DataFrame:
    """Landed CSV files ingested by the checkpointed stream, one row per line."""
    base = streams.fresh_folder(spark, "bronze-stream")
    out = os.path.join(base, "bronze")
    streams.bronze_ingest_stream(spark, table_path(root, "landed_csv"), out, os.path.join(base, "checkpoint"))
    return streams.read_bronze_stream_output(spark, out)


def price_extract_stream(spark: SparkSession, root: str) -> DataFrame:
    """Price records kept current by the checkpointed response stream."""
    base = streams.fresh_folder(spark, "price-stream")
    out = os.path.join(base, "records")
    streams.price_extract_stream(spark, table_path(root, "price_api_responses"), os.path.join(base, "store"),
                                 out, os.path.join(base, "quarantine"), os.path.join(base, "checkpoint"))
    return streams.read_price_stream_output(spark, out)


def quote_stats_stream(spark: SparkSession, root: str) -> DataFrame:
    """Quote statistics kept current by the checkpointed quote stream."""
    base = streams.fresh_folder(spark, "quote-stream")
    out = os.path.join(base, "stats")
    streams.quote_stats_stream(spark, table_path(root, "raw_seguros"), out, os.path.join(base, "checkpoint"))
    return streams.read_quote_stats_output(spark, out)


def run_log_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run log kept current by the checkpointed event stream."""
    base = streams.fresh_folder(spark, "runlog-stream")
    out = os.path.join(base, "run_log")
    streams.run_log_stream(spark, table_path(root, "run_events"), out, os.path.join(base, "checkpoint"))
    return streams.read_run_log_output(spark, out)


# --------------------------------------------------------- incremental ---

def _midpoint_ingestion(df: DataFrame):
    """Load time halfway between the first and the last load of a table; None without loads."""
    r = df.select(F.min("data_ingestao").alias("a"), F.max("data_ingestao").alias("b")).first()
    return r["a"] and r["a"] + (r["b"] - r["a"]) / 2


def silver_risk_merge(spark: SparkSession, root: str) -> DataFrame:
    """Silver risk stored from loads before the midpoint, then merged with the rest."""
    raw = read_table(spark, root, "raw_susep")
    run_ts = raw.select(F.max("data_ingestao")).first()[0]
    cutoff = _midpoint_ingestion(raw)
    path = os.path.join(streams.fresh_folder(spark, "silver-risk-merge"), "silver_risk")
    incremental.write_risk_table(silver.silver_risk(raw.where(F.col("data_ingestao") < cutoff), run_ts), path)
    incremental.merge_risk_batch(spark, path, raw.where(F.col("data_ingestao") >= cutoff), run_ts)
    return incremental.read_risk_table(spark, path)


def silver_prices_append(spark: SparkSession, root: str) -> DataFrame:
    """Silver prices stored from loads before the midpoint, then new files appended."""
    raw = read_table(spark, root, "raw_fipe")
    cutoff = _midpoint_ingestion(raw)
    path = os.path.join(streams.fresh_folder(spark, "silver-prices-append"), "silver_prices")
    incremental.append_new_price_files(spark, path, raw.where(F.col("data_ingestao") < cutoff))
    incremental.append_new_price_files(spark, path, raw)
    return incremental.read_price_table(spark, path).select(*silver.SILVER_PRICE_COLUMNS)


def price_snapshot_export(spark: SparkSession, root: str) -> DataFrame:
    """The latest reference month written as a stamped CSV snapshot, read back."""
    prices = silver_prices(spark, root)
    month = prices.select(F.max("data_referencia")).first()[0]
    run_ts = read_table(spark, root, "raw_fipe").select(F.max("data_ingestao")).first()[0]
    folder = incremental.export_price_snapshot(spark, prices, month, run_ts or dt.datetime.now(dt.timezone.utc),
                                               streams.fresh_folder(spark, "price-snapshot"))
    return incremental.read_csv_snapshot(spark, folder, incremental.SNAPSHOT_SCHEMA)


# -------------------------------------------------------------- entities ---

def _vehicle_names(spark: SparkSession, root: str) -> DataFrame:
    """Canonical brand and model key of every vehicle name, with the source that holds it."""
    sources = {"fipe": silver_prices(spark, root), "susep": silver_risk(spark, root), "seguros": read_table(spark, root, "raw_seguros")}
    names_ = None
    for source, rows in sources.items():
        part = rows.select("marca", "modelo").distinct().select(
            F.lit(source).alias("fonte"), tx.canonical_brand("marca").alias("marca_norm"), tx.model_key("modelo").alias("modelo_chave"))
        names_ = part if names_ is None else names_.unionByName(part)
    return names_


def name_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Vehicle names of all sources grouped into similarity clusters per brand."""
    return clusters.name_clusters(materialize(_vehicle_names(spark, root).select("marca_norm", "modelo_chave").distinct()))


def name_similarity_all_sources(spark: SparkSession, root: str) -> DataFrame:
    """Similarity of all model keys of one brand, whichever sources hold them."""
    return clusters.scored_names(_vehicle_names(spark, root))


def approx_name_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Risk-to-catalog name pairs with 3-gram Jaccard >= 0.6 across brands."""
    left, catalog = _risk_and_catalog(spark, root)
    nome = F.concat_ws(" ", "marca_norm", "modelo_norm").alias("nome")
    return ngram.similar_name_pairs(left.select(nome), catalog.select(nome))
