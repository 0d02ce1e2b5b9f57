"""Price forecasts from each vehicle's straight trend, and how well they would have done."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frota.plans.analytics import VEHICLE

HORIZON = 3
LEAST_MONTHS = 3


def month_index(date: str | Column) -> Column:
    return F.year(date) * 12 + F.month(date)


def on_line(slope: Column, intercept: Column, month: Column) -> Column:
    """The trend's price in a month, never below 0."""
    return F.greatest(intercept + slope * month, F.lit(0.0))


def price_forecast(history: DataFrame, horizon: int = HORIZON, min_months: int = LEAST_MONTHS) -> DataFrame:
    """Mean prices of the next ``horizon`` months after the latest month that any vehicle has.

    Each vehicle with ``min_months`` or more observed months gets the
    least-squares line of its monthly mean prices.
    """
    fits = (history.select(*VEHICLE, "data_referencia", "preco_medio", month_index("data_referencia").cast("double").alias("t"))
            .groupBy(*VEHICLE)
            .agg(F.count("*").alias("n_obs"), F.regr_slope("preco_medio", "t").alias("slope"), F.regr_intercept("preco_medio", "t").alias("intercept"),
                 F.max("data_referencia").alias("ultimo_mes"), F.max_by("preco_medio", "data_referencia").alias("ultimo_preco")))
    latest = fits.select(F.max("ultimo_mes")).scalar()
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizonte")
    ahead = fits.where(F.col("n_obs") >= min_months).select("*", latest.alias("_latest"), steps)
    return ahead.select(
        *VEHICLE, F.add_months("_latest", F.col("horizonte")).alias("data_referencia"), "horizonte",
        on_line(F.col("slope"), F.col("intercept"), month_index("_latest") + F.col("horizonte")).alias("preco_previsto"),
        "slope", "n_obs", "ultimo_mes", "ultimo_preco")


def price_forecast_backtest(history: DataFrame, horizon: int = HORIZON, min_months: int = LEAST_MONTHS) -> DataFrame:
    """Mean error of the forecasts that each past month would have given, beside that of the last known price.

    Each price is held against the lines through the vehicle's prices up to 1,
    2, ... months before it. These grow row by row along the vehicle's months,
    so no line is fitted anew.
    """
    t, price = F.col("t"), F.col("preco_medio")
    rows = history.select(*VEHICLE, "data_referencia", "preco_medio", month_index("data_referencia").alias("t"))
    trials = [F.struct(F.lit(0).alias("horizonte"), F.lit(None).cast("double").alias("erro"), F.lit(None).cast("double").alias("ingenuo"))]
    for h in range(1, horizon + 1):
        known = Window.partitionBy(*VEHICLE).orderBy("t").rangeBetween(Window.unboundedPreceding, -h)
        forecast = on_line(F.regr_slope(price, t.cast("double")).over(known), F.regr_intercept(price, t.cast("double")).over(known), t)
        off = lambda p: F.when((F.count("*").over(known) >= min_months) & (price != 0), F.abs(p - price) / price * 100)
        trials.append(F.struct(F.lit(h).alias("horizonte"), off(forecast).alias("erro"), off(F.last(price).over(known)).alias("ingenuo")))
    judged = rows.select("data_referencia", F.array(*trials).alias("trials")).select("data_referencia", F.inline("trials"))
    # Horizon 0 only tells which months occur: a forecast starts from one of these.
    errors = (judged.where((F.col("horizonte") == 0) | F.col("erro").isNotNull())
              .groupBy(F.add_months("data_referencia", -F.col("horizonte")).alias("origem"), "horizonte")
              .agg(F.count("erro").alias("n"), F.avg("erro").alias("erro_pct"), F.avg("ingenuo").alias("erro_ingenuo_pct")))
    occurs = F.min("horizonte").over(Window.partitionBy("origem")) == 0
    return errors.withColumn("_occurs", occurs).where(F.col("_occurs") & (F.col("horizonte") > 0)).drop("_occurs")
