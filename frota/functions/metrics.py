"""Derived measures and classification buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def claim_rate_pct(claims, exposed) -> Column:
    """claims / exposed * 100; NULL for a zero or NULL divisor."""
    return F.try_divide(_col(claims), F.nullif(_col(exposed), F.lit(0.0))) * 100


def premium_to_value_pct(monthly_premium, price) -> Column:
    """Annual premium as a percentage of the vehicle price; NULL for price 0."""
    return F.try_divide(_col(monthly_premium) * 12, F.nullif(_col(price), F.lit(0.0))) * 100


def risk_bucket(index, rate) -> Column:
    """Theft-risk bucket on the index, else the claim rate."""
    v = F.coalesce(_col(index), _col(rate))
    return (F.when(v.isNull(), "desconhecido")
            .when(v < 1, "muito baixo")
            .when(v < 2, "baixo")
            .when(v < 4, "médio")
            .when(v < 8, "alto")
            .otherwise("muito alto"))


def match_status(total) -> Column:
    """Review status from the unrounded composite score."""
    t = _col(total)
    return (F.when(t >= 85, "MATCH_ALTO")
            .when(t >= 70, "REVISAR_RAPIDO")
            .otherwise("REVISAR"))
