"""Generic relational operators: newest row per key, latest period, ranks.

``latest_per_key`` is written as ``row_number() == 1`` so Catalyst plans a
partial window-group-limit before the shuffle: each map task keeps only its
best row per key, which keeps a key holding a large share of rows from
landing whole in one reduce task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def order_columns(order: Sequence) -> list[Column]:
    """Translate ``[(col, 'asc'|'desc'|'asc_nulls_first'|...)]`` to sort Columns.

    Plain 'asc' and 'desc' put NULLs last.
    """
    out = []
    for item in order:
        if isinstance(item, Column):
            out.append(item)
            continue
        name, direction = item
        c = F.col(name) if isinstance(name, str) else name
        out.append({
            "asc": c.asc_nulls_last(),
            "desc": c.desc_nulls_last(),
            "asc_nulls_first": c.asc_nulls_first(),
            "desc_nulls_first": c.desc_nulls_first(),
        }[direction])
    return out


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """Keep the first row per key under a total order (ties broken by ``order``)."""
    w = Window.partitionBy(*keys).orderBy(*order_columns(order))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_period(df: DataFrame, date_col: str) -> DataFrame:
    """Rows whose ``date_col`` equals the greatest value over the whole frame.

    The greatest value is a scalar subquery, so on a table partitioned by the
    date the filter prunes partitions; NULL dates drop out.
    """
    latest = df.select(F.max(date_col)).scalar()
    return df.where(F.col(date_col) == latest)


def nearest_rank_quantiles(df: DataFrame, group: Sequence[str], value: str,
                           probs: Sequence[float], names: Sequence[str]) -> DataFrame:
    """Exact nearest-rank quantiles per group plus the row count ``n``.

    The p-quantile is the smallest value v with at least p of the group's
    values <= v, i.e. the value at 1-based position ceil(p * n). Values are
    first counted per (group, value), so repeated values (and a hot group)
    shrink before the shuffle; positions are then found with a running sum
    over the distinct values of each group.
    """
    counted = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c"))
    w_run = Window.partitionBy(*group).orderBy(F.col(value).asc()).rowsBetween(Window.unboundedPreceding, 0)
    w_all = Window.partitionBy(*group)
    cum = (counted
           .withColumn("_cum", F.sum("_c").over(w_run))
           .withColumn("n", F.sum("_c").over(w_all)))
    aggs = [F.first("n").alias("n")]
    for p, name in zip(probs, names):
        target = F.ceil(F.lit(p) * F.col("n"))
        target = F.greatest(target, F.lit(1))
        aggs.append(F.min(F.when(F.col("_cum") >= target, F.col(value))).alias(name))
    return cum.groupBy(*group).agg(*aggs)


def global_position(df: DataFrame, order: Sequence, name: str = "position") -> DataFrame:
    """Add a 1-based position under a total order without a single-task window.

    The frame is range-partitioned and sorted. ``monotonically_increasing_id``
    then holds the partition above bit 33 and the row's place in it below;
    per-partition offsets (one row per partition, so a proven small side for
    the broadcast) turn places into global positions.
    """
    from frota.session import materialize

    cols = order_columns(order)
    local = materialize(df.repartitionByRange(*cols).sortWithinPartitions(*cols)
                        .select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("id"))
                        .withColumn("part", F.shiftright("id", 33)))
    counts = local.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    place = F.col("id").bitwiseAND((1 << 33) - 1) + F.col("offset") + 1
    return local.join(F.broadcast(offsets), "part").select("row.*", place.alias(name))
