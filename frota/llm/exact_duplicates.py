"""Exact duplicates, with frequent texts settled before the shuffle.

Each task counts its digests by Misra-Gries summaries, whose sum holds every
digest that stands on more than one row in ``counters``. Exact counts confirm
them, and the confirmed groups are broadcast: rows that have them are settled
where they are. The groups left over are small and meet in an ordinary shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frota.llm.tables import group_count, stored

COUNTERS = 1000


def text_digest(text: Column) -> Column:
    """SHA-256 of a text with each run of white space as one space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256)


def shrink(counts: pd.Series, counters: int) -> pd.Series:
    """At most ``counters`` of the counts, each less the greatest that is left out."""
    if len(counts) <= counters:
        return counts
    counts = counts - counts.nlargest(counters + 1).iloc[-1]
    return counts[counts > 0]


def frequent(rows: DataFrame, column: str, counters: int) -> DataFrame:
    """At most ``counters`` values, among them all that more than one row in ``counters`` has."""

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        for batch in batches:
            counts = shrink(counts.add(batch[column].value_counts(), fill_value=0), counters)
        yield pd.DataFrame({column: counts.index.astype(object), "n": counts.astype("int64").to_numpy()})

    found = rows.select(column).mapInPandas(summarise, f"{column} string, n long")
    return found.groupBy(column).agg(F.sum("n").alias("n")).orderBy(F.desc("n"), column).limit(counters).select(column)


def find_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", counters: int = COUNTERS) -> DataFrame:
    """``(id, keep_id, group_size, kept, text_sha256)`` for each row of ``docs``.

    Texts are equal if they differ in white space only; null counts as empty.
    Of equal texts, the row with the smallest id is kept, a row without id only
    if no other is there, and of rows with the same id and text any one. Other
    columns of ``docs`` are not read.
    """
    counters = max(counters, group_count(docs.sparkSession))  # so a group left over is no larger than a usual partition
    row = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("nth"))
    rows = stored(docs.select(row.alias("row"), text_digest(F.col(text_col)).alias("digest")), "text-digests")
    group = F.min("row").alias("first"), F.count("*").alias("size")
    large = stored(rows.join(F.broadcast(frequent(rows, "digest", counters)), "digest", "left_semi")
                   .groupBy("digest").agg(*group).where(F.col("size") > 1), "frequent-texts")
    known = F.broadcast(large)  # no more than ``counters`` rows
    together = Window.partitionBy("digest")
    small = rows.join(known, "digest", "left_anti").select("digest", "row", *(g.over(together).alias(n) for g, n in zip(
        (F.min("row"), F.count("*")), ("first", "size"))))
    return rows.join(known, "digest").select(small.columns).unionByName(small).select(
        F.col("row.id").alias(id_col), F.col("first.id").alias("keep_id"), F.col("size").alias("group_size"),
        (F.col("row.nth") == F.col("first.nth")).alias("kept"), F.col("digest").alias("text_sha256"))
