"""Exact top-k search by inner product over a vector-approximation file.

The file holds one byte for each component: the cell that the component lies in,
of 256 that share the range of its vector. From cells alone follow, for each query
and vector, the least and the greatest score that the pair can have. The search
has three steps:

1. Scan the cells. A vector stays in the running for a query unless enough others
   are sure to have a higher score.
2. Read the exact vectors of each query's first candidates, in the order of their
   greatest possible scores. The worst of these scores is the one to beat.
3. Read the exact vectors of the candidates that can still reach it, and no others.

Queries are scanned in blocks of a fixed size, which go to all tasks; the cells stay
where they are stored. Only candidates' exact vectors are joined. A vector that
many rows share is searched once, and no more of its copies than a result can hold
are candidates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frota.llm.tables import group_count, stored

QUERY_BYTES = 1 << 25  # of exact query vectors in a block
TOGETHER = 256  # queries compared at once with a batch of cells
FILE_ROWS = 1 << 20  # most rows in a file of cells, about


def whole_units(vector: Column, scale: int = 256) -> Column:
    """Components as floor(scale * x), or null if one is null or not finite."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return F.when(fine, F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("long")))


def matrix(units: pd.Series, width: int) -> np.ndarray:
    return np.array(units.tolist(), np.float64).reshape(len(units), width)


def approximate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each vector's cells with their lowest value and their size, which is 1 if 256 values are enough."""
    for batch in batches:
        if len(batch):
            units = matrix(batch["units"], len(batch["units"].iloc[0]))
            low = units.min(1, initial=np.inf) if units.shape[1] else np.zeros(len(units))
            high = units.max(1, initial=-np.inf) if units.shape[1] else low
            size = np.floor((high - low) / 256) + 1
            cells = np.clip(np.floor((units - low[:, None]) / size[:, None]), 0, 255).astype(np.uint8)
            yield pd.DataFrame({"row": batch["row"], "low": low, "size": size, "cells": [c.tobytes() for c in cells]})


def scan(queries: np.ndarray, names: np.ndarray, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A pass over stored cells that gives ``(query, row, bound)`` for all vectors that may be among a query's ``k`` best."""
    up, down = np.maximum(queries, 0).sum(1)[:, None], np.minimum(queries, 0).sum(1)[:, None]

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sure = np.full((len(queries), k), -np.inf)  # the k highest scores that vectors read so far have at least
        for batch in batches:
            rows, low, size = (batch.column(c).to_numpy() for c in ("row", "low", "size"))
            cells = np.frombuffer(b"".join(batch.column("cells").to_pylist()), np.uint8).reshape(len(rows), queries.shape[1])
            lowest = cells * size[:, None] + low[:, None]
            for begin in range(0, len(queries), TOGETHER):
                part = slice(begin, begin + TOGETHER)
                score = queries[part] @ lowest.T
                least = score + down[part] * (size - 1)
                better = (least > sure[part].min(1)[:, None]).any(0)
                sure[part] = np.partition(np.hstack([sure[part], least[:, better]]), -k, axis=1)[:, -k:]
                bound = score + up[part] * (size - 1)
                query, vector = np.nonzero(bound >= sure[part].min(1)[:, None])
                yield pa.record_batch([pa.array(names[part][query]), pa.array(rows[vector]), pa.array(bound[query, vector])],
                                      names=["query", "row", "bound"])

    return candidates


def exact_scores(candidates: DataFrame, vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """Read the exact vectors of ``(query, row)`` pairs and multiply them."""
    products = F.zip_with("asked", "units", lambda a, b: a.cast("double") * b)
    return (candidates.select("query", "row").join(vectors.select("row", "id", "units"), "row")
            .join(queries.select("query", F.col("units").alias("asked")), "query")
            .select("query", "row", "id", F.aggregate(products, F.lit(0.0), lambda s, x: s + x).alias("score")))


def best_first(candidates: DataFrame, vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Exact scores of all candidates that may be among a query's ``k`` best, read in the order of their bounds."""
    nth = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("bound"), "row"))
    first = stored(exact_scores(candidates.withColumn("nth", nth).where(F.col("nth") <= k), vectors, queries), "vector-first-scores")
    to_beat = first.groupBy("query").agg(F.min("score").alias("worst"))
    # Aliases give the two sides columns of their own.
    read = first.select(F.col("query").alias("query"), F.col("row").alias("row"))
    open_ = candidates.join(to_beat, "query").where(F.col("bound") >= F.col("worst")).join(read, ["query", "row"], "left_anti")
    return first.unionByName(exact_scores(open_, vectors, queries))


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query row the ``k`` highest integer inner products.

    Candidates are all rows but the query's own; ties go to the smaller id, a
    null id last. Components are ``floor(256 * x)``; of vectors with different
    lengths the missing components count as zero. Null vectors and those with a
    null or non-finite component take no part. Scores are exact below 2**53, and
    null from 2**63.
    """
    spark = vectors.sparkSession
    table = stored(vectors.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"),
                                  whole_units(F.col(vector_col)).alias("units"), F.coalesce(is_query, F.lit(False)).alias("asks"))
                   .where(F.col("units").isNotNull()), "vector-units")
    count, width = table.agg(F.count("*"), F.coalesce(F.max(F.size("units")), F.lit(0))).first()
    missing = F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("units"))
    table = table.withColumn("units", F.concat("units", missing))

    # One more than asked for, since a query's own row may be among its best.
    most = k + 1
    copy = F.row_number().over(Window.partitionBy("units").orderBy(F.asc_nulls_last("id"), "row"))
    files = max(group_count(spark), -(-count // FILE_ROWS))
    there = stored(table.withColumn("copy", copy).where(F.col("copy") <= most).select("row", "id", "units").repartition(files, "row"), "vector-exact")
    cells = stored(there.select("row", "units").mapInPandas(approximate, "row long, low double, size double, cells binary"), "vector-cells")

    asking = table.where("asks")
    block = max(1, QUERY_BYTES // (8 * max(width, 1)))
    queries = stored(asking.groupBy("units").agg(F.min("row").alias("query")), "vector-queries")
    blocks = -(-queries.count() // block) or 1
    found = None
    for b in range(blocks):
        part = queries.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == b).toPandas()
        near = stored(cells.mapInArrow(scan(matrix(part["units"], width), part["query"].to_numpy(np.int64), most),
                                       "query long, row long, bound double"), "vector-candidates")
        found = near if found is None else found.unionByName(near)

    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"), "row"))
    best = (best_first(found, there, queries, most).withColumn("nth", rank).where(F.col("nth") <= most)
            .groupBy("query").agg(F.array_sort(F.collect_list(F.struct("nth", "row", "id", "score"))).alias("best")))
    others = F.slice(F.filter("best", lambda x: x["row"] != F.col("own")), 1, k)
    return (asking.select(F.col("row").alias("own"), F.col("id").alias("query_id"), "units").join(queries, "units").join(best, "query")
            .select("query_id", F.posexplode(others).alias("place", "other"))
            .select("query_id", (F.col("place") + 1).alias("rank"), F.col("other.id").alias("vec_id"), F.col("other.score").try_cast("long").alias("score")))
