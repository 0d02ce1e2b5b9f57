"""Choosing documents that resemble a target by importance resampling.

Two generative models of hashed word unigrams and bigrams are counted, one over
the target texts and one over all documents. A document's weight is the ratio
of its probabilities under the two. Adding Gumbel noise to the logarithms and
taking the ``k`` largest draws ``k`` documents without replacement in proportion
to their weights.

All documents are counted. The target model is counted over at most
``TARGET_TEXTS`` texts, chosen by a hash of their ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frota.llm.tables import stored
from frota.operators.relational import global_position

BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS
TARGET_TEXTS = 20_000
SHARE = 0.85  # of the documents that are drawn, where no labels tell how many are wanted
WORDS_AT_ONCE = 500_000


def grams(text: str | None) -> Iterator[np.ndarray]:
    """Buckets of all words and neighbouring pairs of a lower-cased text, a part at a time."""
    words = (text or "").lower().encode().split()
    for begin in range(0, len(words), WORDS_AT_ONCE):
        part = words[begin:begin + WORDS_AT_ONCE + 1]  # one word more, for the last pair
        h = np.fromiter(map(zlib.crc32, part), np.uint32, len(part))
        pairs = (h[:-1] * np.uint32(0x85EBCA6B)) ^ h[1:]
        one = h[:WORDS_AT_ONCE]
        yield np.concatenate([one, pairs]) * np.uint32(0x9E3779B1) >> np.uint32(32 - BUCKET_BITS)


def gram_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in the only column of ``texts``; ``BUCKETS`` numbers reach the driver."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.iloc[:, 0]:
                for part in grams(text):
                    total += np.bincount(part, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    rows = texts.mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(BUCKETS, np.int64)
    out[rows["bucket"].to_numpy(np.int64)] = rows["n"]
    return out


def log_ratios(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Each bucket's log probability under the target model less that under the raw one, with one added to all counts."""
    return np.log((target + 1) / (target.sum() + BUCKETS)) - np.log((raw + 1) / (raw.sum() + BUCKETS))


def log_weight(text: Column, ratios: np.ndarray) -> Column:
    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([float(sum(ratios[part].sum() for part in grams(t))) for t in texts], dtype="float64")

    return of(text)


def resample(docs: DataFrame, target_ids: DataFrame, share: float = SHARE, seed: int = 0,
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, log_weight, noisy_weight, selected)`` for each row of ``docs``.

    ``share`` of all rows, rounded up, are selected. ``target_ids`` has one
    column with ids of documents that are as wanted. Null and empty texts have
    log weight zero. The noise depends on a row's id and text and on ``seed``.
    """
    wanted = (target_ids.toDF("_target").where(F.col("_target").isNotNull()).distinct()
              .orderBy(F.xxhash64("_target", F.lit(seed)), "_target").limit(TARGET_TEXTS))
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    target = rows.join(F.broadcast(wanted), rows["_id"] == wanted["_target"], "left_semi")  # at most TARGET_TEXTS ids
    ratios = log_ratios(gram_counts(target.select("_text")), gram_counts(rows.select("_text")))
    even = (F.pmod(F.xxhash64("_id", "_text", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    scored = stored(rows.select("_id", log_weight(F.col("_text"), ratios).alias("log_weight"), even.alias("even")), "importance-weights")
    noisy = scored.select("_id", "log_weight", (F.col("log_weight") - F.log(-F.log("even"))).alias("noisy_weight"))
    most = int(np.ceil(share * scored.count()))
    placed = global_position(noisy, [("noisy_weight", "desc"), ("_id", "asc")], "_place")
    return placed.select(F.col("_id").alias(id_col), "log_weight", "noisy_weight", (F.col("_place") <= most).alias("selected"))
