"""Language identification from averaged embeddings of hashed subwords.

A text is the mean of the embeddings of its hashed 2- to 4-byte subwords, with
a linear softmax on top, trained by stochastic gradient descent. For use, the
embeddings are multiplied by the output weights once, so that a subword costs
one table lookup for each language.

The model learns from at most ``PER_LANGUAGE`` texts of each language, chosen
by a hash of their ids and texts. A fifth of them is held back to fit the softmax's
temperature and the score below which an answer is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PER_LANGUAGE = 400
BUCKETS = 1 << 15
WIDTH = 16
SIZES = (2, 3, 4)
EPOCHS = 12
RATE = 0.5
AT_ONCE = 1 << 20  # bytes of text hashed at once
LOST = 0.001  # share of rightly answered texts that rejection may cost
UNKNOWN = "und"

#: ASCII bytes that are not letters become spaces; other alphabets stay.
LETTERS_ONLY = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # (BUCKETS, languages), divided by the temperature
    threshold: float


def subwords(text: str) -> Iterator[np.ndarray]:
    """Buckets of all subwords of a text, a part at a time."""
    data = b" " + b" ".join(text.lower().encode().translate(LETTERS_ONLY).split()) + b" "
    for begin in range(0, len(data), AT_ONCE):
        h = np.frombuffer(data[begin:begin + AT_ONCE + max(SIZES) - 1], np.uint8).astype(np.uint32)
        one, parts = h, []
        last = begin + AT_ONCE >= len(data)
        for size in range(2, max(SIZES) + 1):
            h = h[:-1] * np.uint32(0x01000193) + one[size - 1:]
            if size in SIZES:
                mixed = (h ^ np.uint32(size)) * np.uint32(0x9E3779B1) >> np.uint32(32 - BUCKETS.bit_length() + 1)
                parts.append(mixed if last else mixed[:AT_ONCE])
        yield np.concatenate(parts)


def counted(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets and their shares of the text's subwords."""
    total = sum(np.bincount(part, minlength=BUCKETS) for part in subwords(text))
    used = np.flatnonzero(total)
    return used.astype(np.int32), (total[used] / max(1, total.sum())).astype(np.float32)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def descend(texts: list[tuple[np.ndarray, np.ndarray]], classes: np.ndarray, count: int) -> np.ndarray:
    """Train embeddings and output weights; return each bucket's score for each class."""
    rng = np.random.default_rng(0)
    embed = rng.normal(0, 0.1, (BUCKETS, WIDTH)).astype(np.float32)
    weight = rng.normal(0, 0.1, (WIDTH, count)).astype(np.float32)
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        for k in rng.permutation(len(texts)):
            used, share = texts[k]
            mean = share @ embed[used]
            error = softmax(mean @ weight)
            error[classes[k]] -= 1
            back = weight @ error
            weight -= rate * np.outer(mean, error)
            # Shares are small, so embeddings take a larger step than the output weights.
            embed[used] -= 20 * rate * share[:, None] * back
    return embed @ weight


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Fit a model on a bounded sample of ``labelled``; rows without text, letter or language teach nothing.

    Equal rows count once. Of each language the rows with the smallest hashes are
    taken. The number of its rows gives a bound that about twice as many hashes as
    wanted stay below, so a frequent language's other rows are never sorted or sent.
    """
    rows = (labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), F.xxhash64(id_col, text_col).alias("hash"))
            .where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")))
    bounds = rows.groupBy("lang").agg((2.0 * per_language / F.approx_count_distinct("hash")).alias("share"))
    # One row for each language, of which the model itself holds a list.
    low = (rows.join(F.broadcast(bounds), "lang").where(F.col("hash") / 2.0 ** 64 + 0.5 < F.col("share"))
           .groupBy("lang", "hash").agg(F.min("text").alias("text")))
    pick = Window.partitionBy("lang").orderBy("hash")
    sample = low.withColumn("n", F.row_number().over(pick)).where(F.col("n") <= per_language)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            used, share = zip(*map(counted, batch["text"])) if len(batch) else ((), ())
            yield pd.DataFrame({"n": batch["n"], "lang": batch["lang"], "used": [x.tobytes() for x in used],
                                "share": [x.tobytes() for x in share]})

    rows = sorted(sample.select("n", "lang", "text").mapInPandas(features, "n int, lang string, used binary, share binary").collect())
    languages = sorted({r.lang for r in rows})
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), 0.0)
    texts = [(np.frombuffer(r.used, np.int32), np.frombuffer(r.share, np.float32)) for r in rows]
    classes = np.array([languages.index(r.lang) for r in rows])
    held = np.array([r.n % 5 == 0 for r in rows])
    scores = descend([t for t, h in zip(texts, held) if not h], classes[~held], len(languages))
    if not held.any():
        return LanguageModel(languages, scores, 0.0)
    raw = np.array([share @ scores[used] for (used, share), h in zip(texts, held) if h])
    right = classes[held]
    heat = min(np.geomspace(0.05, 20, 60), key=lambda t: -np.log(softmax(raw / t)[np.arange(len(right)), right] + 1e-12).mean())
    sure = softmax(raw / heat)
    good = sure.max(1)[sure.argmax(1) == right]
    threshold = min(0.5, float(np.quantile(good, LOST))) if len(good) else 0.0
    return LanguageModel(languages, (scores / heat).astype(np.float32), threshold)


def predict(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang``, ``score`` (0 to 1) and ``accepted`` for a text column.

    Null texts and texts without a letter are ``und`` with score 0 and not
    accepted. Ties go to the first language in alphabetical order.
    """
    @F.pandas_udf("lang string, score double, accepted boolean")
    def of(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            if text is None or not model.languages or not any(map(str.isalpha, text)):
                rows.append((UNKNOWN, 0.0, False))
                continue
            total, count = np.zeros(len(model.languages)), 0
            for part in subwords(text):
                total += model.scores.take(part, axis=0).sum(0, dtype=np.float64)
                count += len(part)
            chance = softmax(total / count)
            best = int(chance.argmax())
            rows.append((model.languages[best], float(chance[best]), bool(chance[best] >= model.threshold)))
        return pd.DataFrame(rows, columns=["lang", "score", "accepted"])

    return of(text)


def held_out(doc_id: Column, folds: int = 4, fold: int = 2) -> Column:
    """Whether a document is kept from training, by a checksum of its id; one without id is not."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def identify(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``(id, held_out, lang_pred, score, accepted)``, learned from the labelled documents that are not held out."""
    model = train(docs.where(~held_out(F.col(id_col))), id_col, text_col, lang_col)
    return (docs.select(F.col(id_col), held_out(F.col(id_col)).alias("held_out"), predict(F.col(text_col), model).alias("p"))
            .select(id_col, "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.accepted"))
