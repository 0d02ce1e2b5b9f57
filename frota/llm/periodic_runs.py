"""Runs of words that repeat with a period, such as lines pasted again and again.

A run of period q that is long enough holds equal stretches of words q apart.
Stretches of k words are indexed, k being the least overlap that such runs are
sure to have; each is paired with its next occurrence in the document. If k is
at least q, that occurrence is exactly q words further on all along the run.
So each run gives pairs of one distance side by side: the first one is extended
over all that it covers. Periods are searched in classes, each with its own k.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS_AT_ONCE = 500_000


class Numbers(dict):
    """Numbers words in the order of their first use."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def joined(stretches: np.ndarray, step: int) -> np.ndarray:
    """Number the stretches made of those at i and at i + step; -1 if one occurs only once."""
    at = np.flatnonzero((stretches[:-step] >= 0) & (stretches[step:] >= 0)) if step < len(stretches) else np.zeros(0, np.int64)
    _, number, times = np.unique(stretches[at] * len(stretches) + stretches[at + step], return_inverse=True, return_counts=True)
    out = np.full(len(stretches), -1)
    out[at] = np.where(times[number] > 1, number, -1)
    return out


def find_runs(codes: np.ndarray, least: int = 6, times: int = 4) -> np.ndarray:
    """``(start, length, period)`` of each run, by start and period.

    A run is a stretch with smallest period q of at least ``least`` words and
    ``times`` periods (3 or more) that can't be extended. ``codes`` numbers the
    words from 0; those of different documents share no number.
    """
    found = [np.zeros((0, 3), np.int64)]
    width, stretches, first = 1, codes.astype(np.int64), 1
    while (stretches >= 0).any():
        overlap = min(max(least - q, (times - 1) * q) for q in range(first, max(first, least) + 1))
        while width * 2 <= overlap:
            stretches, width = joined(stretches, width), width * 2
        index = joined(stretches, overlap - width) if overlap > width else stretches
        at = np.flatnonzero(index >= 0)
        at = at[np.argsort(index[at], kind="stable")]
        lag = np.diff(at)
        seed = (index[at[1:]] == index[at[:-1]]) & (lag >= first) & (lag <= overlap)
        at, lag = at[:-1][seed], lag[seed]
        order = np.lexsort((at, lag))
        at, lag = at[order], lag[order]
        # Of seeds side by side with one lag, the first reaches as far as the last one covers.
        new = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(lag, prepend=0) != 0))
        last = np.append(new[1:], len(at))[:len(new)] - 1
        found.append(np.stack([at[new], at[last] - at[new] + overlap + lag[new], lag[new]], axis=1))
        first = overlap + 1
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] >= np.maximum(least, times * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse(texts: list[bytes], least: int, times: int) -> Iterator[tuple[np.ndarray, bytes]]:
    """Each text's runs and what is left of it with one period of each."""
    words, codes, used = [t.split() for t in texts], [], 0
    for w in words:
        numbers = Numbers()
        codes.append(np.fromiter(map(numbers.__getitem__, w), np.int64, len(w)) + used)
        used += len(numbers)
    ends = np.cumsum([len(w) for w in words])
    runs = find_runs(np.concatenate(codes), least, times)
    cuts = np.searchsorted(runs[:, 0], ends)
    for w, end, a, b in zip(words, ends, np.append(0, cuts[:-1]), cuts):
        own = runs[a:b] - [end - len(w), 0, 0]
        if len(own):
            steps = np.zeros(len(w) + 1, np.int64)
            np.add.at(steps, own[:, 0] + own[:, 2], 1)
            np.add.at(steps, own[:, 0] + own[:, 1], -1)
            w = [w[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0)]
        yield own, b" ".join(w)


def periodic_runs(docs: DataFrame, least: int = 6, times: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, runs, collapsed)`` for each row of ``docs``.

    ``runs`` lists start (word number from 0), length and period of each stretch
    of words that repeats at least ``times`` times over ``least`` words or more.
    ``collapsed`` is the text without the words of a run after its first period,
    joined by single spaces. Words end at white space. Null and empty texts have
    no runs and an empty ``collapsed``. Other columns of ``docs`` are not read.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def of(ids: pa.Array, texts: list[bytes]) -> pa.RecordBatch:
        runs, left = zip(*collapse(texts, least, times))
        table = np.concatenate(runs)
        parts = pa.StructArray.from_arrays([pa.array(c) for c in table.T], fields=list(kind.value_type))
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, runs)]), pa.int32()), parts).cast(kind)
        return pa.RecordBatch.from_arrays([ids, lists, pa.array([t.decode() for t in left], pa.string())], [id_col, "runs", "collapsed"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begin, texts, size = 0, [], 0
            for n, text in enumerate(batch.column(1), 1):
                texts.append((text.as_py() or "").encode())
                size += len(texts[-1]) // 5
                if size >= WORDS_AT_ONCE or n == batch.num_rows:
                    yield of(batch.column(0).slice(begin, n - begin), texts)
                    begin, texts, size = n, [], 0

    schema = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return docs.select(id_col, text_col).mapInArrow(find, schema)


def summarise_runs(docs: DataFrame, least: int = 6, times: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Number of runs, the longest run and digests of all runs and of the collapsed text, for each row of ``docs``.

    Of equally long runs the first counts, then that of the smaller period;
    without runs its columns are null.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return (periodic_runs(docs, least, times, id_col, text_col).withColumn("_longest", longest).select(
        id_col, F.size("runs").cast("long").alias("n_runs"), (-F.col("_longest.start")).alias("start"), F.col("_longest.length").alias("length"),
        (-F.col("_longest.period")).alias("period"),
        F.expr("1000 * _longest.length div -_longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256")))
