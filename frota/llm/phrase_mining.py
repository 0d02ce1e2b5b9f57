"""Phrases of words that occur together far more often than apart.

Documents are packed into shards of some million words. Each shard's words,
numbered alike everywhere, are indexed by a Burrows-Wheeler transform sorted by
the first four words of each suffix, which is enough to search phrases of four.
The rows of a phrase lie side by side in it. Extending all phrases to the left
by backward search gives those one word longer with their counts; shards send
these to be summed and get back which ones are frequent. A phrase is extended
only if what stands at its right end and at its left end is frequent itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frota.llm.tables import group_count, shuffles_freed, stored
from frota.operators.relational import global_position

WORDS_IN_SHARD = 3_000_000
LONGEST = 4
END = b"\xff"  # ends a piece; no UTF-8 text has this byte
FOLD = bytes(END[0] if chr(b) in ".,;:!?\n\x0b\x0c\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))
FOUND = "shard long, low int, size int, first long, second long"


class Numbers(dict):
    """Numbers one language's words; ``names`` and ``langs`` list what all languages have numbered."""

    def __init__(self, lang: str, names: list[bytes], langs: list[str]):
        super().__init__({END: 0})
        self.lang, self.names, self.langs = lang, names, langs

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.names)
        self.names.append(word)
        self.langs.append(self.lang)
        return number


def packed(numbers: np.ndarray) -> bytes:
    """The lowest bytes of all numbers, then the next ones: high bytes are mostly zero and take no room."""
    return pa.compress(numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), codec="zstd", asbytes=True)


def unpacked(data: bytes, size: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, size * 4, codec="zstd"), np.uint8).reshape(4, -1).T.copy().view("<i4").ravel()


def cut(codes: np.ndarray) -> Iterator[np.ndarray]:
    """Parts of about a shard's size that end where pieces end."""
    while len(codes) > 2 * WORDS_IN_SHARD:
        at = WORDS_IN_SHARD + int(np.argmin(codes[WORDS_IN_SHARD:])) + 1  # after the next end of a piece, which is 0
        yield codes[:at]
        codes = codes[at:]
    yield codes


def shards_of(codes: np.ndarray, names: list[bytes], langs: list[str], shard: int) -> Iterator[pa.RecordBatch]:
    """One row for each shard: the text as word numbers, and its words with their counts."""
    names, langs = pa.array(names, pa.binary()).cast(pa.string()), pa.array(langs, pa.string())
    for part in cut(codes):
        code, times = np.unique(part, return_counts=True)
        code, times = code[code > 0], times[code > 0]
        words = pa.StructArray.from_arrays([pa.array(code), langs.take(pa.array(code)), names.take(pa.array(code)), pa.array(times)],
                                           ["code", "lang", "word", "times"])
        yield pa.RecordBatch.from_arrays([pa.array([shard]), pa.array([len(part)], pa.int32()), pa.array([packed(part)]),
                                          pa.ListArray.from_arrays(pa.array([0, len(code)], pa.int32()), words)], ["shard", "size", "codes", "words"])
        shard += 1


def pack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of (lang, text) to shards."""
    shard = TaskContext.get().partitionId() << 32
    languages, names, langs, codes, size = {}, [b""], [""], [], 0
    for batch in batches:
        for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
            own = languages.get(lang) or languages.setdefault(lang, Numbers(lang, names, langs))
            words = text.encode().translate(FOLD).replace(END, b" \xff ").split()
            codes.append(np.fromiter(map(own.__getitem__, words + [END]), np.int32, len(words) + 1))
            size += len(words) + 1
            if size >= WORDS_IN_SHARD:
                for row in shards_of(np.concatenate(codes), names, langs, shard):
                    yield row
                    shard += 1
                languages, names, langs, codes, size = {}, [b""], [""], [], 0
    if codes:
        yield from shards_of(np.concatenate(codes), names, langs, shard)


def transform(text: np.ndarray) -> np.ndarray:
    """The word before each suffix, the suffixes sorted by their first four words; 0 stands between pieces."""
    text = text[(text > 0) | (np.roll(text, 1) > 0)].astype(np.int64)
    if not len(text):
        return text
    pairs = np.unique(text << 32 | np.roll(text, -1), return_inverse=True)[1]
    return np.roll(text, 1)[np.argsort(pairs << 32 | np.roll(pairs, -2), kind="stable")]


def extend(bwt: np.ndarray, low: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows (low, size) of all phrases one word longer than the given ones, and their words.

    Both ends of a longer phrase are given ones.
    """
    after = np.argsort(bwt, kind="stable")  # the row of each row's suffix without its first word
    first, before = bwt[after], np.empty(len(bwt), np.int32)
    before[after] = np.arange(len(bwt), dtype=np.int32)
    source = np.repeat(np.arange(len(low), dtype=np.int32), size)
    rows = np.arange(len(source), dtype=np.int32) + np.repeat((low - np.cumsum(size) + size).astype(np.int32), size)
    given = np.zeros(len(bwt), bool)
    given[rows] = True
    open_ = (bwt[rows] > 0) & given[before[rows]]
    longer = np.full(len(bwt), -1, np.int32)
    longer[before[rows[open_]]] = source[open_]
    begin = np.flatnonzero((np.diff(longer, prepend=-1) != 0) | (np.diff(first, prepend=0) != 0))
    sizes = np.diff(begin, append=len(bwt))
    begin, sizes = begin[longer[begin] >= 0], sizes[longer[begin] >= 0]
    words, row = [], begin
    for _ in range(LONGEST):
        words.append(first[row])
        row = after[row]
    return begin, sizes, np.stack(words).astype(np.int64)


def longer_phrases(shard: int, bwt: np.ndarray, low: np.ndarray, size: np.ndarray, length: int) -> pa.RecordBatch:
    low, size, words = extend(bwt, low, size)
    words[length:] = 0
    columns = np.full(len(low), shard), low.astype(np.int32), size.astype(np.int32), words[0] << 32 | words[1], words[2] << 32 | words[3]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["shard", "low", "size", "first", "second"])


def build_index(shard: pa.Table, numbers: pa.Table) -> pa.Table:
    """Number a shard's frequent words as everywhere, and transform its text."""
    own = shard.to_pylist()[0]
    text = unpacked(own["codes"], own["size"])
    new = np.zeros(int(text.max(initial=0)) + 1, np.int64)
    new[numbers["code"].to_numpy()] = numbers["number"].to_numpy()
    bwt = transform(new[text])
    return pa.table({"shard": [own["shard"]], "size": pa.array([len(bwt)], pa.int32()), "bwt": [packed(bwt)]})


def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All pairs of frequent words in each index."""
    for batch in batches:
        for own in batch.to_pylist():
            bwt = unpacked(own["bwt"], own["size"])
            word, low, size = np.unique(np.sort(bwt), return_index=True, return_counts=True)
            yield longer_phrases(own["shard"], bwt, low[word > 0], size[word > 0], 2)


def grow(length: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Finds phrases of ``length`` words in an index, given its rows of frequent ones with a word less."""

    def of(index: pa.Table, rows: pa.Table) -> pa.Table:
        own, rows = index.to_pylist()[0], rows.sort_by("low")
        bwt = unpacked(own["bwt"], own["size"])
        return pa.Table.from_batches([longer_phrases(own["shard"], bwt, rows["low"].to_numpy(), rows["size"].to_numpy(), length)])

    return of


def frequent(found: DataFrame, least: int) -> DataFrame:
    """Rows of phrases that all shards together hold ``least`` times or more. A phrase has one row for each shard."""
    total = F.sum("size").over(Window.partitionBy("first", "second"))
    return stored(found.withColumn("times", total).where(F.col("times") >= least), "frequent-phrases")


def frequent_phrases(docs: DataFrame, least: int, lang_col: str, text_col: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Phrases ``(words, times, lang)`` by word numbers, single words with their language; ``(lang, word, times, number)`` of frequent words; words of each language."""
    spark, tasks = docs.sparkSession, group_count(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")), F.coalesce(F.col(text_col), F.lit("")))
    shards = stored(texts.mapInArrow(pack_shards, "shard long, size int, codes binary, words array<struct<code:int,lang:string,word:string,times:long>>"), "shards")
    words = shards.select("shard", F.inline("words"))
    totals = words.groupBy("lang", "word").agg(F.sum("times").alias("times"))
    known = stored(global_position(totals.where(F.col("times") >= least), [F.desc("times"), F.col("lang"), F.col("word")], "number"), "frequent-words")
    numbers = words.join(known.select("lang", "word", "number"), ["lang", "word"]).select(F.col("shard").alias("of"), "code", "number")
    indexes = stored(shards.select("shard", "size", "codes").repartition(tasks, "shard").groupBy("shard")
                     .cogroup(numbers.repartition(tasks, "of").groupBy("of"))
                     .applyInArrow(build_index, "shard long, size int, bwt binary"), "phrase-indexes")
    live = frequent(indexes.mapInArrow(pairs, FOUND), least)
    phrases = [known.select(F.array(F.col("number").cast("int")).alias("words"), "times", "lang")]
    for length in range(2, LONGEST + 1):
        numbers_of = [F.shiftright(c, 32).cast("int") if high else F.col(c).bitwiseAND(0xFFFFFFFF).cast("int")
                      for c in ("first", "second") for high in (True, False)][:length]
        phrases.append(live.groupBy("first", "second").agg(F.first("times").alias("times"))
                       .select(F.array(*numbers_of).alias("words"), "times", F.lit(None).cast("string").alias("lang")))
        if length < LONGEST:
            live = frequent(indexes.repartition(tasks, "shard").groupBy("shard")
                            .cogroup(live.select("shard", "low", "size").repartition(tasks, "shard").groupBy("shard")).applyInArrow(grow(length + 1), FOUND), least)
    everything = phrases[0]
    for p in phrases[1:]:
        everything = everything.unionByName(p)
    return stored(everything, "phrases"), known, words.groupBy("lang").agg(F.sum("times").alias("words_in_lang"))


def mine_phrases(docs: DataFrame, least: int = 30, within_pct: int = 80, top: int = 2000, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``top`` phrases of two to four words of each language by how firmly they hang together.

    Pieces of text end at ``.,;:!?`` and line breaks, words at spaces and tabs;
    A-Z are lower-cased. Phrases occur ``least`` times or more within pieces.
    Cut after k words, a phrase of ``times`` occurrences scores
    2,000,000 * times / (occurrences of the first part + of the rest), rounded
    down; its weakest cut counts. Phrases are left out if one more word to the
    left or right keeps ``within_pct`` % of them or more. Null texts are empty;
    a null language is ``und``. Other columns of ``docs`` are not read.

    Returns ``lang, rank, phrase, times, left_times, right_times, words_in_lang, score``.
    """
    with shuffles_freed(docs.sparkSession):
        phrases, known, sizes = frequent_phrases(docs, least, lang_col, text_col)
    length = F.size("words")
    shorter = F.slice("words", F.lit(1), length - 1), F.slice("words", F.lit(2), length - 1)
    cuts = phrases.where(length > 1).select("words", "times", F.explode(F.sequence(F.lit(1), length - 1)).alias("k")).select(
        "*", F.slice("words", F.lit(1), F.col("k")).alias("left"), F.slice("words", F.col("k") + 1, length - F.col("k")).alias("right"))
    scored = (cuts.join(phrases.select(F.col("words").alias("left"), F.col("times").alias("left_times"), "lang"), "left")
              .join(phrases.select(F.col("words").alias("right"), F.col("times").alias("right_times")), "right")
              .withColumn("score", F.expr("2000000 * cast(times as decimal(20)) div (cast(left_times as decimal(20)) + right_times)"))
              .groupBy("words").agg(F.first("times").alias("times"), F.max("lang").alias("lang"),
                                    F.min(F.struct("score", "k", "left_times", "right_times")).alias("cut")))
    longer = phrases.where(length > 2).select("times", F.explode(F.array(*shorter)).alias("words")).groupBy("words").agg(F.max("times").alias("longer"))
    whole = (scored.join(longer, "words", "left")
             .where(F.expr(f"longer is null or 100 * cast(longer as decimal(20)) < {within_pct} * cast(times as decimal(20))"))
             .select("lang", "words", "times", "cut.*"))
    # Spelling decides between equal phrases, but only those near the top need it.
    order = F.desc("score"), F.desc("times")
    best = stored(whole.withColumn("rank", F.rank().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top), "best-phrases")
    spelled = (best.select("words", F.posexplode("words").alias("at", "number")).join(known.select("number", "word"), "number")
               .groupBy("words").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("phrase")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase"))
    return (best.join(spelled, "words").withColumn("rank", rank).where(F.col("rank") <= top).join(sizes, "lang")
            .select("lang", "rank", "phrase", "times", "left_times", "right_times", "words_in_lang", "score"))
