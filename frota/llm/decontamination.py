"""Finding benchmark passages in documents by a prefix-filtered join of word shingles.

Benchmark texts are cut into windows of ten words. A document that holds a
window holds all of its shingles, so it is enough to look for one of them, the
one that is rarest in the corpus. The join on these shingles gives the places
where a window can start; bounds on position and length and a comparison of all
words decide.

One pass over the documents keeps the shingles that may be a benchmark's, with
the words around them. What it checks them against has a fixed size: the
shingles' hashes modulo ``KEYS``. A larger benchmark lets more shingles pass,
which the exact join drops later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frota.llm.tables import stored

WINDOW = 10
SHINGLE = 5
KEYS = 1 << 20  # most rows of the broadcast filter
MARK = -1  # key of the one row that each document sends whatever it holds

OTHER = "".join(map(chr, [*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words_of(text: Column) -> Column:
    """Runs of digits, letters a-z and characters beyond ASCII, with A-Z lower-cased."""
    plain = F.translate(text, UPPER + OTHER, UPPER.lower() + " " * len(OTHER))
    return F.array_remove(F.split(F.coalesce(plain, F.lit("")), " "), "")


def shingle_hashes(words: Column, size: int) -> Column:
    """Hashes of all runs of ``size`` words, by their first word's place from 0."""
    def at(i: Column) -> Column:
        return F.xxhash64(F.lit(size), *(F.get(words, i + k) for k in range(size)))

    return F.when(F.size(words) >= size, F.transform(F.sequence(F.lit(0), F.size(words) - size), at)) \
            .otherwise(F.array().cast("array<bigint>"))


def windows_of(benchmark: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """``(words, items)`` for each distinct window; an item with fewer words is one window."""
    words = benchmark.select(F.col(id_col).alias("item"), words_of(F.col(text_col)).alias("all")).where(F.size("all") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - window + 1, F.lit(1)))
    return (words.select("item", "all", F.explode(starts).alias("start"))
            .groupBy(F.slice("all", F.col("start"), window).alias("words")).agg(F.collect_set("item").alias("items")))


def contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``(id, n_words, n_hit, items)`` for each row of ``docs``.

    A word is hit if any occurrence of a window covers it; ``items`` are the
    ids of the items with occurring windows, sorted as strings. Null and empty
    texts have no words, and items without words or without an id are in no
    document's list, though their words count as hits.
    """
    windows = stored(windows_of(benchmark, item_col, item_text_col, window)
                     .withColumn("win", F.xxhash64("words")), "benchmark-windows")
    size = F.least(F.size("words"), F.lit(SHINGLE))
    sizes = sorted(r[0] for r in windows.select(size).distinct().collect())  # five values at most
    tokens = None
    for s in sizes:
        part = windows.where(size == s).select("win", F.posexplode(shingle_hashes(F.col("words"), s)).alias("offset", "token"))
        tokens = part if tokens is None else tokens.unionByName(part)
    mark = docs.sparkSession.range(1).select(F.lit(MARK).cast("long").alias("key"))
    keys = mark if tokens is None else tokens.select(F.pmod("token", F.lit(KEYS)).alias("key")).distinct().unionByName(mark)

    split = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), words_of(F.col(text_col)).alias("all"))
    found = F.array(F.struct(F.lit(MARK).alias("place"), F.lit(None).cast("long").alias("token")))
    for s in sizes:
        found = F.concat(found, F.transform(shingle_hashes(F.col("all"), s), lambda h, i: F.struct(i.alias("place"), h.alias("token"))))
    before = F.least(F.col("place"), F.lit(window))
    near = (split.select("row", "id", "all", F.explode(found).alias("f")).select("row", "id", "all", "f.place", "f.token")
            .withColumn("key", F.coalesce(F.pmod("token", F.lit(KEYS)), F.lit(MARK).cast("long")))
            .join(F.broadcast(keys), "key", "left_semi")
            .select("row", "id", F.size("all").alias("n_words"), "place", "token",
                    F.when(F.col("place") >= 0, before).alias("before"),
                    F.when(F.col("place") >= 0, F.slice("all", F.col("place") - before + 1, 2 * window)).alias("around")))
    near = stored(near, "benchmark-candidates")
    rows = near.where(F.col("place") == MARK).select("row", "id", "n_words")
    if tokens is None:
        none = F.array().cast("array<string>")
        return rows.select(F.col("id").alias(id_col), "n_words", F.lit(0).alias("n_hit"), none.alias("items"))

    counts = near.where(F.col("place") >= 0).groupBy("token").agg(F.count("*").alias("seen"))
    rarest = (tokens.join(counts, "token").groupBy("win")
              .agg(F.count("*").alias("known"), F.min(F.struct("seen", "offset", "token")).alias("rare")))
    # A window with a shingle that no document has is nowhere.
    wanted = (windows.join(rarest, "win").where(F.col("known") == F.greatest(F.size("words") - SHINGLE + 1, F.lit(1)))
              .select("words", "items", "rare.offset", "rare.token"))
    start = F.col("place") - F.col("offset")
    hits = (near.where(F.col("place") >= 0).join(wanted, "token")
            .where((start >= 0) & (start + F.size("words") <= F.col("n_words")) & (F.col("offset") <= F.col("before")))
            .where(F.slice("around", F.col("before") - F.col("offset") + 1, F.size("words")) == F.col("words"))
            .select("row", "items", F.struct(start.alias("first"), (start + F.size("words")).alias("last")).alias("span")))
    nothing = F.struct(F.lit(0).alias("hit"), F.lit(0).alias("end"))
    covered = F.aggregate(F.array_sort("spans"), nothing, lambda s, x: F.struct(
        (s["hit"] + F.greatest(x["last"] - F.greatest(x["first"], s["end"]), F.lit(0))).alias("hit"),
        F.greatest(s["end"], x["last"]).alias("end")))["hit"]
    names = F.array_sort(F.transform(F.array_distinct(F.flatten("items")), lambda i: i.cast("string")))
    per_row = (hits.groupBy("row").agg(F.collect_set("span").alias("spans"), F.collect_set("items").alias("items"))
               .select("row", covered.alias("n_hit"), names.alias("items")))
    return (rows.join(per_row, "row", "left")
            .select(F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))
