"""Near duplicates by 64-bit SimHash fingerprints and exact tiled comparison.

Fingerprints are compared in tiles. A tile holds fingerprints with the same
number of set bits in each of their four 16-bit quarters. The sum of the four
differences is never above the number of differing bits, so only tiles whose
counts differ by the radius or less are compared: numpy takes the exclusive or
of all their pairs and counts its bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frota.llm.tables import stored
from frota.operators.clusters import connected_components

SEED = 42
TILE = 4096  # fingerprints in a tile, about
TOGETHER = 16  # tiles with the same counts that one join key holds, about
WORDS_AT_ONCE = 100_000
QUARTERS = (0, 16, 32, 48)
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Signed 64-bit SimHash of a text's word shingles.

    A-Z are lower-cased; words end at the ASCII space and at tab to carriage
    return. A bit is set if more than half of the shingles' XXH64 values have
    it. A text with fewer words is one shingle; one without words gives zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle + 1)
    ones = np.zeros((8, 256), np.int64)
    for begin in range(0, count, WORDS_AT_ONCE):
        part = words[begin:begin + min(WORDS_AT_ONCE, count - begin) + shingle - 1]
        line = b" ".join(part)
        ends = np.cumsum([len(w) + 1 for w in part]) - 1
        starts = [0, *(ends[:-1] + 1).tolist()]
        ends = ends[min(shingle, len(part)) - 1:].tolist()
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts, ends)], np.uint64)
        for k, column in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
            ones[k] += np.bincount(column, minlength=256)
    bits = (ones @ BITS).ravel() * 2 > count
    return int(np.packbits(bits, bitorder="little").view(np.int64)[0])


def fingerprints(text: Column, shingle: int = 3) -> Column:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return of(text)


def forest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Smallest reachable number of each of n points, given linked pairs."""
    root = np.arange(n)
    while (open_ := root[a] != root[b]).any():
        a, b = a[open_], b[open_]
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return root


def close_pairs(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what the close pairs of two tiles connect, at most one for each fingerprint."""
    found = []
    for begin in range(0, len(left), 256):
        # Unsigned, since of a negative number the bits of its magnitude are counted.
        differ = np.bitwise_count((left[begin:begin + 256, None] ^ right[None, :]).view(np.uint64))
        x, y = np.nonzero(differ <= radius)
        found.append((x + begin, y + len(left)))
    a, b = (np.concatenate(x) for x in zip(*found))
    root = forest(a, b, len(left) + len(right))
    member = np.flatnonzero(root != np.arange(len(root)))
    both = np.concatenate([left, right])
    src, dst = both[member], both[root[member]]
    return src[src != dst], dst[src != dst]


def near_links(prints: DataFrame, radius: int = 2) -> DataFrame:
    """``(src, dst)`` links whose components are those of all pairs within ``radius`` bits.

    ``prints`` has distinct fingerprints in column ``fingerprint``.
    """
    counts = [F.bit_count(F.shiftrightunsigned("fingerprint", q).bitwiseAND(0xFFFF)) for q in QUARTERS]
    code = sum(((c + radius) * 64 ** k for k, c in enumerate(counts)), F.lit(0))
    coded = prints.select("fingerprint", code.cast("long").alias("code"))
    # At most 17 ** 4 codes exist, so this side of the join has a fixed bound.
    parts = stored(coded.groupBy("code").agg(F.ceil(F.count("*") / TILE).alias("parts")), "fingerprint-counts")
    tiles = (coded.join(F.broadcast(parts), "code")
             .groupBy("code", F.pmod(F.xxhash64("fingerprint"), "parts").alias("part"))
             .agg(F.collect_list("fingerprint").alias("prints")))
    tiles = stored(tiles, "fingerprint-tiles")
    steps = [sum(d * 64 ** k for k, d in enumerate(move)) for move in product(range(-radius, radius + 1), repeat=4)
             if sum(map(abs, move)) <= radius]
    left = tiles.select(F.col("code").alias("own"), F.col("part").alias("own_part"), F.col("prints").alias("left"),
                        F.explode(F.array(*(F.lit(s).cast("long") for s in steps if s >= 0))).alias("step"))
    # Frequent counts have many tiles; these are dealt to several keys, and their partners are sent to each.
    keys = F.broadcast(parts.select("code", F.ceil(F.col("parts") / TOGETHER).alias("keys")))
    left = left.withColumn("code", F.col("own") + F.col("step")).join(keys, "code") \
               .withColumn("key", F.explode(F.sequence(F.lit(0).cast("long"), F.col("keys") - 1)))
    right = tiles.join(keys, "code").withColumn("key", F.pmod("part", "keys"))
    pairs = (left.drop("keys").join(right.drop("keys"), ["code", "key"])
             .where((F.col("step") > 0) | (F.col("own_part") <= F.col("part"))).select("left", "prints"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [[x.values.to_numpy().astype(np.int64) for x in batch.column(k)] for k in (0, 1)]
            found = [close_pairs(a, b, radius) for a, b in zip(*sides)]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in zip(*found)], ["src", "dst"])

    return pairs.mapInArrow(compare, "src long, dst long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, fingerprint, component_id)`` for each row of ``docs``.

    Documents are linked if their fingerprints differ in ``radius`` bits or
    fewer; ``component_id`` is the smallest id reachable over links. Null and
    empty texts have fingerprint zero and are linked like any other. A row
    without id has a fingerprint and a component, and gives no component its
    name; a component of such rows alone is null.
    """
    prints = stored(docs.select(F.col(id_col).alias("_id"), fingerprints(F.col(text_col), shingle).alias("fingerprint")),
                    "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("_id").alias("least")), "distinct-fingerprints")
    groups = connected_components(distinct.select(F.col("fingerprint").alias("id")), near_links(distinct, radius))
    named = stored(distinct.join(groups.withColumnRenamed("id", "fingerprint"), "fingerprint"), "fingerprint-groups")
    names = named.groupBy("component").agg(F.min("least").alias("component_id"))
    of_print = named.join(names, "component").select("fingerprint", "component_id")
    return (prints.join(of_print, "fingerprint")
            .select(F.col("_id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    "component_id"))
