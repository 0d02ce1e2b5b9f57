"""Entity clusters of vehicle names: connected components of the graph whose
edges join names of one brand with similarity at or above a threshold.

Components come from repeated contraction of the edge list; each round's
edges are checkpointed, so the lineage stays short and a lost executor costs
one round at most. Rounds grow with the logarithm of the longest chain.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frota.functions.name_search import NameSearch
from frota.functions.similarity import similarity_udf
from frota.operators.matching import PAIRS_IN_SPLIT, PAIRS_IN_TILE, search_tiles, split_join
from frota.session import materialize


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, component)`` where component is the smallest id reachable.

    ``nodes`` has column ``id``; ``edges`` has ``src`` and ``dst`` (either
    direction is enough). Each round hangs every node that has a smaller
    neighbour below the smallest one, follows these hooks to their roots, and
    keeps only the edges between different roots. It ends when none is left.
    """
    open_edges = materialize(_larger_first(edges))
    roots = None
    while not open_edges.isEmpty():
        hooks = _to_roots(open_edges.groupBy("high").agg(F.min("low").alias("root"))
                          .withColumnRenamed("high", "id"))
        if roots is None:
            roots = hooks
        else:
            moved = hooks.select(F.col("id").alias("root"), F.col("root").alias("_next"))
            roots = materialize(roots.join(moved, "root", "left")
                                .select("id", F.coalesce("_next", "root").alias("root")).unionByName(hooks))
        high = hooks.select(F.col("id").alias("high"), F.col("root").alias("_high"))
        low = hooks.select(F.col("id").alias("low"), F.col("root").alias("_low"))
        open_edges = materialize(_larger_first(
            open_edges.join(high, "high", "left").join(low, "low", "left")
            .select(F.coalesce("_high", "high").alias("src"), F.coalesce("_low", "low").alias("dst"))))
    ids = nodes.select("id").distinct()
    if roots is None:
        return ids.withColumn("component", F.col("id"))
    return ids.join(roots, "id", "left").select("id", F.coalesce("root", "id").alias("component"))


def _larger_first(edges: DataFrame) -> DataFrame:
    return (edges.where(F.col("src") != F.col("dst"))
            .select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")).distinct())


def _to_roots(hooks: DataFrame) -> DataFrame:
    """Replace each node's hook by the end of its chain; each pass halves the chains."""
    hooks = materialize(hooks)
    while True:
        above = hooks.select(F.col("id").alias("root"), F.col("root").alias("_next"))
        longer = materialize(hooks.join(above, "root", "left").select("id", "root", "_next"))
        if longer.where(F.col("_next").isNotNull()).isEmpty():
            return hooks
        hooks = longer.select("id", F.coalesce("_next", "root").alias("root"))


# Bound of the similarity by the length ratio r of the two keys: with
# 1.5 <= r < 8 and a shared token it is at least 0.95 * 0.9 * 100.
SHARED_TOKEN_MIN_SCORE = 0.95 * 0.9 * 100.0


def shared_word_links(names: DataFrame) -> DataFrame:
    """``(src, dst)`` links that join what sharing a word joins, far fewer than its pairs.

    ``names`` has ``id``, ``marca_norm`` and ``modelo_chave``. Two names of a brand
    that share a word are alike whenever one is 1.5 to 8 times as long as the
    other, so all names of one length stand or fall together: one of them stands
    for the rest, and only these are paired, at most one for each length.
    """
    words = names.select("id", "marca_norm", F.length("modelo_chave").alias("size"),
                         F.explode(F.array_distinct(F.split("modelo_chave", " "))).alias("word")).where(F.col("word") != "")
    first = materialize(words.groupBy("marca_norm", "word", "size").agg(F.min("id").alias("src")))
    other = first.select("marca_norm", "word", F.col("size").alias("longer"), F.col("src").alias("dst"))
    across = materialize(first.join(other, ["marca_norm", "word"])
                         .where((F.col("longer") >= 1.5 * F.col("size")) & (F.col("longer") < 8 * F.col("size"))))
    linked = (across.select("marca_norm", "word", "size", "src")
              .union(across.select("marca_norm", "word", "longer", "dst")).distinct())
    within = words.join(linked, ["marca_norm", "word", "size"]).where(F.col("id") != F.col("src"))
    return across.select("src", "dst").union(within.select("src", F.col("id").alias("dst"))).distinct()


def _links(threshold: float):
    """Search of a tile for the different clusters that names scoring at least ``threshold`` join."""
    def search(names: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if names.empty or others.empty:
            return pd.DataFrame({"src": [], "dst": []}, dtype=str)
        cluster = dict(zip(others["other"], others["dst"]))
        alike = NameSearch(cluster).alike(names["one"].tolist(), threshold)
        links = {(src, cluster[other]) for src, found in zip(names["src"], alike) for other in found}
        return pd.DataFrame([(src, dst) for src, dst in links if src != dst], columns=["src", "dst"], dtype=str)
    return search


def name_clusters(nodes: DataFrame, threshold: float = 85.0, split: int = PAIRS_IN_TILE) -> DataFrame:
    """Clusters of (marca_norm, modelo_chave) nodes within each brand.

    Names whose score the length bound above puts over the threshold are joined
    first, by a few links. Of the rest, only pairs from different clusters can
    change anything, and one side of each is outside the brand's largest cluster.
    """
    ids = materialize(nodes.where(F.col("modelo_chave") != "").select(
        F.concat_ws("|", "marca_norm", "modelo_chave").alias("id"), "marca_norm", "modelo_chave").distinct())
    if threshold <= SHARED_TOKEN_MIN_SCORE:
        known = materialize(ids.join(connected_components(ids, shared_word_links(ids)), "id"))
    else:
        known = ids.withColumn("component", F.col("id"))
    largest = (known.groupBy("marca_norm", "component").count()
               .groupBy("marca_norm").agg(F.max(F.struct("count", "component"))["component"].alias("largest")))
    known = materialize(known.join(largest, "marca_norm", "left")
                        .withColumn("inside", F.coalesce(F.col("component") == F.col("largest"), F.lit(True))))
    left = known.where(~F.col("inside")).select("marca_norm", F.col("modelo_chave").alias("one"), F.col("component").alias("src"))
    right = known.select("marca_norm", F.col("modelo_chave").alias("other"), F.col("component").alias("dst"))
    links = search_tiles(left, right, ["marca_norm"], ["one"], _links(threshold), "src string, dst string", split)
    joined = connected_components(known.select(F.col("component").alias("id")), links)
    out = known.join(joined.select(F.col("id").alias("component"), F.col("component").alias("cluster_id")), "component")
    size = out.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return out.join(size, "cluster_id").select("marca_norm", "modelo_chave", "cluster_id", "cluster_size")


def scored_names(names: DataFrame, threshold: float = 85.0, split: int = PAIRS_IN_SPLIT) -> DataFrame:
    """Every pair of model keys within a brand with its score and the sources that hold each.

    ``names`` has ``fonte``, ``marca_norm`` and ``modelo_chave``. Pairs with
    ``ligados`` are the links whose components ``name_clusters`` gives. Pairs are
    scored where they are joined, so they are never shuffled.
    """
    keys = materialize(names.where(F.col("modelo_chave") != "").groupBy("marca_norm", "modelo_chave")
                       .agg(F.array_sort(F.collect_set("fonte")).alias("fontes")))
    one, other = (keys.select("marca_norm", F.col("modelo_chave").alias(f"modelo_{x}"), F.col("fontes").alias(f"fontes_{x}")) for x in "ab")
    pairs = split_join(one, other, ["marca_norm"], ["marca_norm", "modelo_a"], split).where(F.col("modelo_a") < F.col("modelo_b"))
    scored = pairs.withColumn("score", similarity_udf("modelo_a", "modelo_b"))
    return scored.select("marca_norm", "modelo_a", "modelo_b", "score", "fontes_a", "fontes_b", (F.col("score") >= threshold).alias("ligados"))
