"""Similarly priced vehicles with less theft, without comparing all vehicles with each other.

Prices in whole reais are covered by blocks that double in width. Each block
lists its ``k`` models with the lowest theft index, and a price band is made up
of some two blocks of each width. So a vehicle meets a few dozen short lists
instead of all vehicles in its band. Those of lower index than its own stand at
the front of each list, hence ``k`` entries are enough.

Its widest block often has ``k`` such models. No model after these can be among
the best, so few entries of the other lists leave the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frota.operators.matching import scoring_partitions
from frota.operators.relational import latest_per_key
from frota.session import materialize

WIDTHS = 40  # the widest block has 2 ** 39 reais
VERSION = ["chave_join", "ano_modelo", "combustivel"]


def priced_versions(view: DataFrame) -> DataFrame:
    """Mean price and theft index of each vehicle version that has an index."""
    return (view.where(F.col("chave_join").isNotNull() & F.col("indice_roubo_pct").isNotNull())
            .groupBy(*VERSION).agg(F.avg("valor_fipe").alias("preco"), F.max("indice_roubo_pct").alias("indice_roubo_pct")))


def safest_of_blocks(versions: DataFrame, band_pct: float, k: int) -> DataFrame:
    """``(width, block, exact, chave_join, indice_roubo_pct, _nth)``: up to ``k`` models of each price block.

    Blocks of one real are listed by exact price, since a band may end inside.
    Blocks wider than any band around the price are left out.
    """
    part = band_pct / 100
    widest = F.col("preco") * (2 * part / (1 - part)) + 2 if part < 1 else F.lit(float("inf"))
    widths = F.filter(F.sequence(F.lit(0), F.lit(WIDTHS - 1)), lambda w: (w == 0) | (F.pow(F.lit(2.0), w) <= widest))
    blocks = versions.select("chave_join", "indice_roubo_pct", "preco", F.posexplode(F.transform(
        widths, lambda w: F.floor(F.col("preco") / F.pow(F.lit(2.0), w)))).alias("width", "block"))
    models = blocks.select("width", "block", F.when(F.col("width") == 0, F.col("preco")).alias("exact"), "chave_join", "indice_roubo_pct").distinct()
    first = F.row_number().over(Window.partitionBy("width", "block", "exact").orderBy("indice_roubo_pct", "chave_join"))
    return models.withColumn("_nth", first).where(F.col("_nth") <= k)


def band_blocks(versions: DataFrame, band_pct: float) -> DataFrame:
    """Each version with ``_blocks``: those that make up its price band, the widest last."""
    low, high = F.col("preco") - F.col("preco") * band_pct / 100, F.col("preco") + F.col("preco") * band_pct / 100
    ends = versions.withColumn("_low", F.floor(low)).withColumn("_high", F.floor(high))

    def of_width(w):
        size = F.call_function("shiftleft", F.lit(1).cast("long"), w)
        # Blocks between the reais in which the band begins and ends: an odd one at either end has no partner within the band.
        begin, end = F.ceil((F.col("_low") + 1) / size), F.floor(F.col("_high") / size)
        inner = F.filter(F.array(F.when((begin < end) & (begin % 2 == 1), begin), F.when((begin < end) & (end % 2 == 1), end - 1)), lambda b: b.isNotNull())
        return F.transform(inner, lambda b: F.struct(w.alias("width"), b.alias("block")))

    inner = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(WIDTHS - 1)), of_width))
    outer = F.transform(F.array_distinct(F.array("_low", "_high")), lambda b: F.struct(F.lit(0).alias("width"), b.alias("block")))
    return ends.select(*versions.columns, F.concat(outer, inner).alias("_blocks"))


def met_models(versions: DataFrame, band_pct: float, k: int) -> DataFrame:
    """The models that each version is compared with, before the best are chosen."""
    lists = safest_of_blocks(versions, band_pct, k).select(
        "width", "block", "exact", F.col("chave_join").alias("alt_chave_join"), F.col("indice_roubo_pct").alias("_index"), "_nth")
    entry = F.struct("_index", "alt_chave_join")
    last = lists.where((F.col("_nth") == k) & (F.col("width") > 0)).select("width", "block", entry.alias("_last"))
    widest = F.element_at("_blocks", -1)
    ends = band_blocks(versions, band_pct).select(*versions.columns, widest["width"].alias("width"), widest["block"].alias("block"))
    # All versions of a model have one index, so a vehicle's own model is not among those of lower index.
    bounded = ends.join(last, ["width", "block"], "left").select(
        *versions.columns, F.when(F.col("_last._index") < F.col("indice_roubo_pct"), F.col("_last")).alias("_last"))
    blocks = band_blocks(bounded, band_pct).withColumn("_b", F.explode("_blocks")).select(*bounded.columns, "_b.width", "_b.block")
    return (blocks.join(lists.drop("_nth"), ["width", "block"])
            .where((F.col("_index") < F.col("indice_roubo_pct")) & (F.col("_last").isNull() | (entry <= F.col("_last")))).drop("_last"))


def safer_alternatives(view: DataFrame, band_pct: float = 10.0, k: int = 5) -> DataFrame:
    """For each latest-month vehicle, up to ``k`` models of lower theft index priced within ``band_pct`` % of it.

    Each model stands for its version nearest in price.
    """
    # An explicit number of tasks: versions are small in bytes, but each becomes dozens of rows.
    versions = materialize(priced_versions(view).repartition(scoring_partitions(view.sparkSession), "chave_join"))
    near = lambda price: F.abs(price - F.col("preco")) <= F.col("preco") * band_pct / 100
    other = F.col("alt_chave_join") != F.col("chave_join")
    models = met_models(versions, band_pct, k).where(other & (F.col("exact").isNull() | near(F.col("exact"))))
    models = models.select(*versions.columns, "alt_chave_join", "_index").distinct()
    position = F.row_number().over(Window.partitionBy(*VERSION).orderBy("_index", "alt_chave_join"))
    best = models.withColumn("position", position.cast("int")).where(F.col("position") <= k).drop("_index")
    others = versions.select(*(F.col(c).alias(f"alt_{c}") for c in versions.columns))
    nearest = [(F.abs(F.col("alt_preco") - F.col("preco")), "asc"), ("alt_ano_modelo", "desc"), ("alt_combustivel", "asc")]
    found = latest_per_key(best.join(others, "alt_chave_join").where(near(F.col("alt_preco"))), ["alt_chave_join", *VERSION, "position"], nearest)
    return found.select(*VERSION, "position", "preco", "indice_roubo_pct", *(f"alt_{c}" for c in versions.columns))
