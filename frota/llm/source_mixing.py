"""Mixing sources to target weights by pivotal dependent rounding.

Each source gets a share of all words by its weight, and each of its documents
the same expected number of copies. The whole part of that number is fixed; of
the fractional parts, pairs of documents pass words from one to the other, at
random and without changing the expected value, until one of the two has a
whole number of copies. So the words taken stay near the target, which separate
draws would not achieve. What is left of each group of documents moves on to the next level
of a tree, until one fractional document is left in each source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frota.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
MOST_COPIES = 3
GROUP = 64  # documents that one step of the tree settles together
EPSILON = 1e-9


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = MOST_COPIES) -> DataFrame:
    """``(source, source_size, target)`` from one row of ``(source, source_size)`` for each source.

    Sources by code point, null last, take the weights in turn. All targets add
    up to all sizes, unless every source is at its limit of ``most`` times its
    size; what exceeds a limit is shared among the others by weight. With
    sources ordered by size over weight, those at their limit come first, so
    running sums find them without repetition.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (place % len(weights) + 1).cast("int"))
    tight = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = tight.rowsBetween(Window.unboundedPreceding, -1), tight.rowsBetween(0, Window.unboundedFollowing)
    limit = F.lit(float(most)) * F.col("source_size")
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    level = left / F.sum("weight").over(rest)
    shared = (sizes.withColumn("weight", weight)
              .withColumn("level", level).withColumn("full", level * F.col("weight") >= limit).withColumn("nth", F.row_number().over(tight))
              .withColumn("level", F.min(F.when(~F.col("full"), F.struct("nth", "level")))
                          .over(Window.partitionBy())["level"]))
    return shared.select("source", "source_size", F.when(F.col("full"), limit).otherwise(F.col("level") * F.col("weight")).alias("target"))


def unit_of(key: Column, size: Column, part: Column, draw: Column) -> Column:
    return F.struct(key.alias("key"), size.alias("size"), part.alias("part"), draw.alias("draw"))


def settle(units: Column) -> Column:
    """Pass words between the documents of an array until at most one is fractional.

    A unit has ``key``, ``size``, ``part`` (its fractional copies) and ``draw``.
    The fold keeps the open unit in ``open`` and settled keys, rounded up, in ``up``.
    """
    kind = "struct<open:struct<key:bigint,size:bigint,part:double,draw:double>,up:array<bigint>>"

    def step(state: Column, unit: Column) -> Column:
        one = state["open"]
        # Words that may pass from the open unit to this one, and back.
        give = F.least(one["part"] * one["size"], (1 - unit["part"]) * unit["size"])
        take = F.least((1 - one["part"]) * one["size"], unit["part"] * unit["size"])
        given = F.when(unit["draw"] * (give + take) < take, give).otherwise(-take)
        part_one = one["part"] - given / one["size"]
        part_unit = unit["part"] + given / unit["size"]
        whole = (part_one < EPSILON) | (part_one > 1 - EPSILON)
        done, done_part = F.when(whole, one["key"]).otherwise(unit["key"]), F.when(whole, part_one).otherwise(part_unit)
        still = F.when(whole, unit_of(unit["key"], unit["size"], part_unit, unit["draw"])) \
                 .otherwise(unit_of(one["key"], one["size"], part_one, one["draw"]))
        up = F.when(done_part > 0.5, F.array_append(state["up"], done)).otherwise(state["up"])
        first = F.struct(unit.alias("open"), state["up"].alias("up")).cast(kind)
        return F.when(one.isNull(), first).otherwise(F.struct(still.alias("open"), up.alias("up")).cast(kind))

    nothing = F.struct(F.lit(None).alias("open"), F.array().alias("up")).cast(kind)
    return F.aggregate(units, nothing, step)


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = MOST_COPIES, seed: int = 0,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``(id, size, source_size, target, copies, taken)`` for each row of ``docs``.

    ``size`` is the number of words, ``taken`` is ``copies`` times ``size``.
    The words taken from a source miss its target by half of its largest
    document at most. Rows without words have no copies. Equal rows share their copies as evenly
    as whole numbers allow. The same rows give the same copies, however they
    are spread over files and tasks.
    """
    units = (docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))
             .groupBy("source", "id", "size").agg(F.count("*").alias("rows")))
    units = stored(units, "mixing-units")
    targets = source_targets(units.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size")), weights, most)
    # One row for each source, joined by size as Spark sees fit.
    planned = (units.join(targets, units["source"].eqNullSafe(targets["source"])).drop(targets["source"])
               .withColumn("expected", F.when(F.col("size") > 0, F.col("rows") * F.col("target") / F.col("source_size")).otherwise(0.0))
               .withColumn("key", F.xxhash64("source", "id", "size", F.lit(seed))))
    planned = planned.withColumn("part", F.col("expected") - F.floor("expected"))
    planned = stored(planned, "mixing-plan")
    level = planned.where((F.col("part") > EPSILON) & (F.col("part") < 1 - EPSILON)) \
                   .select(F.xxhash64("source").alias("tree"), unit_of(F.col("key"), F.col("size"), F.col("part"), F.lit(0.0)).alias("unit"))
    count = level.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    raised = []
    while True:
        # Large documents meet at the first levels; a level's groups are spread by the keys' hashes.
        groups = max(1, -(-count // GROUP))
        # A document that moved up draws anew, or its luck so far would decide its next pairing too.
        draw = F.pmod(F.xxhash64("unit.key", F.lit("draw"), F.lit(len(raised))), F.lit(1 << 30)) / F.lit(float(1 << 30))
        level = level.withColumn("unit", F.col("unit").withField("draw", draw))
        settled = (level.groupBy("tree", F.pmod(F.xxhash64("unit.key", F.lit(len(raised))), F.lit(groups)).alias("group"))
                   .agg(settle(F.reverse(F.array_sort(F.collect_list(F.struct("unit.size", "unit.key", "unit"))))
                               ["unit"]).alias("state")))
        settled = stored(settled, "mixing-level")
        raised.append(settled.select(F.explode("state.up").alias("key")))
        level = settled.select("tree", F.col("state.open").alias("unit"))
        if groups == 1:
            break
        count = groups
    # The last fractional document of each source is rounded to the nearer whole number.
    raised.append(level.where(F.col("unit.part") >= 0.5).select("unit.key"))
    up = raised[0]
    for more in raised[1:]:
        up = up.unionByName(more)
    rounded = planned.join(up.withColumn("up", F.lit(1)), "key", "left").withColumn(
        "copies", (F.floor(F.col("expected") + F.when(F.col("part") >= 1 - EPSILON, 2 * EPSILON).otherwise(0.0))
                   + F.coalesce("up", F.lit(0))).cast("long"))
    each = rounded.withColumn("row", F.explode(F.sequence(F.lit(1).cast("long"), "rows")))
    copies = F.floor(F.col("copies") / F.col("rows")) + F.when(F.col("row") <= F.col("copies") % F.col("rows"), 1).otherwise(0)
    return each.select(F.col("id").alias(id_col), "size", "source_size", "target", copies.alias("copies"),
                       (copies * F.col("size")).alias("taken"))
