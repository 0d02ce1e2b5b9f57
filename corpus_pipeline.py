"""Preparing a text corpus in stages: each reads what the one before it kept.

``run(spark, folder)`` applies ``STAGES`` to the documents of a data folder and
writes every stage's result to the shared folder. All stages but the last keep
the columns of ``documents``. Rows are told apart by id, text and source, so that
rows of one id with different texts are judged each by its own. Rows without id
are treated like all others, but take no passages from other documents and lose none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frota.llm import decontamination, language_id, repeated_passages, simhash, source_mixing
from frota.llm.tables import stored
from frota.tables import table_path


def row_key() -> Column:
    """What tells a row from others, never null; keys sort by id, and rows without one come last."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("text", "source").alias("rest"))


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    model = language_id.train(docs)
    # The answer stays a column of its own, so that the model runs once for each row.
    return docs.withColumn("_answer", language_id.predict(F.col("text"), model)).where(F.col("_answer.accepted")).drop("_answer")


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, once."""
    keyed = docs.withColumn("_key", row_key())
    first = simhash.near_duplicates(keyed, shingle=3, radius=2, id_col="_key").select(F.col("component_id").alias("_key")).distinct()
    return keyed.join(first, "_key", "left_semi").dropDuplicates(["_key"]).select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages out that a document with a smaller id holds."""
    kept = repeated_passages.without_repeats(docs, length=50)
    return (kept.withColumn("text", F.when(F.col("n_removed") > 0, repeated_passages.whole_characters(F.col("kept"))).otherwise(F.col("text")))
            .withColumn("n_chars", F.length("text").cast("long")).select(docs.columns))


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    keyed = docs.withColumn("_key", row_key())
    found = decontamination.contaminated(keyed, spark.read.parquet(table_path(folder, "benchmark")), window=10, id_col="_key")
    return keyed.join(found.where(F.col("n_hit") > 0).select("_key").distinct(), "_key", "left_anti").select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop documents so that the sources come near their targets.

    ``copy`` counts each document's copies from 1. If the documents have a column of that name, it is ``copy_2`` and so on.
    """
    name = next(n for n in ("copy", *(f"copy_{i}" for i in range(2, len(docs.columns) + 3))) if n not in docs.columns)
    keyed = docs.withColumn("_key", row_key())
    plan = (source_mixing.mix(keyed, weights=(5, 2, 1), most=3, id_col="_key").groupBy("_key")
            .agg(F.sum("copies").alias("_copies"), F.count("*").alias("_rows")).where(F.col("_copies") > 0))
    # Rows with equal keys share their copies as evenly as whole numbers allow.
    nth = F.row_number().over(Window.partitionBy("_key").orderBy("_key"))
    own = F.floor(F.col("_copies") / F.col("_rows")) + F.when(F.col("_nth") <= F.col("_copies") % F.col("_rows"), 1).otherwise(0)
    return (keyed.join(plan, "_key").withColumn("_nth", nth).withColumn("_own", own).where(F.col("_own") > 0)
            .withColumn(name, F.explode(F.sequence(F.lit(1).cast("long"), "_own"))).select(*docs.columns, name))


STAGES = [
    ("language ID", known_language),
    ("SimHash near-dedup", one_of_each_group),
    ("suffix-array dedup", without_repeats),
    ("benchmark decontamination", without_benchmarks),
    ("mixing sources to target weights", mixed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = spark.read.parquet(table_path(folder, "documents"))
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "corpus-stage")
    return docs
