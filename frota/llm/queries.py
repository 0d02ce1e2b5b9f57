"""Corpus jobs over a data folder: one function for each operator, ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frota.llm import (decontamination, exact_duplicates, importance_resampling, language_id, license_digests,
                       phrase_mining, repeated_passages, simhash, source_mixing, url_rules, vector_search, warc_archive)
from frota.tables import table_path

#: Which hosts and paths a crawl may keep.
URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block")]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def documents_like_good_ones(spark: SparkSession, folder: str) -> DataFrame:
    """Draw the documents most like those labelled as good and not toxic, in the share that these have of all labelled ones."""
    labels, wanted = table(spark, folder, "labels"), (F.col("quality") == 1) & (F.col("toxic") == 0)
    share = labels.select(F.avg(wanted.cast("int"))).first()[0]
    return importance_resampling.resample(table(spark, folder, "documents"), labels.where(wanted).select("doc_id"),
                                          importance_resampling.SHARE if share is None else share)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives with one member for each record, and read them back."""
    return warc_archive.archive_pages(table(spark, folder, "pages"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The known licences that documents are or that their lines name."""
    return license_digests.find_licenses(table(spark, folder, "documents"), license_digests.known_licenses(spark))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and group of near duplicates."""
    return simhash.near_duplicates(table(spark, folder, "documents"), shingle=3, radius=2)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from three quarters of the labelled ones."""
    return language_id.identify(table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best partners of every fiftieth embedding."""
    return vector_search.top_k(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 50 bytes that an earlier one holds."""
    kept = repeated_passages.without_repeats(table(spark, folder, "documents").select("doc_id", "text"), length=50)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix with weighted sources takes from each document."""
    return source_mixing.mix(table(spark, folder, "documents"), weights=(5, 2, 1), most=3)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the crawl rules allow each page's url."""
    return url_rules.judge(table(spark, folder, "pages"), spark.createDataFrame(URL_RULES, "host string, path string, verdict string"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which of its items."""
    found = decontamination.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"), window=10)
    return found.select("doc_id", F.col("n_words").cast("long").alias("n_words"), F.col("n_hit").cast("long").alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have the same text, and which of them stays."""
    return exact_duplicates.find_duplicates(table(spark, folder, "documents"))


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Phrases of two to four words that hang together, the first 2000 of each language."""
    found = phrase_mining.mine_phrases(table(spark, folder, "documents"), least=30, within_pct=80, top=2000)
    return found.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("times").alias("a"), F.col("left_times").alias("l"),
                        F.col("right_times").alias("r"), F.col("words_in_lang").alias("n"), "score")
