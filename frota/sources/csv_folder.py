"""Folders of real CSV snapshot files, streamed by Spark's CSV reader.

Files are listed without their contents. Their header lines are found first;
then each header layout is read with its own column names, so files with
reordered or missing columns line up. No file is ever held in memory whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frota.sources.landed_csv import BRONZE_TYPES, split_fields
from frota.tables import DECLARED_COLUMNS


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(file_path, modified_at, size_bytes)`` of every ``.csv`` file below ``folder``."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").load(folder)
    return files.select(F.col("path").alias("file_path"), F.col("modificationTime").alias("modified_at"), F.col("length").alias("size_bytes"))


def header_layouts(spark: SparkSession, paths: list[str]) -> list[tuple[list[str], list[str]]]:
    """Each distinct header with the files that have it. Files without any line are left out."""
    # Within a task, lines are numbered in the order in which the file holds them.
    lines = (spark.read.text(paths).where(F.col("_metadata.file_block_start") == 0)
             .select("value", F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))).alias("path"), F.monotonically_increasing_id().alias("nth")))
    first = lines.groupBy("path").agg(F.min_by("value", "nth").alias("line"))
    names = F.transform(split_fields(F.col("line")), lambda name: F.coalesce(name, F.lit("")))
    return [(r.header, r.paths) for r in first.groupBy(names.alias("header")).agg(F.collect_list("path").alias("paths")).collect()]


def read_layout(spark: SparkSession, header: list[str], paths: list[str]) -> DataFrame:
    """Rows of files with one header, all columns text, with the path and landing time of their file."""
    schema = ", ".join(f"c{i} string" for i in range(len(header)))
    rows = (spark.read.schema(schema).option("header", True).option("multiLine", True).option("escape", '"').csv(paths))
    # Of a repeated name, the first column counts. Empty fields are null.
    named = [F.nullif(F.col(f"c{i}"), F.lit("")).alias(name) for i, name in enumerate(header) if name and name not in header[:i]]
    return rows.select(*named, F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_modification_time").alias("modified_at"))


def read_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Rows of all files, columns matched by header name; absent ones are null."""
    layouts = header_layouts(spark, paths)
    if not layouts:
        raise ValueError(f"none of {len(paths)} files has a header line")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), (read_layout(spark, *layout) for layout in layouts))


def paths_of(files: DataFrame, folder: str) -> list[str]:
    paths = [r.file_path for r in files.select("file_path").collect()]
    if not paths:
        raise FileNotFoundError(f"no .csv file has landed in {folder}")
    return paths


def newest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the newest file below ``folder``; of equally new ones, that with the greatest path.

    No other file is read. A folder without files is an error.
    """
    newest = list_files(spark, folder).orderBy(F.desc("modified_at"), F.desc("file_path")).limit(1)
    return read_files(spark, paths_of(newest, folder))


def bronze_table(spark: SparkSession, folder: str, source: str, run_ts: Column | None = None) -> DataFrame:
    """All landed files of a source as its bronze table: declared columns and types, then the file name and load time.

    The load time is the newest landing time unless ``run_ts`` is given.
    """
    files = list_files(spark, folder)
    rows = read_files(spark, paths_of(files, folder))
    as_text = lambda name: F.col(name) if name in rows.columns else F.lit(None).cast("string")
    typed = [BRONZE_TYPES[source].get(name, lambda c: c)(as_text(name)).alias(name) for name in DECLARED_COLUMNS[source]]
    loaded = files.select(F.max("modified_at")).scalar() if run_ts is None else run_ts
    return rows.select(*typed, F.regexp_extract("file_path", "[^/]+$", 0).alias("origem_arquivo"), loaded.alias("data_ingestao"))
