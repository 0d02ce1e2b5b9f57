"""Small generic DataFrame operators the layer builds are made of."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from frota.functions import text as tx


def csv_scan(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Header CSV (UTF-8, BOM tolerated, doubled quotes, quoted line breaks);
    types from ``schema``, else inferred."""
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def newest_file(files: DataFrame) -> DataFrame:
    """The single newest file of a listing (modified time, then path)."""
    return files.orderBy(F.col("modified_at").desc(), F.col("file_path").desc()).limit(1)


def file_lineage(df: DataFrame, run_ts: dt.datetime, path_col: str | None = None) -> DataFrame:
    """Add the source file's base name and the load time."""
    path = F.col(path_col) if path_col else F.col("_metadata.file_path")
    return df.withColumn("origem_arquivo", F.regexp_extract(path, r"([^/]+)$", 1)) \
             .withColumn("data_ingestao", F.lit(run_ts).cast("timestamp"))


def safe_cast_project(df: DataFrame, spec: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Select, rename and cast ``(source, target, type)``; bad values become NULL."""
    return df.select(*[F.col(src).try_cast(typ).alias(dst) for src, dst, typ in spec])


def lowercase_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*[c.lower() for c in df.columns])


def optional_columns(df: DataFrame, order: Sequence[str], types: dict[str, str] | None = None) -> DataFrame:
    """Fixed column order; absent columns become typed NULLs."""
    types = types or {}
    return df.select(*[F.col(c) if c in df.columns else F.lit(None).cast(types.get(c, "string")).alias(c)
                       for c in order])


def drop_blank_keys(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    cond = None
    for c in cols:
        ok = F.coalesce(F.col(c), F.lit("")) != ""
        cond = ok if cond is None else cond & ok
    return df.where(cond)


def drop_header_rows(df: DataFrame, col: str, prefix: str = "FABRICANTE") -> DataFrame:
    """Drop stray header lines (text starting with ``prefix``); NULL is kept."""
    return df.where(F.col(col).isNull() | ~F.upper(F.col(col)).startswith(prefix))


def drop_unpriced(df: DataFrame, col: str = "valor_float") -> DataFrame:
    return df.where(F.col(col).isNotNull())


def distinct_rows(df: DataFrame) -> DataFrame:
    return df.distinct()


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Bag union aligned by column name; missing columns become NULL."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def preview(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows under ``order`` (a top-n, not a sample)."""
    return df.orderBy(*order).limit(n)


def coerce_timestamp(c, default=None) -> Column:
    """Text or timestamp to a zone-less timestamp; NULL becomes ``default``."""
    c = F.col(c) if isinstance(c, str) else c
    ts = F.try_to_timestamp(c.cast("string")) if default is None else F.coalesce(
        F.try_to_timestamp(c.cast("string")), F.lit(default).cast("timestamp"))
    return ts.cast("timestamp_ntz")


def run_stamp(run_ts: dt.datetime) -> str:
    """The ``YYYYmmdd_HHMMSS`` label of a run time."""
    return f"{run_ts:%Y%m%d_%H%M%S}"


def clean_brand(c) -> Column:
    return tx.clean_name(c, upper=True)


def ensure_table(spark: SparkSession, database: str, table: str, ddl: str, location: str,
                 partitioned_by: str | None = None) -> None:
    """Create a database and a Parquet table if missing, keeping rows."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    part = f" PARTITIONED BY ({partitioned_by})" if partitioned_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{table} ({ddl}) USING parquet{part} LOCATION '{location}'")
