"""Intermediate tables and task sizing shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from frota.session import checkpoint_dir


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new path below the checkpoint folder, which all executors can reach."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet to the shared folder and read it back.

    The stored table cuts the lineage: a lost executor costs a reread, and
    several readers do not compute the table again.
    """
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def group_count(spark: SparkSession) -> int:
    """Number of hash groups for grouped Python work: one for each shuffle partition.

    ``spark.sql.shuffle.partitions`` is the setting that a cluster already sizes
    so that a partition fits a task's memory.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Within this block, each query's shuffle files go as soon as it has ended.

    Fit for a chain of stored tables, where no later query reads them; else they
    stay until the driver collects garbage.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)
