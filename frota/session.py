"""Spark session settings the jobs rely on.

All timestamps are handled in UTC, adaptive execution re-plans joins from
runtime sizes (broadcasting a side only when its materialised size is under
the threshold, splitting skewed partitions otherwise), and ANSI mode stays on:
the operators use ``try_`` forms wherever bad input must become NULL.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings applied to every session built here; a cluster may override them.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "frota", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must point at shared storage. Only when it is
    unset (a local session, as in tests) a fresh folder is made for this run.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a folder on shared storage for a cluster session")
    local = tempfile.mkdtemp(prefix="frota-ckpt-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def scratch_path(spark: SparkSession, name: str) -> str:
    """A sub-folder of the checkpoint folder for intermediate tables."""
    return os.path.join(checkpoint_dir(spark), name)


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Used where one expensive intermediate feeds several branches of a plan:
    it is computed once, and the cut lineage means a lost executor re-reads
    the checkpoint instead of recomputing the branch.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
