"""Locations and declared schemas of the landed and layered tables.

A data folder holds one Parquet dataset per table, ``<root>/<name>.parquet``.
Readers only name columns; Catalyst prunes the scan to what a job uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Landed (bronze) tables a data folder provides.
LANDED_TABLES = [
    "raw_fipe", "raw_susep", "raw_seguros", "risk_pages", "price_api_responses",
    "landed_csv", "run_events", "policyholders",
]

# Declared snapshot columns per landed CSV source, in declared order.
DECLARED_COLUMNS = {
    "fipe": ["marca", "modelo", "ano", "combustivel", "valor", "data_consulta"],
    "susep": ["marca", "modelo_susep", "indice_roubo_percentual", "veiculos_expostos",
              "numero_sinistros", "data_extracao"],
    "seguros": ["marca", "modelo", "seguradora", "valor_seguro", "franquia"],
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))
