"""Column profile of a table: rows, NULLs, blanks, distinct values and the
table's count of exact duplicate rows. One aggregate per table (the distinct
counts share one expand-and-aggregate), plus one distinct-rows count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frota.functions import text as tx


def quality_report(df: DataFrame, table_name: str) -> DataFrame:
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        if f.dataType.simpleString() == "string":
            aggs.append(F.count_if(tx.is_blank(c)).alias(f"b{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"b{i}"))
        aggs.append(F.count_distinct(c).alias(f"d{i}"))
    wide = df.agg(*aggs)
    distinct_rows = df.distinct().select(F.count(F.lit(1))).scalar()
    entries = [F.struct(F.lit(table_name).alias("table_name"), F.lit(f.name).alias("column_name"),
                        F.col("_rows").alias("rows"), F.col(f"n{i}").alias("null_count"),
                        F.col(f"b{i}").alias("blank_count"), F.col(f"d{i}").alias("distinct_count"))
               for i, f in enumerate(fields)]
    return (wide.select(F.inline(F.array(*entries)), F.col("_rows"))
            .select("table_name", "column_name", "rows", "null_count", "blank_count", "distinct_count",
                    (F.col("rows") - distinct_rows).alias("duplicate_rows")))
