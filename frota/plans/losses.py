"""Source texts that typing turns into NULL, so that the source or the rule can be mended."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frota.functions import locale_br as br
from frota.functions import text as tx


def reference_month(text: Column) -> Column:
    return br.first_of_month(br.year_digits(text), br.month_number(br.month_word(text)))


#: How each checked column is converted, by bronze table.
CONVERSIONS: dict[str, dict[str, Callable[[Column], Column]]] = {
    "raw_fipe": {"valor": br.parse_brl, "data_consulta": reference_month},
    "raw_susep": {"indice_roubo_percentual": br.parse_br_number, "veiculos_expostos": br.parse_br_number, "numero_sinistros": br.parse_br_number},
    "raw_seguros": {"valor_seguro": br.parse_brl, "franquia": br.parse_brl},
}


def conversion_losses(rows: DataFrame, table_name: str) -> DataFrame:
    """Each distinct text of the table's converted columns that says something but converts to NULL.

    Texts are counted first, so each is converted once. Header lines that stand
    among the theft-risk rows do not count.
    """
    if "nome_completo" in rows.columns:
        rows = rows.where(~F.coalesce(F.upper("nome_completo").startswith("FABRICANTE"), F.lit(False)))
    text, conversions = F.col("raw_text"), CONVERSIONS[table_name]
    texts = rows.select("origem_arquivo", "data_ingestao", F.inline(F.array(*(
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("raw_text")) for c in conversions))))
    by_file = texts.where(text.isNotNull()).groupBy("column_name", "raw_text", "origem_arquivo").agg(
        F.count("*").alias("rows"), F.min("data_ingestao").alias("first_seen"), F.max("data_ingestao").alias("last_seen"))
    counted = by_file.groupBy("column_name", "raw_text").agg(
        F.sum("rows").alias("rows"), F.count("origem_arquivo").alias("files"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
    lost = F.lit(False)
    for name, convert in conversions.items():
        lost = lost | ((F.col("column_name") == name) & convert(text).isNull())
    return counted.where(~tx.is_blank(text) & lost).select(F.lit(table_name).alias("table_name"), "*")
