"""Detection and masking of personal data: tax ids (CPF), licence plates,
mail addresses and phone numbers, in typed columns and in free text.

Patterns are case-insensitive and never match inside a longer run of
letters or digits. Counting uses ``regexp_count`` (non-overlapping, leftmost
first) in a single aggregate pass over the table, then an unpivot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_L = r"(?<![\p{L}\p{N}])"
_R = r"(?![\p{L}\p{N}])"

# Sensitive-data patterns: name and regular expression.
PATTERNS = {
    "cpf": _L + r"(?:[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}|[0-9]{11})" + _R,
    "placa": _L + r"(?:[A-Z]{3}[- ]?[0-9]{4}|[A-Z]{3}[0-9][A-Z][0-9]{2})" + _R,
    "email": _L + r"[A-Z0-9._%+\-]+@[A-Z0-9\-]+(?:\.[A-Z0-9\-]+)+" + _R,
    "telefone": _L + r"\([0-9]{2}\) ?[0-9]{4,5}-[0-9]{4}" + _R,
}

REDACTED = "[REMOVIDO]"


def pattern(name: str) -> str:
    return "(?i)" + PATTERNS[name]


def any_pattern() -> str:
    # Mail first, so digits inside an address are removed with the address.
    order = ["email", "cpf", "telefone", "placa"]
    return "(?i)(?:" + "|".join(PATTERNS[n] for n in order) + ")"


def scan_sensitive(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows with a match and match counts per text column and pattern."""
    cols = columns or [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    aggs = []
    for c in cols:
        for p in PATTERNS:
            n = F.coalesce(F.regexp_count(F.col(c), F.lit(pattern(p))), F.lit(0))
            aggs.append(F.count_if(n > 0).alias(f"r__{c}__{p}"))
            aggs.append(F.sum(n).cast("bigint").alias(f"m__{c}__{p}"))
    wide = df.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column_name"), F.lit(p).alias("pattern"),
                        F.col(f"r__{c}__{p}").alias("rows_with_match"),
                        F.coalesce(F.col(f"m__{c}__{p}"), F.lit(0).cast("bigint")).alias("matches"))
               for c in cols for p in PATTERNS]
    return wide.select(F.inline(F.array(*entries)))


def _digits(c: Column) -> Column:
    return F.regexp_replace(c, "[^0-9]", "")


def mask_cpf(c: Column) -> Column:
    d = _digits(c)
    return F.when(c.isNull(), None).when(F.length(d) == 11, F.concat(F.lit("***.***.***-"), F.substring(d, 10, 2))) \
        .otherwise(F.lit("***"))


def mask_plate(c: Column) -> Column:
    p = F.regexp_replace(F.upper(c), "[- ]", "")
    return F.when(c.isNotNull(), F.concat(F.substring(p, 1, 3), F.lit("****")))


def mask_email(c: Column) -> Column:
    domain = F.substring_index(c, "@", -1)
    return F.when(c.isNotNull(), F.concat(F.substring(c, 1, 1), F.lit("***@"), domain))


def mask_phone(c: Column) -> Column:
    d = _digits(c)
    return F.when(c.isNotNull(), F.concat(F.lit("(**) *****-"), F.substring(d, -4, 4)))


def redact_text(c: Column) -> Column:
    """Replace every sensitive match in free text by a marker."""
    return F.regexp_replace(c, any_pattern(), REDACTED)


def mask_sensitive(holders: DataFrame) -> DataFrame:
    """Policyholder rows with identifiers masked and notes redacted."""
    return holders.select(
        "holder_id", "nome",
        mask_cpf(F.col("cpf")).alias("cpf"),
        mask_plate(F.col("placa")).alias("placa"),
        mask_email(F.col("email")).alias("email"),
        mask_phone(F.col("telefone")).alias("telefone"),
        "marca", "modelo",
        redact_text(F.col("observacao")).alias("observacao"),
        "created_at",
    )
