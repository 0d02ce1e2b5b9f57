"""Parsing of Brazilian-format numbers, money and month texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Portuguese month names, January to December.
MONTHS_PT = [
    "janeiro", "fevereiro", "março", "abril", "maio", "junho",
    "julho", "agosto", "setembro", "outubro", "novembro", "dezembro",
]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_br_number(c) -> Column:
    """pt-BR number text to double: drop '.', ',' becomes the point, keep
    digits, point and minus; anything unparsable (or '-') is NULL."""
    s = F.replace(F.replace(_col(c), F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    kept = F.regexp_replace(s, r"[^0-9.\-]", "")
    return F.nullif(kept, F.lit("")).try_cast("double")


def parse_brl(c) -> Column:
    """Money text to double: keep digits and commas, comma becomes the point;
    no digit gives NULL ('R$ 45.000,00' is 45000.0, 'n/d' NULL)."""
    kept = F.regexp_replace(_col(c), r"[^0-9,]", "")
    has_digit = F.regexp_like(kept, F.lit("[0-9]"))
    return F.when(has_digit, F.replace(kept, F.lit(","), F.lit(".")).try_cast("double"))


def month_word(c) -> Column:
    """First run of Unicode letters, case kept; NULL if none."""
    return F.regexp_substr(_col(c), F.lit(r"\p{L}+"))


def year_digits(c) -> Column:
    """First run of four digits as a number; NULL if none."""
    return F.regexp_substr(_col(c), F.lit("[0-9]{4}")).try_cast("bigint")


def _month_map() -> Column:
    pairs = []
    for i, name in enumerate(MONTHS_PT, start=1):
        pairs += [F.lit(name), F.lit(i).cast("bigint")]
    return F.create_map(*pairs)


def month_number(word) -> Column:
    """Portuguese month name (any case) to 1-12; else NULL."""
    return F.try_element_at(_month_map(), F.lower(_col(word)))


def first_of_month(year, month) -> Column:
    """First day of the month; NULL when a part is missing or out of range."""
    y, m = _col(year), _col(month)
    ok = y.between(1, 9999) & m.between(1, 12)
    return F.when(ok, F.make_date(y.cast("int"), m.cast("int"), F.lit(1)))
