"""Text normalisation as Column expressions (all JVM-side, no Python UDF).

Two accent foldings exist on purpose. Join keys fold a fixed list of 46
Portuguese letters (``JOIN_KEY_ACCENTS``), so keys stay stable whatever else a
name holds. Name matching folds every Latin letter with a diacritic to its
base letter (``latin_fold_table``), built once from the Unicode decomposition.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accented letters folded by join keys, lower case then upper case, and the
# plain letters they fold to, position by position.
JOIN_KEY_ACCENTS = "áàâãäéèêëíìîïóòôõöúùûüçÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇ"
JOIN_KEY_PLAIN = "aaaaaeeeeiiiiooooouuuucAAAAAEEEEIIIIOOOOOUUUUC"

# Whole-string brand aliases applied after normalisation.
BRAND_ALIASES = {
    "VW": "VOLKSWAGEN",
    "VOLKS": "VOLKSWAGEN",
    "GM": "CHEVROLET",
    "CHEV": "CHEVROLET",
    "MB": "MERCEDES-BENZ",
    "MERCEDES": "MERCEDES-BENZ",
    "MERCEDES BENZ": "MERCEDES-BENZ",
}

# Model tokens that carry no identity (valves, fuel, gearbox, engine tags).
MODEL_STOP_TOKENS = [
    "16V", "8V", "FLEX", "MT", "AT", "CVT", "TURBO", "TSI", "MPI",
    "GASOLINA", "ALCOOL", "ETANOL", "DIESEL", "HIBRIDO", "HYBRID",
]

# Brands written with a space (or hyphen) that a name cell starts with.
COMPOUND_BRANDS = [
    "ALFA ROMEO", "MERCEDES BENZ", "MERCEDES-BENZ", "ROLLS ROYCE", "LAND ROVER",
    "AGRALE CAMINHOES", "AGRALE TRATORES", "CHERY EQ",
]

# Unicode white space for regexes (Java's \s alone is ASCII-only).
WS = r"(?U)\s"


@lru_cache(maxsize=1)
def latin_fold_table() -> tuple[str, str]:
    """Source and target strings for ``translate``: every Latin-script letter
    or ordinal sign whose compatibility decomposition starts with one ASCII
    letter maps to that letter (``ç`` to ``c``, ``ñ`` to ``n``, ``º`` to ``o``).
    """
    src, dst = [], []
    for cp in list(range(0x00C0, 0x0250)) + list(range(0x1E00, 0x1F00)) + [0x00AA, 0x00BA]:
        ch = chr(cp)
        base = unicodedata.normalize("NFKD", ch)
        if not base or not base[0].isascii() or not base[0].isalpha():
            continue
        if any(not unicodedata.combining(c) for c in base[1:]):
            continue
        src.append(ch)
        dst.append(base[0])
    return "".join(src), "".join(dst)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_latin(c) -> Column:
    """Fold Latin diacritics to the base letter (wide table)."""
    src, dst = latin_fold_table()
    return F.translate(_col(c), src, dst)


def squash_ws(c) -> Column:
    """Collapse runs of Unicode white space to one space and trim both ends."""
    inner = F.regexp_replace(_col(c), WS + "+", " ")
    return F.regexp_replace(inner, "^ | $", "")


def normalize_text(c) -> Column:
    """NULL to '', fold, upper-case, anything outside [A-Z0-9 ] to a space,
    collapse spaces and trim last (so 'VW.' becomes 'VW')."""
    folded = F.upper(fold_latin(F.coalesce(_col(c), F.lit(""))))
    spaced = F.regexp_replace(folded, "[^A-Z0-9 ]", " ")
    return F.trim(F.regexp_replace(spaced, " +", " "))


def _alias_map() -> Column:
    pairs = []
    for k, v in BRAND_ALIASES.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.create_map(*pairs)


def canonical_brand(c) -> Column:
    """Normalised brand with whole-string aliases resolved."""
    norm = normalize_text(c)
    return F.coalesce(F.try_element_at(_alias_map(), norm), norm)


def model_key(c) -> Column:
    """Normalised model without stop tokens; order and repeats kept."""
    norm = normalize_text(c)
    stop = F.array(*[F.lit(t) for t in MODEL_STOP_TOKENS])
    tokens = F.filter(F.split(norm, " "), lambda t: (t != "") & ~F.array_contains(stop, t))
    return F.array_join(tokens, " ")


def split_brand_model(c) -> Column:
    """Split a risk name cell into ``struct(marca, modelo)``.

    Fold, upper-case and squash white space; split at the first ' - '; else
    after the longest compound brand followed by a space (its '-' written as a
    space); else at the first space. One word gives an empty model; NULL gives
    NULL parts.
    """
    s = squash_ws(F.upper(fold_latin(_col(c))))
    dash_pos = F.instr(s, " - ")
    # Compound brands, longest first so 'AGRALE CAMINHOES' beats a shorter one.
    compound_brand = None
    compound_model = None
    for name in sorted(COMPOUND_BRANDS, key=len, reverse=True):
        hit = s.startswith(name + " ")
        rest = F.trim(F.substring(s, len(name) + 2, 1 << 30))
        plain = name.replace("-", " ")
        compound_brand = (F.when(hit, F.lit(plain)) if compound_brand is None
                          else compound_brand.when(hit, F.lit(plain)))
        compound_model = (F.when(hit, rest) if compound_model is None
                          else compound_model.when(hit, rest))
    space_pos = F.instr(s, " ")
    first_word = F.when(space_pos > 0, F.substring_index(s, " ", 1)).otherwise(s)
    after_space = F.when(space_pos > 0, F.trim(F.substring(s, space_pos + 1, 1 << 30))).otherwise(F.lit(""))
    after_dash = F.trim(F.substring(s, dash_pos + 3, 1 << 30))
    brand = (F.when(s.isNull(), F.lit(None).cast("string"))
             .when(dash_pos > 0, F.trim(F.substring_index(s, " - ", 1)))
             .otherwise(F.coalesce(compound_brand, first_word)))
    model = (F.when(s.isNull(), F.lit(None).cast("string"))
             .when(dash_pos > 0, after_dash)
             .otherwise(F.coalesce(compound_model, after_space)))
    return F.struct(brand.alias("marca"), model.alias("modelo"))


def clean_name(c, upper: bool = False) -> Column:
    """Trim and collapse inner white space; optionally upper-case."""
    out = squash_ws(_col(c))
    return F.upper(out) if upper else out


def join_key(*cols) -> Column:
    """Vehicle join key: parts joined by a space, the 46 listed accents folded,
    lower-cased, each run outside [a-z0-9] replaced by one '_'. Any NULL part
    makes the key NULL (``concat``, not ``concat_ws``)."""
    parts = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(" "))
        parts.append(_col(c))
    joined = F.concat(*parts)
    folded = F.lower(F.translate(joined, JOIN_KEY_ACCENTS, JOIN_KEY_PLAIN))
    return F.regexp_replace(folded, "[^a-z0-9]+", "_")


def model_slug(c) -> Column:
    """Each character outside ASCII letters and digits becomes '_', then lower."""
    return F.lower(F.regexp_replace(_col(c), "[^A-Za-z0-9]", "_"))


def first_line(c) -> Column:
    """Text before the first line break, trimmed of white space."""
    return squash_edges(F.regexp_extract(_col(c), r"^([^\r\n]*)", 1))


def squash_edges(c) -> Column:
    """Trim Unicode white space at both ends, inner spacing kept."""
    return F.regexp_replace(_col(c), "^" + WS + "+|" + WS + "+$", "")


def is_blank(c) -> Column:
    """True for '' or text made only of (Unicode) white space."""
    return F.regexp_like(_col(c), F.lit("^" + WS + "*$"))
