"""Finding known licence texts by the digest of their canonical form.

Two licence texts are the same if they differ only in case, punctuation, white
space, title, copyright statements and spellings that mean the same. The
canonical form drops these differences, so that a join on digests compares
entire texts. What is looked up is each document as a whole and each of its lines, since short
licence notices stand on a line of their own.
"""

from __future__ import annotations

import re
from functools import reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FOLDER = Path(__file__).parent / "licenses"

#: Spellings that count as equal in licence texts.
SPELLINGS = {
    "acknowledgement": "acknowledgment", "authorisation": "authorization", "authorised": "authorized", "centre": "center",
    "favour": "favor", "fulfil": "fulfill", "fulfilment": "fulfillment", "honour": "honor", "initialise": "initialize", "judgement": "judgment",
    "labour": "labor", "licence": "license", "licences": "licenses", "licenced": "licensed", "noncommercial": "non commercial", "offence": "offense", "organisation": "organization",
    "organise": "organize", "practise": "practice", "programme": "program", "recognise": "recognize", "sublicence": "sublicense",
    "sub license": "sublicense", "utilisation": "utilization", "whilst": "while", "wilful": "willful",
}

#: Short notices by the licence that they name.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0"],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "Licensed under the Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0"],
    "GPL-3.0-only": ["This work is licensed under the GNU General Public License, version 3"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License"],
    "MPL-2.0": ["Licensed under the Mozilla Public License, Version 2.0"],
}

#: Patterns in the bundled texts and what as many files of the same licence have there.
VARIANTS = [
    (r"(?s)(END OF TERMS AND CONDITIONS).*", r"\1"), (r"(?s)END OF TERMS AND CONDITIONS.*", ""),
    (r"https?://", "http://"), (r"https?://", "https://"), (r"licenses/why-not", "philosophy/why-not"),
    (r"(and this permission notice) shall", r"\1 (including the next paragraph) shall"), (r"NONINFRINGEMENT", "NON-INFRINGEMENT"),
    (r"(?m)^\d\. (?=Redistributions|Neither)", ""), (r"HOLDER OR CONTRIBUTORS", "OWNER OR CONTRIBUTORS"), (r"HOLDER OR CONTRIBUTORS", "HOLDERS OR CONTRIBUTORS"),
]

#: Words after "copyright" in the terms themselves, where a wrapped line may begin with it.
TERMS = ("also|and|are|disclaimers?|doctrines|holders?|if|interest|laws?|licen[cs]es?|like|line|notices?|on|or|owners?|ownership|patent|"
         "permission|rights?|statements?|those|treaty")
#: Lines that state who holds the copyright. A list may count its items with "(c)", so that a year must follow it.
COPYRIGHT = (rf"(?m)^\W*(?:copyright(?!\W+(?:{TERMS})\b)(?:\W.*)?|\(c\)\W*\d{{4}}\b.*|©.*|all rights reserved\W*)$")
NO_WORD = r"[^\p{L}\p{N}\n]+"
#: A first line that only names the licence, in canonical words.
TITLE = (r"^[ \n]*(?:the )?(?:mit|expat|isc|(?:(?:new|modified|revised|simplified) )?bsd(?: [23] clause)?|[23] clause bsd) license"
         r"(?: (?:mit|expat|isc|bsd [23] clause))? *\n(?=[ \n]*[^ \n])")


def canonical(text: Column) -> Column:
    """Lower-case words without copyright statements and punctuation, lines kept apart."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(text), COPYRIGHT, ""), NO_WORD, " ")

    def respelled(t: Column) -> Column:
        # Few texts hold any of the spellings, and a plain search tells which far sooner than a pattern.
        some = reduce(Column.__or__, [F.contains(t, F.lit(word)) for word in SPELLINGS])
        return F.when(some, reduce(lambda u, pair: F.regexp_replace(u, rf"\b{pair[0]}\b", pair[1]), SPELLINGS.items(), t)).otherwise(t)

    # As the only element of an array the plain text is made once, however often it is searched.
    return F.transform(F.array(plain), respelled)[0]


def digest(words: Column) -> Column:
    """Digest of canonical words without a title; single spaces or line ends part them."""
    return F.sha2(F.trim(F.regexp_replace(F.regexp_replace(words, TITLE, ""), r"[ \n]{2,}|\n", " ")), 256)


def variants(text: str) -> list[str]:
    """The text with each choice of ``VARIANTS``."""
    forms = {text}
    for pattern, other in VARIANTS:
        forms |= {re.sub(pattern, other, form) for form in forms}
    return sorted(forms)


def known_licenses(spark: SparkSession) -> DataFrame:
    """``(license, text)``: the texts that come with this package in all variants, and the short notices."""
    texts = [(p.stem, form) for p in sorted(FOLDER.glob("*.txt")) for form in variants(p.read_text(encoding="utf-8"))]
    return spark.createDataFrame(texts + [(k, t) for k, all_ in NOTICES.items() for t in all_], "license string, text string")


def find_licenses(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, whole, licenses)`` for each row of ``docs``.

    ``whole`` is the licence that the entire text is, or null; ``licenses`` are
    those of the text and of all its lines, sorted. Null and empty texts have
    none. ``known`` has ``license`` and ``text``; rows without words are left out,
    and of licences with the same canonical text the first by name counts.
    """
    names = (known.select("license", canonical(F.col("text")).alias("words")).where(F.col("words").rlike(r"[^ \n]"))
             .groupBy(digest(F.col("words")).alias("digest"))
             .agg(F.min("license").alias("license")))
    # Every document sends one row that always finds a partner, so that none is lost in the join.
    mark = docs.sparkSession.range(1).select(F.lit("").alias("digest"), F.lit(None).cast("string").alias("license"))
    text = F.coalesce(F.col("words"), F.lit(""))
    lines = F.transform(F.array_distinct(F.split(text, r"\n")), lambda line: F.struct(F.lit(False).alias("all"), F.sha2(F.trim(line), 256).alias("digest")))
    units = F.concat(F.array(F.struct(F.lit(True).alias("all"), F.lit("").alias("digest")),
                             F.struct(F.lit(True).alias("all"), digest(text).alias("digest"))), lines)
    rows = (docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), canonical(F.col(text_col)).alias("words"))
            .select("row", "id", F.explode(units).alias("unit")).select("row", "id", "unit.*"))
    found = rows.join(names.unionByName(mark), "digest")
    return (found.groupBy("row", "id").agg(F.min(F.when(F.col("all"), F.col("license"))).alias("whole"),
                                           F.array_sort(F.collect_set("license")).alias("licenses"))
            .select(F.col("id").alias(id_col), "whole", "licenses"))
