"""Allow and block rules for urls as a sort-merge range join.

A host with its labels reversed sorts next to its subdomains, so a rule for a
host and everything below it covers one interval of the sorted urls, and rules
are either nested or apart. Urls and rules are sorted together and split by
range; a sweep over each range keeps a stack of the rules whose interval is
open. Rules that were opened in an earlier range are brought in by joining the
parents of a range's first host.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frota.llm.tables import group_count, stored

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
END = "\x01"  # closes each label of a sort key; sorts before all that a host may hold


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``; empty if there is none."""
    return F.translate(F.regexp_extract(after_scheme(url), r"^[^/?#]*", 0), UPPER, UPPER.lower())


def path_of(url: Column) -> Column:
    """From the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def after_scheme(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(F.translate(host, END, "\x02"), r"\.")), END), F.lit(END))


class Frame:
    """The rules of one host on the stack, by path."""

    def __init__(self, key: str):
        self.key, self.rules, self.lengths = key, {}, []

    def add(self, path: str, rule: str, verdict: str) -> None:
        if path not in self.rules or verdict == "block":
            self.rules[path] = (len(rule), rule, verdict)
        self.lengths = sorted({len(p) for p in self.rules}, reverse=True)

    def match(self, path: str) -> tuple[int, str, str] | None:
        return next((self.rules[path[:n]] for n in self.lengths if path[:n] in self.rules), None)


def sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Judge sorted rows; rules (those with a verdict) come before the urls they cover."""
    stack: list[Frame] = []
    part, seen, answer = None, None, None
    for batch in batches:
        rules, verdicts = [], []
        for p, key, path, rule, verdict in zip(*(batch[c] for c in ("part", "key", "path", "rule", "verdict"))):
            if p != part:
                part, seen, stack = p, None, []
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if verdict is not None:
                if not stack or stack[-1].key != key:
                    stack.append(Frame(key))
                stack[-1].add(path, rule, verdict)
                seen = None
            elif (key, path) != seen:
                found = [m for frame in stack if (m := frame.match(path))]
                # The longest rule wins, of equally long ones that of the longer host.
                answer = max(reversed(found), key=lambda m: m[0]) if found else (0, None, None)
                seen = key, path
            rules.append(answer[1] if verdict is None else None)
            verdicts.append(answer[2] if verdict is None else None)
        out = batch[["id", "host", "path"]].assign(rule=rules, verdict=verdicts)
        yield out[batch["verdict"].isna()]


def judge(pages: DataFrame, rules: DataFrame, default: str = "allow", id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``(id, host, path, rule, verdict)`` for each row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). A
    rule fits its host and all subdomains, if the url's path starts with the
    rule's; the longest wins, and where the same rule is given twice, ``block``.
    Urls that no rule fits get ``default`` and a null rule. Null urls and those
    without ``://`` have an empty host and path. Rules with a null are left out.
    """
    spark = pages.sparkSession
    urls = pages.select(F.col(id_col).alias("id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path")).select(
        "id", F.coalesce("host", F.lit("")).alias("host"), F.coalesce("path", F.lit("")).alias("path"), F.lit(None).cast("string").alias("rule"),
        F.lit(None).cast("string").alias("verdict"))
    given = rules.dropna(subset=["host", "path", "verdict"]).select(
        F.lit(None).cast(urls.schema["id"].dataType).alias("id"), F.lower("host").alias("host"), "path",
        F.concat(F.lower("host"), "path").alias("rule"), "verdict").distinct()
    # Urls of one host are spread by their paths and ids, so that a large host fills several ranges.
    together = urls.unionByName(given).withColumn("key", host_key(F.col("host"))).withColumn(
        "spread", F.when(F.col("verdict").isNull(), F.xxhash64("path", "id")))
    order = ["key", F.col("spread").asc_nulls_first()]
    ranges = stored(together.repartitionByRange(group_count(spark), *order).withColumn("part", F.spark_partition_id()), "url-ranges")
    first = ranges.groupBy("part").agg(F.min("key").alias("first"))
    labels = F.split("first", END)
    parents = F.transform(F.sequence(F.lit(1), F.size(labels) - 1), lambda n: F.concat(F.array_join(F.slice(labels, 1, n), END), F.lit(END)))
    carried = (first.select("part", F.explode(parents).alias("key"))
               .join(given.withColumn("key", host_key(F.col("host"))), "key").withColumn("spread", F.lit(None).cast("long")))
    columns = ["id", "host", "path", "rule", "verdict", "key", "spread", "part"]
    swept = (ranges.select(columns).unionByName(carried.select(columns)).repartition("part")
             .sortWithinPartitions("part", *order)
             .mapInPandas(sweep, urls.schema))
    return swept.select(F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))
