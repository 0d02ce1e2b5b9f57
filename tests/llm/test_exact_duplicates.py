"""Exact duplicates against groups of plain Python strings."""

import hashlib
import random
import re
from collections import defaultdict

import pandas as pd

from frota.llm import exact_duplicates


def test_groups_match_plain_grouping(spark, monkeypatch):
    monkeypatch.setattr(exact_duplicates, "group_count", lambda spark: 1)
    rng = random.Random(3)
    rows = [(i, rng.choice(["a b", "a  b", "a\tb ", "A b", "x" * rng.randrange(200), None, "", " "])) for i in range(3000)]
    rows += [(7, "seven"), (7, "seven"), (7, "other"), (None, "no id"), (None, "no id"), (None, "seven"), (9000, "É x"), (9001, "É x"), (9002, "long " * 300_000)]
    docs = spark.createDataFrame([(*r, 1, True) for r in rows], "doc_id long, text string, digest int, first boolean").repartition(5)
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub("[\x20\x09-\x0d]+", " ", text or "")].append(i)
    want = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        want += [(str(i), str(keep), len(ids), hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    for counters in (1, 3, 1000):
        got = exact_duplicates.find_duplicates(docs, counters=counters).collect()
        assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in got) == sorted(want)
        kept = [r for r in got if r.kept]
        assert len({r.text_sha256 for r in kept}) == len(kept) == len(groups)
        assert all(r.doc_id == r.keep_id for r in kept)


def test_frequent_values_are_never_missed(spark):
    rng = random.Random(4)
    values = ["hot"] * 300 + ["warm"] * 120 + [str(rng.randrange(5000)) for _ in range(580)]
    rng.shuffle(values)
    found = exact_duplicates.frequent(spark.createDataFrame([(v,) for v in values], "v string").repartition(7), "v", 10)
    found = {r.v for r in found.collect()}
    assert {"hot", "warm"} <= found and len(found) <= 10


def test_counts_are_too_small_by_a_bounded_part():
    counts = exact_duplicates.shrink(pd.Series({"a": 9, "b": 5, "c": 2, "d": 2}), 2)
    assert counts.to_dict() == {"a": 7, "b": 3}


def test_empty_table(spark):
    assert exact_duplicates.find_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
