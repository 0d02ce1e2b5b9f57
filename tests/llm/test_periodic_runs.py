"""Periodic runs against a search of every period at every word."""

import hashlib
import random

import numpy as np

from frota.llm import periodic_runs


def smallest_period(words):
    return next(q for q in range(1, len(words) + 1) if all(a == b for a, b in zip(words, words[q:])))


def slow_runs(words, least=6, times=4):
    found = []
    for q in range(1, len(words) // times + 1):
        start = 0
        while start < len(words):
            end = start + q
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            if end - start >= max(least, times * q) and smallest_period(words[start:end]) == q:
                found.append((start, end - start, q))
            start = max(start + 1, end - q + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def slow_collapse(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + q <= i < s + n for s, n, q in runs))


def made_up(rng):
    """Words with repeated units of many lengths between random ones."""
    words = []
    for _ in range(rng.randrange(1, 6)):
        unit = [rng.choice("abc") for _ in range(rng.choice([1, 1, 2, 3, 5, 6, 7, 18, 19, 40]))]
        words += (unit * rng.randrange(1, 9))[:rng.randrange(1, 400)] + [rng.choice("abcdefgh") for _ in range(rng.randrange(9))]
    return words


def test_runs_match_slow_search(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "WORDS_AT_ONCE", 300)
    rng = random.Random(11)
    rows = [(i, rng.choice([" ", "\n", " \t "]).join(made_up(rng))) for i in range(150)]
    rows += [(500, None), (501, ""), (502, " \n\t"), (503, "a"), (504, "a " * 5), (505, "a " * 6), (3, rows[3][1]), (None, "É x " * 7), (506, "a b " * 9)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, runs string")
    got = sorted((str(r.doc_id), [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs.periodic_runs(docs).collect())
    want = []
    for i, text in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = slow_runs(words)
        want.append((str(i), runs, slow_collapse(words, runs)))
    assert got == sorted(want)
    assert sum(len(r[1]) for r in want) > 100


def test_other_bounds_and_long_text():
    rng = random.Random(2)
    for least, times in ((1, 3), (12, 5), (6, 4)):
        for _ in range(30):
            words = made_up(rng)
            codes = np.array([ord(w) for w in words]) - 97
            assert [tuple(r) for r in periodic_runs.find_runs(codes, least, times)] == slow_runs(words, least, times)
    unit = np.arange(70_000)
    assert periodic_runs.find_runs(np.tile(unit, 4)).tolist() == [[0, 280_000, 70_000]]


def test_empty_table(spark):
    assert periodic_runs.periodic_runs(spark.createDataFrame([], "doc_id string, text string")).collect() == []


def test_summary_names_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "x a a a a a a b b b b b b b y"), (2, "a b " * 4 + "c c c c c c c c"), (3, None)], "doc_id long, text string")
    one, two, none = sorted(periodic_runs.summarise_runs(docs).collect())
    assert tuple(one)[1:6] == (2, 7, 7, 1, 7000)
    assert one.runs_sha256 == hashlib.sha256(b"1,6,1\n7,7,1\n").hexdigest()
    assert one.collapsed_sha256 == hashlib.sha256(b"x a b y").hexdigest()
    assert tuple(two)[1:6] == (2, 0, 8, 2, 4000)
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(none) == (3, 0, None, None, None, None, empty, empty)
