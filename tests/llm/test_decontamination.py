"""Benchmark passages against a search at every place, on texts made up for the test."""

import random
import re

from frota.llm import decontamination


def slow(docs, items):
    def words(t):
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    windows = [(i, w[k:k + 10]) for i, t in items for w in [words(t)] for k in range(max(1, len(w) - 9)) if w]
    out = []
    for d, t in docs:
        w = words(t)
        hit, found = set(), set()
        for i, x in windows:
            for k in range(len(w) - len(x) + 1):
                if w[k:k + len(x)] == x:
                    hit.update(range(k, k + len(x)))
                    found.add(str(i))
        out.append((d, len(w), len(hit), sorted(found)))
    return out


def test_hits_match_a_search_at_every_place(spark):
    rng = random.Random(4)
    some = "the a of Straße é x1 river stone lamp bridge".split()

    def prose(n):
        return rng.choice([" ", "  ", ", ", ".\n"]).join(rng.choice(some) for _ in range(n))

    items = [(i, prose(rng.choice([10, 11, 14, 30]))) for i in range(20)]
    items += [(100, "rare words only"), (101, "rare"), (102, "Four small words here"), (103, None), (104, "..."), (105, items[3][1]), (106, "a b c d e f g")]
    docs = []
    for i in range(60):
        text = rng.choice([t for _, t in items if t])
        docs.append((i, prose(rng.randrange(80)) + " " + (text if i % 3 else text[:len(text) // 2]) + " " + prose(rng.randrange(9))))
    docs += [(70, None), (71, ""), (72, "--"), (73, "RARE"), (74, "rare words only rare words only"), (5, "the"), (None, "é rare"), (5, "the"), (80, " ".join([items[3][1]] * 40))]
    frame = spark.createDataFrame([(*d, "k") for d in docs], "doc_id long, text string, key string")
    got = [tuple(r) for r in decontamination.contaminated(frame, spark.createDataFrame(items, "item_id long, text string")).collect()]
    assert sorted(got, key=str) == sorted(slow(docs, items), key=str)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert [tuple(r) for r in decontamination.contaminated(docs, items.limit(0)).collect()] == [(1, 2, 0, [])]
    assert decontamination.contaminated(docs.limit(0), items).count() == 0
