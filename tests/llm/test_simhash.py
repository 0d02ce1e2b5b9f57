"""SimHash groups against fingerprints and pairs worked out one by one."""

import random

import numpy as np
import xxhash

from frota.llm import simhash


def slow_fingerprint(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words, word = [], ""
    for c in lowered + " ":
        if c in " \t\n\x0b\x0c\r":
            words, word = words + [word] * bool(word), ""
        else:
            word += c
    grams = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 4)
    monkeypatch.setattr(simhash, "TOGETHER", 2)
    monkeypatch.setattr(simhash, "WORDS_AT_ONCE", 7)
    rng = random.Random(5)
    base = [" ".join(rng.choice("Ab cD e É f g hi".split(" ")) + str(rng.randrange(50)) for _ in range(200)) for _ in range(30)]
    rows = [(i, t) for i, t in enumerate(base)]
    rows += [(100 + i, base[i % 9] + " tail" * (i % 3)) for i in range(40)]
    rows += [(200, None), (201, ""), (202, " \t\n"), (203, "one"), (204, "ONE"), (205, "one two"), (3, base[3]), (3, base[3]), (None, base[4])]
    prints = [slow_fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(group[j] for j in range(len(rows)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(rows))]
    least = {g: min(r[0] for r, h in zip(rows, group) if h == g and r[0] is not None) for g in group}
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, fingerprint int")
    got = [(r.doc_id, r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()]
    order = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(got, key=order) == sorted([(r[0], f"{p:016x}", least[g]) for r, p, g in zip(rows, prints, group)], key=order)


def test_links_over_random_fingerprints(spark):
    rng = np.random.default_rng(2)
    centres = rng.integers(-2**63, 2**63, 40)
    flips = [c ^ np.int64(1 << int(a)) ^ np.int64(1 << int(b)) for c in centres for a, b in rng.integers(0, 63, (12, 2))]
    values = sorted({int(x) for x in [*centres, *flips]})
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    at = {v: k for k, v in enumerate(values)}
    a, b = np.array([(at[r.src], at[r.dst]) for r in links.collect()]).T
    bits = np.array(values)
    x, y = np.nonzero(np.bitwise_count((bits[:, None] ^ bits[None, :]).view(np.uint64)) <= 2)
    assert (simhash.forest(a, b, len(values)) == simhash.forest(x, y, len(values))).all()


def test_links_between_many_tiles_with_equal_counts(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 8)
    monkeypatch.setattr(simhash, "TOGETHER", 3)
    rng = np.random.default_rng(3)
    values = sorted({int(sum(1 << q + int(b) for q, b in zip((0, 16, 32, 47), bits))) for bits in rng.integers(0, 16, (400, 4))})
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    at = {v: k for k, v in enumerate(values)}
    a, b = np.array([(at[r.src], at[r.dst]) for r in links.collect()]).T
    bits = np.array(values)
    x, y = np.nonzero(np.bitwise_count(bits[:, None] ^ bits[None, :]) <= 2)
    assert (simhash.forest(a, b, len(values)) == simhash.forest(x, y, len(values))).all()


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
