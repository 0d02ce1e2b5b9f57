"""Phrases against counts of every stretch of words in plain Python."""

import random
import re
from collections import Counter

from frota.llm import phrase_mining


def slow_phrases(rows, least, within_pct, top):
    counts, sizes = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = [w for w in re.split("[ \t]", piece) if w]
            sizes[lang] += len(words)
            for n in range(1, 5):
                for i in range(len(words) - n + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i:i + n])] += 1
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in frequent.items():
            if any(100 * b >= within_pct * a and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
                   for q, b in frequent.items() if len(q) > len(p)):
                continue
            score, _, l, r = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, sizes[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


def made_up(rng, words):
    text = []
    for _ in range(rng.randrange(120)):
        text += rng.choice([[rng.choice(words)], ["the", "Old", "red", "Door"], ["red", "door"], ["ha"] * rng.randrange(5)])
        text.append(rng.choice(["", "", "", ".", ",\n", "\t", "\x0b"]))
    return " ".join(text)


def test_phrases_match_slow_counts(spark, monkeypatch):
    rng = random.Random(8)
    words = ["a", "a-b", "a\x01b", "b", "c", "the", "É", "of", "a b"]
    rows = [(rng.choice(["en", "pt", None]), made_up(rng, words)) for _ in range(300)]
    rows += [("en", None), ("en", ""), ("xx", " , "), ("pt", "red door " * 9000), rows[0], rows[0], ("rare", "one two")]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, text string, words int, rank int").repartition(5)
    for in_shard, least, within_pct, top in ((2_000_000, 5, 80, 2000), (2000, 30, 50, 7)):
        monkeypatch.setattr(phrase_mining, "WORDS_IN_SHARD", in_shard)
        got = sorted(map(tuple, phrase_mining.mine_phrases(docs, least, within_pct, top).collect()))
        want = slow_phrases(rows, least, within_pct, top)
        assert got == want and len(want) > 10


def test_tables_without_phrases(spark):
    for rows in ([], [("en", "one two"), ("en", None)]):
        assert phrase_mining.mine_phrases(spark.createDataFrame(rows, "lang string, text string")).collect() == []
