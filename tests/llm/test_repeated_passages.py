"""Repeated passages against a set of all strings, on texts made up for the test."""

import random

import pytest

from frota.llm import repeated_passages


def expected(rows, length):
    """doc -> kept bytes, by looking every string up among smaller ids."""
    out = []
    for doc, text in rows:
        data = (text or "").encode()
        earlier = set()
        for other, t in rows:
            if doc is not None and other is not None and other < doc:
                b = (t or "").encode()
                earlier.update(b[i:i + length] for i in range(len(b) - length + 1))
        gone = set()
        for i in range(len(data) - length + 1):
            if data[i:i + length] in earlier:
                gone.update(range(i, i + length))
        spans = sum(1 for i in gone if i - 1 not in gone)
        out.append((doc, bytes(b for i, b in enumerate(data) if i not in gone), len(data), len(gone), spans))
    return out


def made_up_rows(seed):
    rng = random.Random(seed)
    words = ["of", "the", "ação", "river", "stone", "über", "a", "lamp", "ninety", "ß"]

    def prose(n):
        return " ".join(rng.choice(words) + str(rng.randrange(30)) for _ in range(n))

    shared = [prose(rng.randrange(8, 60)) for _ in range(6)]
    rows = [(i, " ".join([prose(rng.randrange(1, 40)), rng.choice(shared), prose(5), rng.choice(shared)])) for i in range(40)]
    rows += [(100 + i, rows[3][1]) for i in range(10)]  # exact copies
    rows += [(200, "ab" * 400), (201, "x" + "ab" * 90), (202, "a" * 500), (203, "a" * 49), (204, "a" * 50)]
    rows += [(300, None), (301, ""), (5, rows[7][1]), (5, rows[7][1]), (None, rows[3][1]), (None, None), (-4, rows[9][1])]
    return rows


@pytest.mark.parametrize("length,seed", [(50, 1), (50, 2), (20, 3)])
def test_kept_bytes_match_a_set_of_all_strings(spark, length, seed):
    rows = made_up_rows(seed)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, n_bytes string")
    got = [(r.doc_id, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans)
           for r in repeated_passages.without_repeats(docs, length).collect()]
    order = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(got, key=order) == sorted(expected(rows, length), key=order)


def test_pieces_of_long_texts_hold_every_string_once(monkeypatch):
    monkeypatch.setattr(repeated_passages, "PIECE", 300)
    texts = [(t or "").encode() for _, t in made_up_rows(7)]
    seen = []
    for data, ends, number, offset in repeated_passages.pieces(texts, 50):
        assert len(data) <= 300
        for k, (a, b) in enumerate(zip([0, *ends], ends)):
            assert texts[number[k]][offset[k]:offset[k] + b - a] == data[a:b].tobytes()
            seen += [(number[k], offset[k] + i) for i in range(b - a - 49)]
    assert sorted(seen) == [(k, i) for k, t in enumerate(texts) for i in range(len(t) - 49)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_passages.without_repeats(docs).count() == 0
