"""Url verdicts against a look at every rule, on urls made up for the test."""

import random

from frota.llm import url_rules

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"),
         ("net", "/fr/", "block"), ("b.net", "/es/a", "allow"), ("c.b.net", "/", "block"), ("net", "/fr/", "allow"), ("x", "", "block"),
         (None, "/", "block")]


def slow(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host, tail = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:cut]), rest[cut:]
    path = tail[:min([tail.find(c) for c in "?#" if c in tail] or [len(tail)])]
    fits = [(len(h + p), len(h), v == "block", h + p, v) for h, p, v in RULES if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[3:] if fits else (None, "allow")))


def test_verdicts_match_a_look_at_every_rule(spark):
    rng = random.Random(1)
    hosts = ["example.com", "WWW.example.com", "a.www.example.com", "xexample.com", "net", "b.net", "c.b.net", "d.c.b.net", "bb.net", "x", "com.x",
             "y.x:80", "example.com.", ".net", "ünï.net", "b\x01a.com"]
    tails = ["", "/", "/en/", "/en/1?x=/es/", "/es/", "/es/ab#/fr/", "/fr/2", "?q", "#f", "/en"]
    urls = [rng.choice(["http", "https", ""]) + "://" + rng.choice(hosts) + rng.choice(tails) for _ in range(500)]
    urls += ["http://big.net/es/" + str(i) for i in range(900)] + [None, "", "no scheme/en/", "a://b.net/://c", "http://\n.net/es/\n"]
    pages = spark.createDataFrame([(i % 700, u, 0) for i, u in enumerate(urls)] + [(None, "http://b.net/es/a", 1)], "page_id long, url string, host int")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = [tuple(r) for r in url_rules.judge(pages, rules).collect()]
    want = [(i % 700, *slow(u)) for i, u in enumerate(urls)] + [(None, *slow("http://b.net/es/a"))]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    assert [tuple(r) for r in url_rules.judge(pages, rules.limit(0)).collect()] == [(1, "a.com", "/", None, "allow")]
    assert url_rules.judge(pages.limit(0), rules).count() == 0
