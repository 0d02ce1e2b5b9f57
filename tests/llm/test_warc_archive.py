"""WARC archives by an exact round trip, on pages made up for the test."""

import base64
import gzip
import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from frota.llm import warc_archive


@pytest.mark.parametrize("least", [0, 10])
def test_round_trip(spark, monkeypatch, least):
    monkeypatch.setattr(warc_archive, "ARCHIVE", 2000)
    rows = [(i, f"http://a.com/{i} ü\r\nX: y", ("<p>é" + "x" * (i % 7)) * (1 + i % 3 * 40)) for i in range(90)]
    rows += [(200, None, None), (201, "", ""), (202, "u", "WARC/1.1\r\n\r\n\r\n"), (203, "u", "a\x00\n\n"), (None, "u", "unlike"), (None, "u", rows[1][2]), (5, "v", rows[5][2])]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, place string").repartition(3)
    got = [tuple(r) for r in warc_archive.archive_pages(pages, least).collect()]
    want, left = [], {}
    for i, _, html in rows:
        left.setdefault((html or "").encode(), []).append(i)
    for data, ids in left.items():
        ids = sorted(ids, key=lambda i: (i is not None, i or 0))
        for n, i in enumerate(ids):
            again = len(data) >= least and n < len(ids) - 1
            want.append((i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "revisit" if again else "response", ids[-1] if again else None))
    assert sorted(got, key=str) == sorted(want, key=str)


def test_each_record_can_be_read_alone(spark, tmp_path):
    pages = spark.createDataFrame([(i, "u", f"page {i}") for i in range(20)], "page_id long, url string, html string")
    records = warc_archive.write_archives(pages, f"{tmp_path}/whole")
    index = warc_archive.normalise(warc_archive.first_copies(records, 0), f"{tmp_path}/records").collect()
    texts = set()
    for r in index:
        with open(r.archive, "rb") as f:
            f.seek(r.offset)
            member = zlib.decompressobj(31)
            text = member.decompress(f.read(r.length))
            assert member.eof and not member.unused_data and text.startswith(b"WARC/1.1\r\nWARC-Type: response")
            texts.add(text.split(b"\r\n\r\n")[2].decode())
        lines = open(f"{r.archive}.index").read().splitlines()
        assert lines[r.place].startswith(f"{r.offset}\t{r.length}\t<urn:page:")
        assert gzip.open(r.archive).read().count(b"WARC/1.1") == len(lines)
    assert texts == {f"page {i}" for i in range(20)}


def test_small_archives_spread_over_tasks(spark):
    archives = spark.createDataFrame([(f"a/{i}", n) for i in range(40) for n in range(3)], "archive string, place int").coalesce(1)
    dealt = warc_archive.one_task_each(archives).groupBy(F.spark_partition_id().alias("task")).agg(F.count_distinct("archive").alias("archives")).collect()
    assert len(dealt) > 20 and sum(r.archives for r in dealt) == 40


def test_empty_table(spark):
    assert warc_archive.archive_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
