"""Folders of real CSV files: header layouts, the newest file, odd contents."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from frota.sources import csv_folder


def land(folder, files):
    """Write files whose times are an hour apart, in the order given."""
    for i, (name, content) in enumerate(files):
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode())
        os.utime(path, (1_700_000_000 + 3600 * i,) * 2)
    return str(folder)


def test_newest_file_only(spark, tmp_path):
    folder = land(tmp_path, [("a/x.csv", "marca,modelo\nFiat,Uno\n"), ("b/new + y.csv", "modelo,marca\nKa,Ford\n,\n"), ("b/z.txt", "marca\nno\n")])
    rows = csv_folder.newest_snapshot(spark, folder)
    assert [(r.marca, r.modelo) for r in rows.collect()] == [("Ford", "Ka"), (None, None)]
    assert all(f.endswith("y.csv") for f in rows.inputFiles())


def test_folder_without_files(spark, tmp_path):
    for read in (csv_folder.newest_snapshot, lambda *a: csv_folder.bronze_table(*a, "fipe")):
        with pytest.raises(FileNotFoundError):
            read(spark, str(tmp_path))


def test_large_file_is_read_in_parts(spark, tmp_path):
    lines = "".join(f'Fiat,"Uno {i}, ""Way""",{i},Flex\n' for i in range(200_000))
    folder = land(tmp_path, [("large.csv", "marca,modelo,ano,combustivel\n" + lines), ("empty.csv", ""), ("header.csv", "marca,modelo")])
    rows = csv_folder.bronze_table(spark, folder, "fipe", F.lit(dt.datetime(2025, 1, 1)))
    assert rows.agg(F.count("*"), F.sum("ano"), F.count_if(F.col("modelo").endswith('"Way"')), F.count("valor")).first() == (200_000, 19_999_900_000, 200_000, 0)
