"""Generic operators on hand-written rows."""

import datetime as dt

from pyspark.sql import functions as F

from frota.operators import basic


def test_projection_and_cleaning(spark):
    df = spark.createDataFrame([("1", "x", None), ("a", "", "FABRICANTE/MODELO"), ("2", "y", "ok")],
                               "a string, b string, c string")
    cast = basic.safe_cast_project(df, [("a", "n", "int"), ("b", "b", "string")]).collect()
    assert [r.n for r in cast] == [1, None, 2]
    assert basic.drop_header_rows(df, "c").count() == 2
    assert basic.drop_blank_keys(df, ["b"]).count() == 2
    assert basic.optional_columns(df, ["b", "z"]).columns == ["b", "z"]
    assert basic.lowercase_columns(df.toDF("A", "B", "C")).columns == ["a", "b", "c"]


def test_union_lineage_and_csv_scan(spark, tmp_path):
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([(2, "q")], "x int, y string")
    assert sorted(tuple(r) for r in basic.union_by_name([a, b]).collect()) == [(1, None), (2, "q")]
    p = tmp_path / "f.csv"
    p.write_text('﻿a,b\n1,"x,""y"""\n', encoding="utf-8")
    df = basic.file_lineage(basic.csv_scan(spark, str(p), "a int, b string"), dt.datetime(2024, 1, 1))
    r = df.first()
    assert (r.a, r.b, r.origem_arquivo) == (1, 'x,"y"', "f.csv")
    assert basic.run_stamp(dt.datetime(2024, 1, 2, 3, 4, 5)) == "20240102_030405"


def test_ensure_table_keeps_rows(spark, tmp_path):
    loc = str(tmp_path / "obs" / "t")
    basic.ensure_table(spark, "obs_test", "t", "run_id string, dia date", loc, "dia")
    spark.sql("INSERT INTO obs_test.t VALUES ('r1', DATE'2024-01-01')")
    basic.ensure_table(spark, "obs_test", "t", "run_id string, dia date", loc, "dia")
    assert spark.table("obs_test.t").count() == 1
    spark.sql("DROP TABLE obs_test.t")
    spark.sql("DROP DATABASE obs_test")


def test_coerce_timestamp(spark):
    df = spark.createDataFrame([("2024-01-02 03:04:05",), (None,), ("junk",)], "t string")
    got = [r[0] for r in df.select(basic.coerce_timestamp("t", dt.datetime(2020, 1, 1))).collect()]
    assert got == [dt.datetime(2024, 1, 2, 3, 4, 5), dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 1)]
    assert df.select(F.lit(1)).count() == 3
