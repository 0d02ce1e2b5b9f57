"""Compare a Spark result with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

from frota.plans.duckdb_sql import sql_for
from frota.tables import LANDED_TABLES


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in LANDED_TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _sort_key(x):
    if isinstance(x, float):
        x = round(x, 4)
    elif isinstance(x, tuple):
        x = tuple(_sort_key(y) for y in x)
    return (x is None, str(type(x)), x if x is not None else 0)


def _rows(records) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in records]
    return sorted(out, key=lambda r: tuple(_sort_key(x) for x in r))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df) -> list[tuple]:
    return _rows([tuple(r) for r in df.collect()])


def duck_rows(root: str, name: str, sql: str | None = None) -> list[tuple]:
    con = duck(root)
    res = con.execute(sql or sql_for(name))
    return _rows(res.fetchall())


def assert_same(df, root: str, name: str, sql: str | None = None) -> None:
    got = spark_rows(df)
    want = duck_rows(root, name, sql)
    assert len(got) == len(want), f"{name}: {len(got)} rows vs {len(want)} expected"
    for i, (a, b) in enumerate(zip(got, want)):
        assert _close(a, b), f"{name}: row {i} differs\n got  {a}\n want {b}"
