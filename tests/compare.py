"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["stations", "air_readings", "weather_obs", "train_rows", "val_rows", "score_requests", "forecasts"]


def duck(data_dir: str, sql: str):
    """The statement's result as an Arrow table (keeps NULL apart from NaN)."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).to_arrow_table()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is None:
            ts = ts.tz_localize("UTC")
        return ("ts", int(ts.tz_convert("UTC").value // 1000))
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(table, cols: list[str]) -> list[tuple]:
    recs = table.select(cols).to_pylist()
    return [tuple(_norm(r[c]) for c in cols) for r in recs]


def _key(row):
    def one(x):
        if x is None:
            return (0, 0.0, "")
        if isinstance(x, (int, float)) and not isinstance(x, bool):
            return (1, float(x), "")
        return (2, 0.0, repr(x))

    return tuple(one(x) for x in row)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, (int, float)) and isinstance(b, (int, float)):
            if math.isinf(a) or math.isinf(b):
                return a == b
            return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
        return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def spark_rows(sdf, cols: list[str]) -> list[tuple]:
    recs = sdf.select(*cols).collect()
    return [tuple(_norm(r[c]) for c in cols) for r in recs]


def assert_same(sdf, data_dir: str, sql: str, rel: float = 1e-9, key: list[str] | None = None):
    """Assert that the Spark DataFrame and the SQL result hold the same rows (as a multiset)."""
    cols = sdf.columns
    expected = duck(data_dir, sql)
    assert list(expected.column_names) == cols, (list(expected.column_names), cols)
    got = spark_rows(sdf, cols)
    exp = rows_of(expected, cols)
    assert len(got) == len(exp), (len(got), len(exp))
    if key:
        idx = [cols.index(k) for k in key]
        gmap = {tuple(r[i] for i in idx): r for r in got}
        emap = {tuple(r[i] for i in idx): r for r in exp}
        assert set(gmap) == set(emap), sorted(set(gmap) ^ set(emap), key=repr)[:5]
        bad = [(gmap[k], emap[k]) for k in emap if not _close(gmap[k], emap[k], rel)]
        assert not bad, bad[:5]
        return
    g = sorted(got, key=_key)
    e = sorted(exp, key=_key)
    bad = [(x, y) for x, y in zip(g, e) if not _close(x, y, rel)]
    assert not bad, bad[:5]
