"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets of rows."""

from __future__ import annotations

import math
import os

import duckdb

from clearstat.sources.schemas import ALL_TABLES


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, dict):
        v = list(v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ALL_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = [tuple(_norm(x) for x in r) for r in cur.fetchall()]
    return cols, rows


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = [tuple(_norm(x) for x in r) for r in df.collect()]
    return list(df.columns), rows


def assert_same(df, sql: str, folder: str, float_tol: float = 1e-6) -> None:
    scols, srows = spark_rows(df)
    dcols, drows = duck_rows(sql, folder)
    assert scols == dcols, f"columns differ: {scols} vs {dcols}"
    srows.sort(key=_key)
    drows.sort(key=_key)
    assert len(srows) == len(drows), f"row counts differ: spark {len(srows)} duckdb {len(drows)}"
    for a, b in zip(srows, drows):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= float_tol * max(1.0, abs(y)), f"{a} != {b}"
            else:
                assert x == y, f"{a} != {b}"
