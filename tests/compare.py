"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duckdb_rows(sql: str, tables_dir: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    got = [c for c in rel.columns]
    assert got == columns, f"columns differ: {got} vs {columns}"
    return rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6)) for x in row)


def same_rows(left: list[tuple], right: list[tuple], rel: float = 1e-6, abs_tol: float = 1e-9) -> None:
    a = sorted((tuple(_norm(x) for x in r) for r in left), key=_key)
    b = sorted((tuple(_norm(x) for x in r) for r in right), key=_key)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, (ra, rb)
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (ra, rb)
            else:
                assert x == y, (ra, rb)
