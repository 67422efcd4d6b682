"""Run DuckDB over the stored tables and compare with a Spark result."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import os

import duckdb


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        q = v.quantize(decimal.Decimal("0.01"))
        return str(q) if q == v else str(v)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dict):
        return json.dumps({k: norm(x) for k, x in sorted(v.items())}, sort_keys=True)
    if isinstance(v, (list, tuple)):
        return json.dumps([norm(x) for x in v])
    if hasattr(v, "asDict"):
        return norm(v.asDict(recursive=True))
    return v


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


def rows_of_spark(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql):
    return sorted((tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)
