"""Compare a Spark result with equivalent SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_equal(spark_df, sql: str, data_dir: str, digits: int = 4):
    """Return (ok, message). Rows are compared as multisets: sorted with doubles rounded to
    ``digits`` places, then compared pairwise with doubles equal to a relative 1e-9."""
    got = [tuple(_norm(v, 15) for v in r) for r in spark_df.collect()]
    con = duck(data_dir)
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    want = [tuple(_norm(v, 15) for v in r) for r in res.fetchall()]
    if list(spark_df.columns) != cols:
        return False, f"columns differ: spark {spark_df.columns} sql {cols}"

    def order(row):
        return _key(tuple(_norm(v, digits) for v in row))

    g, w = sorted(got, key=order), sorted(want, key=order)
    if len(g) == len(w) and all(_close(a, b) for a, b in zip(g, w)):
        return True, f"{len(g)} rows"
    missing = [r for r in w if r not in g][:5]
    extra = [r for r in g if r not in w][:5]
    return False, f"spark {len(g)} rows, sql {len(w)} rows; only in sql {missing}; only in spark {extra}"
