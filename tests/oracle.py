"""Compare a Spark result with SQL run by DuckDB over the same Parquet tables."""

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(folder: str) -> "duckdb.DuckDBPyConnection":
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(f"{folder}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def rows_of(values):
    return sorted((tuple(_norm(v) for v in r) for r in values), key=_key)


def assert_same(spark_df, folder: str, sql: str, columns=None):
    cols = columns or spark_df.columns
    got = rows_of(tuple(r[c] for c in cols) for r in spark_df.collect())
    con = duck(folder)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want_raw = res.fetchall()
    idx = [names.index(c) for c in cols]
    want = rows_of(tuple(r[i] for i in idx) for r in want_raw)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs oracle {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference: spark {g} vs oracle {w}"
