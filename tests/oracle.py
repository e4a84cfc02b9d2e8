"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

from loanlens.schemas import LOGS, TABLES


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in (*TABLES, *LOGS):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same(df, con, sql, ordered=False):
    got, want = rows_of_spark(df), rows_of_duck(con, sql)
    if ordered:
        assert got == want, (got[:10], want[:10])
        return
    cg, cw = Counter(got), Counter(want)
    missing = cw - cg
    extra = cg - cw
    assert not missing and not extra, (
        f"{len(got)} vs {len(want)} rows; missing {list(missing.items())[:5]}; extra {list(extra.items())[:5]}")
