"""Helpers to compare a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["businesses", "business_updates", "checkins", "users", "tips", "reviews", "polarity_words"]


def duck(root: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return (0,)
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=False)
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (1, float(f"{v:.{digits}g}"))
    if isinstance(v, (list, tuple)):
        return (3, tuple(_norm(x, digits) for x in v))
    if isinstance(v, dict):
        return (4, tuple(sorted((k, _norm(x, digits)) for k, x in v.items())))
    if isinstance(v, (dt.datetime, dt.date)):
        return (5, v.isoformat())
    return (6, v) if isinstance(v, str) else (1, v)


def rows_of(values, digits=9):
    return sorted(tuple(_norm(v, digits) for v in row) for row in values)


def spark_rows(df, digits=9):
    return rows_of([tuple(r) for r in df.collect()], digits)


def sql_rows(con, sql, digits=9):
    return rows_of(con.execute(sql).fetchall(), digits)


def assert_same(df, con, sql, digits=9):
    got = spark_rows(df, digits)
    want = sql_rows(con, sql, digits)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    for i, (a, b) in enumerate(zip(got, want)):
        assert a == b, f"row {i} differs:\n spark {a}\n sql   {b}"
    names = [c.lower() for c in df.columns]
    sql_names = [d[0].lower() for d in con.execute(sql).description]
    assert names == sql_names, f"columns {names} != {sql_names}"
