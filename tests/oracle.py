"""Run a SQL statement in DuckDB over the test tables and compare with a Spark result."""

from __future__ import annotations

import math
import os

import duckdb


def duck(sql: str, sf_dir: str, tables: list[str]):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf_dir, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def same_rows(df, expected_rows):
    got = rows_of(df)
    want = sorted((tuple(_norm(v) for v in r) for r in expected_rows), key=repr)
    return got, want
