"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

from indemnity.sources.tables import RAW_TABLES


def duck(folder: str, tables=RAW_TABLES) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) if abs(v) < 1e12 else float(f"{v:.12g}")
    if isinstance(v, Decimal):
        return Decimal(v).normalize() if v == v else v
    if isinstance(v, int) and not isinstance(v, bool):
        return Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalize(rows, digits: int = 6):
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def sql_rows(folder: str, sql: str):
    return duck(folder).execute(sql).fetchall()


def assert_same(df, folder: str, sql: str, digits: int = 6, ordered: bool = False):
    got = spark_rows(df)
    want = sql_rows(folder, sql)
    if ordered:
        g = [tuple(_norm(v, digits) for v in r) for r in got]
        w = [tuple(_norm(v, digits) for v in r) for r in want]
        assert g == w, _diff(Counter(g), Counter(w))
        return
    g, w = normalize(got, digits), normalize(want, digits)
    assert g == w, _diff(g, w)


def _diff(g: Counter, w: Counter) -> str:
    extra = list((g - w).items())[:5]
    missing = list((w - g).items())[:5]
    return f"rows only in Spark ({sum((g - w).values())}): {extra}\nrows only in SQL ({sum((w - g).values())}): {missing}"
