"""Compare a Spark result with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os
from decimal import Decimal

import duckdb
import pandas as pd

TABLES = ["transfers", "tran_type_log", "row_changes", "topic_messages"]


def duck(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    # A zone far from UTC: the SQL must not depend on the session's time zone.
    con.execute("SET TimeZone = 'Asia/Kolkata'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, datetime.datetime):
        return pd.Timestamp(v).tz_convert("UTC").tz_localize(None) if v.tzinfo else pd.Timestamp(v)
    if isinstance(v, datetime.date):
        return pd.Timestamp(v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        lst = v.tolist()
        if isinstance(lst, list):
            return tuple(_norm(x) for x in lst)
        return _norm(lst)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in df[columns].itertuples(index=False, name=None)]
    return sorted(out, key=_sort_key)


def _sort_key(x):
    if x is None:
        return (0,)
    if isinstance(x, tuple):
        return (2, tuple(_sort_key(e) for e in x))
    if isinstance(x, (int, float)) and not isinstance(x, bool):
        return (1, "num", x)
    return (1, str(type(x)), x)


def assert_same(spark_df, base: str, sql: str) -> None:
    got = spark_df.toPandas()
    want = duck(base, sql)
    cols = list(got.columns)
    assert list(want.columns) == cols, (list(want.columns), cols)
    g, w = rows(got, cols), rows(want, cols)
    assert len(g) == len(w), (len(g), len(w))
    for a, b in zip(g, w):
        assert a == b, (a, b)
