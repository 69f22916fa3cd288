"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

from wrenchline.schema import ALL_TABLES


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in ALL_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(t):
    return tuple((x is not None, str(x)) for x in t)


def _row(values) -> tuple:
    """Normalised row; parallel list columns are compared as a multiset of aligned tuples."""
    row = [_norm(x) for x in values]
    lists = [i for i, x in enumerate(row) if isinstance(x, tuple)]
    if len(lists) >= 2 and len({len(row[i]) for i in lists}) == 1:
        zipped = tuple(sorted(zip(*[row[i] for i in lists]), key=_sort_key))
        row = [x for i, x in enumerate(row) if i not in lists] + [zipped]
    return tuple(row)


def rows_of_spark(df) -> Counter:
    return Counter(_row(r) for r in df.collect())


def rows_of_duck(con, sql: str) -> Counter:
    return Counter(_row(r) for r in con.sql(sql).fetchall())


def diff(spark_rows: Counter, duck_rows: Counter, limit: int = 5) -> str:
    extra = list((spark_rows - duck_rows).elements())[:limit]
    missing = list((duck_rows - spark_rows).elements())[:limit]
    return f"spark-only {extra}\nsql-only {missing}"
