"""Compare a Spark result with DuckDB running the reference SQL over the same extracts."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

SOURCE_TABLES = ["geo_region", "geo_nation", "customer_master", "part_catalog", "order_header",
                 "order_line", "customer_updates", "account_arrivals"]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        path = Path(source_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v != 0 else decimal.Decimal(0)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df, places: int = 6):
    return [tuple(_norm(v, places) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str, places: int = 6):
    return [tuple(_norm(v, places) for v in r) for r in con.execute(sql).fetchall()]


def assert_same(df, con, sql: str, places: int = 6) -> int:
    """Multiset equality of rows, columns in order; floats rounded to ``places``."""
    got = Counter(rows_of_spark(df, places))
    want = Counter(rows_of_duck(con, sql, places))
    if got != want:
        extra = list((got - want).elements())[:5]
        missing = list((want - got).elements())[:5]
        raise AssertionError(
            f"{sum(got.values())} rows vs {sum(want.values())} expected; "
            f"unexpected {extra}; missing {missing}"
        )
    return sum(got.values())
