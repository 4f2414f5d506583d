"""Compare a Spark result with DuckDB expected-result SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("orders_raw", "order_updates", "order_landing", "environments")


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return con


def canon(value):
    """One comparable form per value: numbers as floats, instants as UTC text, nulls as None."""
    if value is None:
        return None
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        try:
            value = value.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(value, float) and math.isnan(value):
        return None
    if type(value).__name__ in ("NaTType", "NAType"):
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (int, float, Decimal)):
        return float(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "to_pydatetime"):
        return canon(value.to_pydatetime())
    return value


def _key(row):
    return tuple((v is None, "" if v is None else (str(type(v).__name__), v)) for v in row)


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def rows_of_spark(df):
    return [tuple(canon(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(canon(v) for v in r) for r in con.sql(sql).fetchall()]


def assert_same_rows(spark_rows, duck_rows, columns=None):
    a = sorted(spark_rows, key=_key)
    b = sorted(duck_rows, key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs expected {len(b)}"
    for i, (ra, rb) in enumerate(zip(a, b)):
        assert len(ra) == len(rb), f"column counts differ at row {i}"
        for j, (x, y) in enumerate(zip(ra, rb)):
            name = columns[j] if columns else j
            assert _close(x, y), f"row {i} column {name}: spark {ra} vs expected {rb}"


def assert_matches_sql(df, folder, sql):
    con = duck(folder)
    rel = con.sql(sql)
    assert list(df.columns) == list(rel.columns), f"columns differ: {df.columns} vs {rel.columns}"
    assert_same_rows(rows_of_spark(df), rows_of_duck(con, sql), list(df.columns))
