"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables.

Rows travel through Arrow, so NULL and NaN stay distinct.  Values are
normalised (zoned timestamps to naive UTC, lists to tuples) and doubles are
compared with a small relative tolerance; row order is ignored.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``folder`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in sorted(os.listdir(folder)):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    return con


def _norm(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    return value


def _sort_key(row):
    return tuple((v is None, isinstance(v, float) and math.isnan(v), repr(v) if v is not None else "")
                 for v in row)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    table = df.toArrow()
    return table.column_names, [tuple(_norm(v) for v in r.values()) for r in table.to_pylist()]


def duckdb_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    table = con.sql(sql).to_arrow_table()
    return table.column_names, [tuple(_norm(v) for v in r.values()) for r in table.to_pylist()]


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return a == b or abs(a - b) <= rel * max(abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(a, b))
    return a == b


def differences(spark_df, con, sql: str, rel: float = 1e-9, limit: int = 5) -> list[str]:
    """Human-readable differences between the two results (empty when equal)."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(con, sql)
    if s_cols != d_cols:
        return [f"columns differ: spark={s_cols} duckdb={d_cols}"]
    if len(s_rows) != len(d_rows):
        return [f"row counts differ: spark={len(s_rows)} duckdb={len(d_rows)}"]
    s_rows.sort(key=_sort_key)
    d_rows.sort(key=_sort_key)
    out = []
    for a, b in zip(s_rows, d_rows):
        if not _same(a, b, rel):
            out.append(f"spark={a} duckdb={b}")
            if len(out) >= limit:
                break
    return out
