"""Compare a Spark query result with the DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, Row

TABLES = ["txns", "batches", "uploads", "upload_lines", "registrations", "job_events", "bus_messages",
          "http_requests", "predict_requests"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(tables_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def norm(v, digits: int | None = None):
    """A hashable form: nested values as tuples, floats kept (or rounded to ``digits`` significant digits)."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        x = float(v)
        if math.isnan(x):
            return "nan"
        if math.isinf(x):
            return "inf" if x > 0 else "-inf"
        if digits is None:
            return x
        if abs(x) < 1e-9:
            return 0.0
        return float(f"{x:.{digits}g}")
    if isinstance(v, Row):
        return tuple(sorted((str(k), norm(x, digits)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((str(k), norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def close(a, b) -> bool:
    """Equal, with floats compared to a relative and absolute tolerance of 1e-9."""
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def _sorted(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda r: repr(norm(r, 6)))


def rows_of_spark(df: DataFrame) -> list[tuple]:
    return _sorted([tuple(norm(x) for x in r) for r in df.collect()])


def rows_of_sql(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, _sorted([tuple(norm(x) for x in r) for r in res.fetchall()])


def diff(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, show: int = 3) -> str | None:
    """None when equal, else a short description of the first differences."""
    cols, want = rows_of_sql(con, sql)
    if cols != df.columns:
        return f"columns differ: spark {df.columns} sql {cols}"
    got = rows_of_spark(df)
    if len(got) != len(want):
        return f"row counts differ: spark={len(got)} sql={len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not close(g, w)]
    if not bad:
        return None
    return f"{len(bad)} rows differ, e.g.\n" + "\n".join(f" spark {g}\n sql   {w}" for g, w in bad[:show])
