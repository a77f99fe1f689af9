"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb


def duck_rows(sql: str, folder: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return con.execute(sql).fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _key(row, digits: int):
    return tuple((x is None, str(type(x)), (round(x, digits) if isinstance(x, float) else x) if x is not None else 0)
                 for x in row)


def normalise(rows, digits: int = 6) -> list[tuple]:
    """Rows with NaN as NULL and decimals as floats, sorted on values rounded to ``digits``."""
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=lambda r: _key(r, digits))


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def same_value(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def same_rows(got: list[tuple], want: list[tuple]) -> bool:
    return len(got) == len(want) and all(
        len(g) == len(w) and all(same_value(x, y) for x, y in zip(g, w)) for g, w in zip(got, want))


def assert_same(df, sql: str, folder: str, digits: int = 4) -> None:
    got = normalise(spark_rows(df), digits)
    want = normalise(duck_rows(sql, folder), digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(same_value(x, y) for x, y in zip(g, w)), f"{g} != {w}"
