"""Order-insensitive comparison of Spark results with DuckDB or Python results."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter
from pathlib import Path

import duckdb

STORE_TABLES = ["status_history", "flight_store", "passenger_store", "booking_lines", "airport_csv"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def tuples(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in STORE_TABLES:
        path = Path(tables_dir) / f"{name}.parquet"
        if path.exists():
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    rel = con.sql(sql)
    return list(rel.columns), tuples(rel.fetchall())


def assert_same(got: Counter, expected: Counter, limit: int = 5) -> None:
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"missing {sum(missing.values())} rows, e.g. {list(missing)[:limit]}; "
        f"extra {sum(extra.values())} rows, e.g. {list(extra)[:limit]}"
    )
