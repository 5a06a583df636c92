"""Compare a Spark result with DuckDB running reference SQL over the same extracts."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from agora.sources.tables import SCHEMAS, table_path


def duckdb_rows(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    try:
        for name in SCHEMAS:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
        return con.execute(sql).fetchall()
    finally:
        con.close()


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, Decimal):
        return value.normalize()
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v) if v is not None else (True, "", 0) for v in row)


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, repr(v)) for v in r))


def assert_same_rows(spark_rows, duck_rows):
    left = normalized(spark_rows)
    right = normalized(duck_rows)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs duckdb {len(right)}"
    for a, b in zip(left, right):
        assert a == b, f"first difference: spark {a} vs duckdb {b}"
