"""Order-insensitive comparison of a Spark result with the same result stated in DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb


def _norm(value):
    if hasattr(value, "asDict"):
        return tuple(sorted((k, _norm(v)) for k, v in value.asDict().items()))
    if isinstance(value, decimal.Decimal):
        return format(value.quantize(decimal.Decimal("0.01")) if value.as_tuple().exponent >= -2 else value, "f")
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    return value


def _key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def rows(records) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in records), key=_key)


def duck(sql: str, path: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for file in glob.glob(os.path.join(path, "*.parquet")):
        name = os.path.basename(file)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file}')")
    return rows(con.execute(sql).fetchall())


def spark_rows(df) -> list[tuple]:
    return rows(df.collect())


def assert_same(df, sql: str, path: str) -> None:
    got, want = spark_rows(df), duck(sql, path)
    assert len(got) == len(want), f"{len(got)} rows, the SQL has {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"{a} != {b}"
