"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(value):
    if value is None:
        return None
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return format(value.normalize(), "f") if value == value.to_integral() else str(value.normalize())
    if isinstance(value, (dt.datetime, dt.date)):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_canon(v) for v in value)
    return value


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_canon(v) for v in row) for row in df.collect()), key=repr)


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, sorted((tuple(_canon(v) for v in row) for row in cur.fetchall()), key=repr)


def assert_same(df, base_dir: str, sql: str) -> None:
    names, expected = rows_of_sql(duck(base_dir), sql)
    assert list(df.columns) == names, (df.columns, names)
    got = rows_of_spark(df)
    assert len(got) == len(expected), (len(got), len(expected))
    got_set, expected_set = set(got), set(expected)
    missing = [r for r in expected if r not in got_set][:5]
    extra = [r for r in got if r not in expected_set][:5]
    assert got == expected, {"missing": missing, "extra": extra}
