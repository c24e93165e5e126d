"""Comparison of DataFrames with each other and with SQL over a folder of tables."""

from __future__ import annotations

import collections
import os


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, list | tuple):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    return v


def rows_of(df) -> collections.Counter:
    return collections.Counter(tuple(_norm(x) for x in r) for r in df.collect())


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], collections.Counter]:
    import duckdb

    con = duckdb.connect()
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.sql(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{folder}/{name}'")
    res = con.sql(sql)
    return res.columns, collections.Counter(tuple(_norm(x) for x in r) for r in res.fetchall())


def assert_matches_sql(df, folder: str, sql: str) -> None:
    cols, expected = duckdb_rows(folder, sql)
    assert df.columns == cols
    got = rows_of(df)
    assert got == expected, (
        f"only in Spark: {list((got - expected).items())[:3]}; "
        f"only in SQL: {list((expected - got).items())[:3]}"
    )
