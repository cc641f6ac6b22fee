"""Comparing a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

STORE_TABLES = (
    "store_customer", "invoice", "invoice_line", "track", "album", "artist", "genre",
    "media_type", "employee", "playlist", "playlist_track",
    "signup", "payment",
)


def duck(location: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in STORE_TABLES:
        path = os.path.join(location, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return decimal.Decimal(value).normalize()
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, int) and not isinstance(value, bool):
        return decimal.Decimal(value).normalize()
    return value


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in df.collect()), key=repr)


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, sorted((tuple(_norm(v) for v in row) for row in rel.fetchall()), key=repr)


def assert_same(df, con, sql: str) -> None:
    cols, expected = rows_of_sql(con, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = rows_of_spark(df)
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    diff = [(g, e) for g, e in zip(got, expected) if g != e]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
