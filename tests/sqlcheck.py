"""Compare a Spark result with DuckDB SQL over the same parquet tables, as multisets of rows."""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("section_votes", "candidacies", "party_list", "known_places", "gazetteer", "city_buildings", "count_feed")


def norm(v, digits: int = 6):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v.asDict(recursive=False).values())
    if isinstance(v, dict):
        return tuple(norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    return v


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def rows_of(df, columns=None, digits: int = 6) -> Counter:
    columns = columns or df.columns
    return Counter(tuple(norm(r[c], digits) for c in columns) for r in df.collect())


def sql_rows(con, sql: str, columns, digits: int = 6) -> Counter:
    rel = con.sql(sql)
    idx = [rel.columns.index(c) for c in columns]
    return Counter(tuple(norm(row[i], digits) for i in idx) for row in rel.fetchall())


def assert_same(df, con, sql: str, digits: int = 6) -> None:
    rel_cols = con.sql(sql).columns
    assert sorted(df.columns) == sorted(rel_cols), (df.columns, rel_cols)
    got, want = rows_of(df, df.columns, digits), sql_rows(con, sql, df.columns, digits)
    assert got == want, f"extra={list((got - want).items())[:3]} missing={list((want - got).items())[:3]}"
