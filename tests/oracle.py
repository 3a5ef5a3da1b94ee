"""Run a report and its DuckDB reference SQL over the same folder and compare rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

SOURCE_TABLES = ("app_reviews", "app_catalog", "review_import_rows", "app_releases",
                 "review_authors", "app_installs")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9) + 0.0
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_sql(con, sql):
    rel = con.sql(sql)
    return rel.columns, sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_key)


def assert_same(df, con, sql):
    cols, expected = rows_of_sql(con, sql)
    assert df.columns == cols
    got = rows_of_spark(df)
    assert len(got) == len(expected)
    assert got == expected
