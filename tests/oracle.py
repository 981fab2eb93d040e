"""Compare a Spark query with DuckDB reference SQL over the same landed tables."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import os

import duckdb

TABLES = (
    "listing_pages", "activity_run_feed", "pipeline_run_feed", "trigger_run_feed",
    "stored_pipeline_runs", "stored_activity_runs", "load_requests",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canonical_json(v):
    if v is None:
        return None
    try:
        return json.dumps(json.loads(v), sort_keys=True)
    except ValueError:
        return v


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def _row(values, json_at) -> tuple:
    return tuple(_canonical_json(v) if i in json_at else _norm(v) for i, v in enumerate(values))


def rows_of_spark(df, json_at=()) -> list[tuple]:
    return sorted((_row(r, json_at) for r in df.collect()), key=_key)


def rows_of_sql(con, sql: str, json_at=()) -> list[tuple]:
    return sorted((_row(r, json_at) for r in con.execute(sql).fetchall()), key=_key)


def assert_same(df, con, sql: str, json_cols=()) -> None:
    """Equal as multisets of rows; ``json_cols`` are compared as JSON values."""
    json_at = {df.columns.index(c) for c in json_cols}
    got = rows_of_spark(df, json_at)
    want = rows_of_sql(con, sql, json_at)
    assert len(got) == len(want), f"{len(got)} rows, the SQL gives {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"\nspark: {g}\nsql:   {w}"
