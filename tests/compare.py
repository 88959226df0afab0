"""Comparing a Spark result with a DuckDB statement over the same stored tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import duckdb

TABLES = ["seeds", "snapshots", "jobs", "attempts", "failed_jobs", "responses"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, json_cols, name):
    if v is None:
        return None
    if name in json_cols and isinstance(v, str):
        return json.dumps(json.loads(v), sort_keys=True)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, (), "") for x in v)
    return v


def rows_of(records, columns, json_cols=()):
    return sorted(
        (tuple(_norm(r[c], json_cols, c) for c in columns) for r in records),
        key=lambda t: tuple((x is None, str(x)) for x in t),
    )


def spark_rows(df, columns, json_cols=()):
    return rows_of([r.asDict() for r in df.select(*columns).collect()], columns, json_cols)


def duck_rows(con, sql, columns, json_cols=()):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    recs = [dict(zip(names, r)) for r in cur.fetchall()]
    return rows_of(recs, columns, json_cols)


def assert_same(df, con, sql, columns=None, json_cols=()):
    columns = columns or df.columns
    got = spark_rows(df, columns, json_cols)
    want = duck_rows(con, sql, columns, json_cols)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference:\n spark {g}\n sql   {w}"
