"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
from datetime import date, datetime, timezone

import duckdb

TABLES = ["series_spec", "feed_payloads", "bar_history", "scalar_history", "panel_members", "param_grid",
          "study_panels", "study_history"]


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"create view {name} as select * from read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return v.astimezone(timezone.utc).isoformat()
    if isinstance(v, date):
        return v.isoformat()
    return v


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, sql: str, data_dir: str) -> None:
    cols, expected = duckdb_rows(sql, data_dir)
    assert cols == spark_df.columns, (cols, spark_df.columns)
    got = normalise(tuple(r) for r in spark_df.collect())
    want = normalise(expected)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
