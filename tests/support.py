"""Helpers for tests: data folders, DuckDB reference queries, row comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ["user_cdc", "emp_changes", "emp_master", "dim_employee", "emp_updates",
          "emp_snapshots", "emp_timesheets", "customer", "events", "orders"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def data_dir(scale: str) -> str:
    return str(Path(data_root()) / scale)


def duck(data_folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for name in TABLES:
        path = Path(data_folder) / f"{name}.parquet"
        if path.exists():
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df, columns=None) -> list[tuple]:
    columns = columns or df.columns
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def duck_rows(con, sql: str, columns=None) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    idx = [names.index(c) for c in columns] if columns else range(len(names))
    return [tuple(_norm(r[i]) for i in idx) for r in rows]


def assert_same_rows(got: list[tuple], expected: list[tuple], label: str = "") -> None:
    g, e = Counter(got), Counter(expected)
    if g != e:
        missing = list((e - g).elements())[:5]
        extra = list((g - e).elements())[:5]
        raise AssertionError(
            f"{label}: {len(got)} rows vs {len(expected)} expected; "
            f"missing {missing}; unexpected {extra}")
