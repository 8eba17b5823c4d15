"""Comparison of a job's rows with reference SQL run in an embedded engine."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

RAW_TABLES = ("requests_raw", "observations_raw", "stations", "run_log", "request_pages",
              "station_pages")


def run_sql(data_dir: str, sql: str, views: dict[str, str] | None = None) -> tuple[list[str], list[tuple]]:
    """Run a statement over the raw tables and further ``views``, given by name as Parquet folders."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    for name, folder in (views or {}).items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/*.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, float) else round(v, 6))
                 for v in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9,
                     ordered: bool = False) -> None:
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    if not ordered:
        a = sorted(a, key=_key)
        e = sorted(e, key=_key)
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for va, ve in zip(ra, re_):
            if isinstance(va, float) or isinstance(ve, float):
                assert va is not None and ve is not None, f"{ra} vs {re_}"
                assert math.isclose(va, ve, rel_tol=rel, abs_tol=1e-9), f"{ra} vs {re_}"
            else:
                assert va == ve, f"{ra} vs {re_}"


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def check_against_sql(df, data_dir: str, sql: str, ordered: bool = False, views: dict[str, str] | None = None) -> None:
    cols, expected = run_sql(data_dir, sql, views)
    assert cols == df.columns, f"{cols} != {df.columns}"
    assert_same_rows(spark_rows(df), expected, ordered=ordered)
