"""Comparing a Spark result with DuckDB SQL or with rows built by hand."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with every Parquet file of ``tables_dir`` as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def assert_same_rows(df: DataFrame, cols: list[str], rows: list[tuple]) -> None:
    """The DataFrame has exactly these columns and, ignoring order, these rows."""
    assert df.columns == cols, (df.columns, cols)
    got = normalized(df.collect())
    want = normalized(rows)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing)[:5]} extra {list(extra)[:5]}"


def assert_matches_sql(df: DataFrame, tables_dir: str, sql: str) -> None:
    cols, rows = duckdb_rows(tables_dir, sql)
    assert_same_rows(df, cols, rows)
