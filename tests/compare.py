"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

from platewise.sources.tables import SCHEMAS


def duckdb_result(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of ``sql`` with the raw tables of ``root`` as views."""
    con = duckdb.connect()
    for name in SCHEMAS:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, Decimal):
        return round(float(value), 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def sort_key(row: tuple):
    return tuple((v is None, type(v).__name__, v if v is not None else 0) for v in row)


def assert_same_rows(spark_df, expected: tuple[list[str], list[tuple]],
                     ordered: bool = False) -> None:
    exp_cols, exp = expected
    assert spark_df.columns == exp_cols, (spark_df.columns, exp_cols)
    got_rows = [tuple(_norm(v) for v in row) for row in spark_df.collect()]
    exp_rows = [tuple(_norm(v) for v in row) for row in exp]
    assert len(got_rows) == len(exp_rows), (len(got_rows), len(exp_rows))
    if not ordered:
        got_rows, exp_rows = sorted(got_rows, key=sort_key), sorted(exp_rows, key=sort_key)
    for g, e in zip(got_rows, exp_rows):
        assert g == e, (g, e)
