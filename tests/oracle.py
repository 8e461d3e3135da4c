"""Comparison of Spark results with reference SQL evaluated by DuckDB."""

from __future__ import annotations

import math
import os
from importlib import resources

import duckdb
import pandas as pd

from relstrength.sources.tables import SCHEMAS


def sql_text(package: str, name: str) -> str:
    return resources.files(package).joinpath(name).read_text(encoding="utf-8")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SCHEMAS:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places) + 0.0
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().date() if v == v.normalize() else v.to_pydatetime()
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(pdf: pd.DataFrame, places: int) -> list[tuple]:
    out = []
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(x, places) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, con: duckdb.DuckDBPyConnection, sql: str, places: int = 9) -> int:
    """Asserts equal column names and equal row multisets; returns the row count."""
    got = spark_df.toPandas()
    want = con.execute(sql).df()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = rows_of(got, places), rows_of(want, places)
    assert len(g) == len(w), (len(g), len(w))
    # Values beside a rounding border may differ by one unit of the last place.
    unit = 1.01 * 10.0**-places
    for a, b in zip(g, w):
        assert all(x == y or (isinstance(x, float) and isinstance(y, float) and abs(x - y) <= unit) for x, y in zip(a, b)), (a, b)
    return len(g)
