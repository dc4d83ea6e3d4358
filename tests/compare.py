"""Row-set comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import glob
import math
from decimal import Decimal
import os

import duckdb
import pandas as pd


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None or value is pd.NaT or value is pd.NA:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, (int, float)):
        if isinstance(value, float) and math.isnan(value):
            return None
        return float(value)
    if hasattr(value, "isoformat") and not isinstance(value, str):
        text = value.isoformat()
        return text[:-9] if text.endswith("T00:00:00") else text
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def rows_of(frame: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in frame.itertuples(index=False, name=None):
        out.append(tuple(_norm(v.item() if hasattr(v, "item") else v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(spark_df, con, sql: str, ordered: bool = False, rel: float = 1e-9) -> None:
    got = spark_df.toPandas()
    want = con.execute(sql).fetchdf()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = rows_of(got), rows_of(want)
    assert len(g) == len(w), (len(g), len(w))
    if not ordered:
        g, w = sorted(g, key=_key), sorted(w, key=_key)
    for a, b in zip(g, w):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-6), (a, b)
            else:
                assert x == y, (a, b)
