"""Compare a Spark result with an independent DuckDB statement of it."""

import math
import os

import duckdb
import pandas as pd

from monthcast.sources.panel import PANEL_SQL


def duck(data_dir: str, sql: str, with_panel: bool = True) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("monthly_volume", "agency_master", "sku_catalog", "sales_export"):
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    text = (PANEL_SQL + sql) if with_panel else sql
    return con.execute(text).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        return v.date() if v == v.normalize() else v.tz_localize(None)
    return v


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    pdf = pdf[list(columns)].astype(object).where(pdf[list(columns)].notna(), None)
    return sorted((tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False)), key=repr)


def assert_same(spark_df, duck_df: pd.DataFrame, key=None, rel=1e-6, abs_tol=1e-6):
    cols = spark_df.columns
    got = spark_df.toPandas()
    assert list(duck_df.columns) == cols, (list(duck_df.columns), cols)
    assert len(got) == len(duck_df), (len(got), len(duck_df))
    if key:
        got = got.sort_values(list(key)).reset_index(drop=True)
        duck_df = duck_df.sort_values(list(key)).reset_index(drop=True)
        a = [tuple(_norm(v) for v in r) for r in got[cols].astype(object).itertuples(index=False)]
        b = [tuple(_norm(v) for v in r) for r in duck_df[cols].astype(object).itertuples(index=False)]
    else:
        a, b = rows_of(got, cols), rows_of(duck_df, cols)
    for ra, rb in zip(a, b):
        for c, x, y in zip(cols, ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (c, ra, rb)
                else:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), (c, ra, rb)
            else:
                assert x == y, (c, ra, rb)
