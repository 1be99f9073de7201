"""The keyed panel table and the streaming jobs: idempotent, order-free, restartable."""

import os
import tempfile

import pytest

from monthcast.operators.explore import monthly_trend
from monthcast.operators.splits import temporal_split
from monthcast.sources.panel import  upsert_rows

KEY = ["agency", "sku", "date"]


def _rows(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _split_feed(spark, raw, folder, n):
    parts = raw.randomSplit([1.0] * n, seed=3)
    for i, part in enumerate(parts):
        part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/staging-{i}")
        src = [f for f in os.listdir(f"{folder}/staging-{i}") if f.endswith(".parquet")][0]
        os.rename(f"{folder}/staging-{i}/{src}", f"{folder}/monthly_volume-{i:03d}.parquet")


def _volumes(df):
    return {r["date"]: round(r["total_volume"], 6) for r in df.collect()}


def _last_months(raw):
    return upsert_rows(raw).where("date >= '2023-10-01'")


def _stored(table):
    return {(d, b): tuple(f) for d, date in table._latest()[1].items() for b, f in date["files"].items()}


def test_temporal_split_fails_without_enough_dates(spark):
    with pytest.raises(ValueError, match="history too short"):
        temporal_split(spark.createDataFrame([], "date date"))
