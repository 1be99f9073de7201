"""Properties that must hold whatever the data: causality, order independence, idempotence."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from monthcast.config import FeatureConfig
from monthcast.operators import features as FE
from monthcast.operators import splits as S
from monthcast.plans.tables import feed
from monthcast.sources.panel import sales_panel

KEY = ["agency", "sku", "date"]


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def small_panel(spark, sf0001):
    return sales_panel(feed(spark, sf0001)).cache()


def test_features_ignore_the_future(spark, small_panel):
    t0 = dt.date(2021, 6, 1)
    changed = small_panel.withColumn(
        "volume", F.when(F.col("date") >= t0, F.col("volume") * 3 + 7).otherwise(F.col("volume"))
    )
    mask = F.col("date") < dt.date(2020, 1, 1)
    cfg = FeatureConfig()
    a = FE.build_features(small_panel, cfg, profile_rows=mask, base=2016)
    b = FE.build_features(changed, cfg, profile_rows=mask, base=2016)
    cols = KEY + FE.feature_names(a, cfg)
    keep = F.col("date") <= t0
    assert _rows(a.where(keep), cols) == _rows(b.where(keep), cols)


def test_features_do_not_depend_on_row_order_or_partitioning(spark, small_panel):
    cfg = FeatureConfig()
    mask = F.col("date") < dt.date(2023, 1, 1)
    shuffled = small_panel.repartition(7, "volume").orderBy(F.col("date").desc())
    a = FE.build_features(small_panel, cfg, profile_rows=mask)
    b = FE.build_features(shuffled, cfg, profile_rows=mask)
    assert _rows(a, a.columns) == _rows(b, b.columns)


def test_panel_ignores_repeats_and_batching(spark, sf0001):
    raw = feed(spark, sf0001)
    once = sales_panel(raw)
    twice = sales_panel(raw.unionByName(raw).repartition(5))
    assert _rows(once, once.columns) == _rows(twice, twice.columns)


def test_cutoff_split_partitions_the_rows(spark, small_panel):
    out = S.cutoff_split(small_panel, 4)
    assert out.count() == small_panel.count()
    assert out.where(F.col("split").isin("train", "test")).count() == small_panel.count()
    last_train = out.where("split = 'train'").agg(F.max("date")).first()[0]
    first_test = out.where("split = 'test'").agg(F.min("date")).first()[0]
    assert last_train < first_test


def test_temporal_split_windows_are_disjoint_and_ordered(spark, small_panel):
    rows = S.temporal_split(small_panel, 4, 4, 4).orderBy("date").collect()
    order = {"train": 0, "val": 1, "test": 2, "unused": 3}
    ranks = [order[r.split] for r in rows]
    assert ranks == sorted(ranks)
    assert sum(r.n_rows for r in rows) == small_panel.count()
