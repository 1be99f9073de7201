"""Hand-worked cases: expected values worked out on paper from the definitions."""

import math

import pytest
from pyspark.sql import functions as F

from monthcast.config import FeatureConfig
from monthcast.operators import explore as X
from monthcast.operators import features as FE
from monthcast.operators import metrics as M
from monthcast.operators import quality as Q
from monthcast.operators import splits as S
from monthcast.operators.profile import series_profile
from tests.helpers import by_date, month, series

EIGHT = [0, 5, 0, 0, 3, None, 2, 4]


def approx(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)


def test_eight_month_series_features(spark):
    feats = FE.build_features(series(spark, EIGHT), FeatureConfig(use_series_profile=False))
    expected = {
        "lag_1": [None, 0, 5, 0, 0, 3, None, 2],
        "roll_mean_3": [None, None, None, 5 / 3, 5 / 3, 1.0, None, None],
        "roll_std_3": [None, None, None, 2.357023, 2.357023, 1.414214, None, None],
        "is_zero_lag1": [1, 1, 0, 1, 1, 0, 1, 0],
        "zeros_last_3": [None, None, None, 2, 2, 2, None, None],
        "time_since_last_sale": [None, None, 0, 1, 2, 0, None, 0],
        "y_h1": [5, 0, 0, 3, None, 2, 4, None],
    }
    for col, want in expected.items():
        got = by_date(feats, col)
        assert all(approx(g, w) for g, w in zip(got, want)), (col, got, want)


def test_rolling_means_need_no_sliding_aggregate(spark):
    feats = FE.build_features(series(spark, EIGHT), FeatureConfig(use_series_profile=False), base=2019)
    plan = feats._jdf.queryExecution().executedPlan().toString()
    assert "avg(" not in plan, plan


def test_profile_of_eight_month_series(spark):
    row = series_profile(series(spark, EIGHT)).first()
    assert approx(row.series_mean_train, 2.0)
    assert row.series_std_train is None
    assert approx(row.series_nonzero_rate_train, 0.5)
    assert approx(row.series_age_train, 7.0)


def test_in_window_profile_equals_grouped_profile(spark):
    p = series(spark, EIGHT)
    grouped = series_profile(p.where(F.col("date") < month(2020, 6))).first()
    feats = FE.build_features(p, FeatureConfig(), profile_rows=F.col("date") < month(2020, 6)).first()
    for c in ("series_mean_train", "series_std_train", "series_nonzero_rate_train", "series_age_train"):
        assert approx(feats[c], grouped[c]), c


def test_zero_streak_of_eight_month_series(spark):
    assert X.zero_streaks(series(spark, EIGHT)).first().max_zero_streak == 2


def test_never_sold(spark):
    p = series(spark, [0] * 20)
    assert series_profile(p).first().series_age_train == 20.0
    feats = FE.build_features(p, FeatureConfig(use_series_profile=False))
    assert all(v is None for v in by_date(feats, "time_since_last_sale"))


def test_time_since_last_sale_cap(spark):
    feats = FE.build_features(series(spark, [7] + [0] * 30), FeatureConfig(use_series_profile=False))
    got = by_date(feats, "time_since_last_sale")
    assert got[1] == 0 and got[25] == 24 and max(v for v in got if v is not None) == 24


def test_discount_clip(spark):
    df = spark.createDataFrame([(-5.0,), (50.0,), (120.0,), (None,)], "d double")
    from monthcast.functions.values import clamp

    assert [r[0] for r in df.select(clamp("d", 0, 100)).collect()] == [0.0, 50.0, 100.0, None]


def test_temporal_split_sizes(spark):
    out = S.temporal_split(series(spark, range(60)), 4, 4, 4).groupBy("split").count().collect()
    assert {r.split: r["count"] for r in out} == {"train": 48, "val": 4, "test": 4, "unused": 4}


def test_short_history_raises(spark):
    with pytest.raises(Exception, match="history too short"):
        S.temporal_split(series(spark, range(11)), 4, 4, 4).collect()


def test_error_metrics(spark):
    df = spark.createDataFrame([(0.0, 1.0), (10.0, 8.0), (20.0, 25.0)], "y double, y_pred double")
    assert approx(M.mae(df).first()[0], 2.666667)
    assert approx(M.wape(df).first()[0], 0.266667)
    row = M.scorecard(df, {"m": "y_pred"}).first()
    assert approx(row.rmse, 3.162278) and approx(row.smape, 0.814815) and approx(row.coverage, 1.0)


def test_all_zero_actuals(spark):
    df = spark.createDataFrame([(0.0, 1.0), (0.0, 2.0)], "y double, y_pred double")
    assert approx(M.wape(df).first()[0], 3.0)
    assert math.isclose(M.scorecard(df, {"m": "y_pred"}).first().wape, 3e9, rel_tol=1e-9)


def test_spike_rule(spark):
    row = X.spike_stats(series(spark, [1, 2, 3, 4, 100])).first()
    assert (row.iqr, row.thresh, row.n_spikes) == (2.0, 10.0, 1)
    flat = X.spike_stats(series(spark, [0, 0, 0, 0, 100])).first()
    assert flat.iqr == 0.0 and flat.n_spikes == 0


def test_duplicates_count_every_copy(spark):
    p = series(spark, [1]).unionByName(series(spark, [2])).unionByName(series(spark, [3]))
    row = Q.duplicate_keys(p).first()
    assert (row.n_duplicate_rows, row.n_duplicate_keys) == (3, 1)


def test_histogram_constant_column_is_widened(spark):
    df = spark.createDataFrame([("m", 5.0)] * 3, "measure string, value double")
    rows = X.histogram(df, "measure", "value", 2).orderBy("bin").collect()
    assert [(r.lower, r.upper, r["count"]) for r in rows] == [(4.5, 5.0, 0), (5.0, 5.5, 3)]


def test_histogram_last_bin_holds_the_maximum(spark):
    df = spark.createDataFrame([("m", float(v)) for v in (0, 1, 2, 3, 4)], "measure string, value double")
    rows = X.histogram(df, "measure", "value", 4).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [1, 1, 1, 2]


def test_exact_percentiles_with_a_hot_value(spark):
    # A third of the values are one hot value; the result must still be exact.
    import numpy as np

    from monthcast.operators.quantiles import exact_percentiles

    vals = [0.0] * 300 + [float(i) for i in range(1, 601)]
    df = spark.createDataFrame([("m", v) for v in vals], "measure string, value double").repartition(7)
    got = {r.q: r.value for r in exact_percentiles(df, "measure", "value", (0.01, 0.25, 0.5, 0.9, 0.99), 5).collect()}
    for q, v in got.items():
        assert math.isclose(v, float(np.percentile(vals, q * 100)), rel_tol=1e-12), q
