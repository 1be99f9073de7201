"""Jobs with no independent SQL statement: checked against their definitions and each other."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from monthcast.plans import explore_jobs, feature_jobs, model_jobs
from monthcast.plans.tables import panel
from monthcast.session import work_path

# The model's features in frame order, as the feature build defines them.
FEATURE_ORDER = [
    "price_regular", "price_actual", "discount_in_percent", "avg_max_temp", "month_sin", "month_cos", "quarter",
    "time_idx", "lag_1", "lag_2", "lag_3", "lag_4", "lag_6", "lag_12", "roll_mean_3", "roll_std_3", "roll_mean_6",
    "roll_std_6", "roll_mean_12", "roll_std_12", "is_zero_lag1", "zeros_last_3", "nonzero_rate_12",
    "time_since_last_sale", "price_lag1", "price_roll_mean_3", "has_discount_lag1", "discount_roll_mean_3",
    "series_mean_train", "series_std_train", "series_nonzero_rate_train", "series_age_train",
]


def test_select_features_lists_the_32_features_in_order(spark, sf0001):
    rows = feature_jobs.select_features(spark, sf0001).orderBy("position").collect()
    assert [r.raw_name for r in rows] == FEATURE_ORDER
    assert [r.position for r in rows] == list(range(1, 33))
    assert all(r.safe_name == r.raw_name for r in rows)


def test_safe_names_replace_reserved_characters():
    from monthcast.functions.values import safe_feature_name

    assert safe_feature_name("a[b]{c}:d,e f") == "a_b__c__d_e_f"


AUDIT_VIEWS = (
    "panel_overview distribution_summary target_shape series_zero_rate spike_stats histogram monthly_trend "
    "month_seasonality season_totals top_series top_sku_stores top_spiky_series zero_streaks date_gaps missing_months "
    "series_length missing_values duplicate_keys negative_values discount_examples baseline_scorecard"
).split()


def test_audit_writes_every_view(spark, sf0001):
    explore_jobs.panel_audit_report(spark, sf0001)
    for name in AUDIT_VIEWS:
        stored = spark.read.parquet(work_path(spark, "panel_audit_report", sf0001, name))
        alone = getattr(explore_jobs, name, None)
        if alone:
            assert stored.count() == alone(spark, sf0001).count(), name


def test_impossible_discounts_are_shown(spark, sf001):
    n = explore_jobs.discount_violations(spark, sf001).first().n_above_100
    shown = spark.read.parquet(work_path(spark, "discount_violations", sf001, "examples")).collect()
    assert len(shown) == min(5, n) > 0 and all(r.discount_in_percent > 100 for r in shown)


def test_audit_report_agrees_with_the_individual_jobs(spark, sf0001):
    facts = {(r.section, r.metric): r.value for r in explore_jobs.panel_audit_report(spark, sf0001).collect()}
    ov = explore_jobs.panel_overview(spark, sf0001).first()
    assert facts[("overview", "rows")] == ov.n_rows and facts[("overview", "series")] == ov.n_series
    assert facts[("quality", "bad_dates")] == explore_jobs.bad_dates(spark, sf0001).first().n_bad_dates
    dup = explore_jobs.duplicate_keys(spark, sf0001).first()
    assert facts[("quality", "duplicate_rows")] == dup.n_duplicate_rows
    streaks = explore_jobs.zero_streaks(spark, sf0001)
    assert facts[("target", "dormant_series_12")] == streaks.where("dormant_12").count()
    spikes = explore_jobs.spike_stats(spark, sf0001)
    assert facts[("target", "spike_points")] == spikes.agg(F.sum("n_spikes")).first()[0]
    shape = explore_jobs.target_shape(spark, sf0001).first()
    assert math.isclose(facts[("target", "zero_rate")], shape.zero_rate)


@pytest.fixture(scope="module")
def trained_small(spark, sf0001):
    return model_jobs.train_forecaster(spark, sf0001).collect()


def test_train_forecaster_reports_every_horizon(trained_small):
    assert [r.horizon for r in trained_small] == ["1", "2", "3", "4", "overall"]
    assert len({r.scope for r in trained_small}) == 1 and trained_small[0].scope in ("test", "train")
    assert all(r.mae >= 0 and r.wape >= 0 for r in trained_small)
    per_h = [r.mae for r in trained_small[:4]]
    assert math.isclose(trained_small[4].mae, sum(per_h) / 4)


def test_bundle_fit_predict_and_evaluate_agree(spark, sf0001, trained_small):
    meta = model_jobs.model_bundle(spark, sf0001).first()
    assert meta.horizons == [1, 2, 3, 4] and meta.id_cols == ["agency", "sku"] and meta.feature_names == FEATURE_ORDER
    assert meta.target_transform == "log1p" and meta.date_col == "date" and meta.target_col == "volume"
    fits = model_jobs.fit_model(spark, sf0001).collect()
    assert [(r.horizon, r.n_train_rows, r.n_features) for r in fits] == [(h, meta.n_train_samples, 32) for h in (1, 2, 3, 4)]
    preds = model_jobs.predict(spark, sf0001)
    assert preds.count() == 4 * meta.n_test_samples
    assert preds.where(F.isnan("y_pred") | (F.col("y_pred") < 0)).count() == 0
    ev = model_jobs.evaluate_model(spark, sf0001).first()
    assert ev.scope == meta.scope
    by_h = {r.horizon: r for r in trained_small}
    assert math.isclose(ev.h1_mae, by_h["1"].mae) and math.isclose(ev.wape_mean, by_h["overall"].wape)


def test_batch_forecast_dates_follow_each_origin(spark, sf0001, trained_small):
    out = model_jobs.batch_forecast(spark, sf0001)
    origins = {(r.agency, r.sku): r.date for r in panel(spark, sf0001).groupBy("agency", "sku").agg(F.max("date").alias("date")).collect()}
    rows = out.collect()
    assert rows and len(rows) % 4 == 0
    for r in rows:
        o = origins[(r.agency, r.sku)]
        m = o.month - 1 + r.horizon
        assert r.forecast_date == dt.date(o.year + m // 12, m % 12 + 1, 1)
        assert math.isfinite(r.y_pred) and r.y_pred >= 0


def test_feature_importance_sums_to_one(spark, sf0001, trained_small):
    rows = model_jobs.feature_importance(spark, sf0001).collect()
    assert len(rows) == 4 * 32
    for h in (1, 2, 3, 4):
        own = sorted((r for r in rows if r.horizon == h), key=lambda r: r["rank"])
        assert math.isclose(sum(r.importance for r in own), 1.0)
        assert [r.importance for r in own] == sorted((r.importance for r in own), reverse=True)


def test_intervals_hold_the_forecast(spark, sf0001, trained_small):
    rows = model_jobs.forecast_intervals(spark, sf0001).collect()
    assert rows and all(0 <= r.y_lower <= r.y_pred <= r.y_upper for r in rows)
    for h in (1, 2, 3, 4):
        widths = [math.log1p(r.y_upper) - math.log1p(r.y_pred) for r in rows if r.horizon == h]
        assert max(widths) - min(widths) < 1e-9


def test_forecasts_meet_their_actuals(spark, sf0001):
    volumes = {(r.agency, r.sku, r.date): r.volume for r in panel(spark, sf0001, ("volume",)).collect()}
    last = max(d for _, _, d in volumes)
    rows = model_jobs.forecast_vs_actuals(spark, sf0001).collect()
    assert rows and any(r.y_actual is not None for r in rows)
    for r in rows:
        y = volumes.get((r.agency, r.sku, r.forecast_date))
        assert r.y_actual == (y if y is not None and y >= 0 else None)
        assert (last.year - r.origin_date.year) * 12 + last.month - r.origin_date.month >= 4
    card = {r.method: r for r in model_jobs.model_vs_baseline(spark, sf0001).collect()}
    assert set(card) == {"model", "last_value", "seasonal_naive"} and card["model"].coverage > 0
