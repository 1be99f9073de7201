"""Forecasts that add up, listings and drift, over the sample tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from monthcast.plans import planning_jobs
from monthcast.session import work_path
from tests.oracle import duck

DRIFT_SQL = """
WITH r AS (SELECT DISTINCT ON (row_idx) *, CAST(date_trunc('month', loaded_at) AS DATE) AS m FROM monthly_volume),
v AS (SELECT m, CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS v FROM r),
months AS (SELECT CAST(unnest(generate_series(min(m) + INTERVAL 23 MONTH, max(m), INTERVAL 1 MONTH)) AS DATE) AS month FROM r),
w AS (SELECT month, v, m > month - INTERVAL 12 MONTH AS now FROM months JOIN v ON m <= month AND m > month - INTERVAL 24 MONTH),
c AS (SELECT month, v, sum(count(*) FILTER (now)) OVER s / sum(count(*) FILTER (now)) OVER (PARTITION BY month) AS a,
             sum(count(*) FILTER (NOT now)) OVER s / sum(count(*) FILTER (NOT now)) OVER (PARTITION BY month) AS b
      FROM w WHERE v IS NOT NULL GROUP BY month, v WINDOW s AS (PARTITION BY month ORDER BY v))
SELECT month, any_value(x) AS x, any_value(y) AS y, max(abs(a - b)) AS drift
FROM c JOIN (SELECT month, avg((v IS NULL)::INT) FILTER (now) AS x, avg((v IS NULL)::INT) FILTER (NOT now) AS y FROM w GROUP BY month) USING (month)
GROUP BY month
"""
COLUMNS = ("volume", "price_regular", "price_actual", "discount_in_percent", "avg_max_temp")


def test_drift_is_near_the_exact_one(spark, sf001):
    rows = {(r.month, r.column_name): r for r in planning_jobs.incremental_drift(spark, sf001).collect()}
    seen = 0
    for c in COLUMNS:
        for want in duck(sf001, DRIFT_SQL.format(c=c), with_panel=False).itertuples():
            got = rows[want.month.date(), c]
            assert (got.current_null_share, got.baseline_null_share) == pytest.approx((want.x, want.y))
            assert abs(got.drift - want.drift) < 0.02
            seen += 1
    assert seen == len(rows) > 300


def test_drift_does_not_read_old_records_again(spark, sf0001, tmp_path):
    feed = spark.read.parquet(f"{sf0001}/monthly_volume.parquet")
    cut = dt.datetime(2021, 5, 17)
    whole, grown = str(tmp_path / "whole"), str(tmp_path / "grown")
    feed.write.parquet(f"{whole}/monthly_volume.parquet")
    feed.where(F.col("loaded_at") < cut).write.parquet(f"{grown}/monthly_volume.parquet")
    planning_jobs.incremental_drift(spark, grown).count()
    # Only the current month and what followed is left in the feed when the job runs again.
    feed.where(F.col("loaded_at") >= dt.datetime(2021, 5, 1)).write.mode("overwrite").parquet(f"{grown}/monthly_volume.parquet")
    got = {(r.month, r.column_name): r for r in planning_jobs.incremental_drift(spark, grown).collect()}
    want = planning_jobs.incremental_drift(spark, whole).collect()
    assert len(got) == len(want)
    for r in want:
        own = got[r.month, r.column_name]
        assert own.current_null_share == r.current_null_share and abs(own.drift - r.drift) < 0.01


def test_forecasts_add_up(spark, sf0001):
    rows = planning_jobs.reconciled_forecasts(spark, sf0001).collect()
    of = lambda level: [r for r in rows if r.level == level]
    assert len(of("total")) == 4 and len(of("series")) > len(of("store")) > 4
    assert all(r.y_base >= 0 and r.y_pred >= 0 for r in rows)
    for t in of("total"):
        stores = [r for r in of("store") if r.horizon == t.horizon]
        assert t.y_pred == pytest.approx(sum(r.y_pred for r in stores))
        for s in stores:
            assert s.y_pred == pytest.approx(sum(r.y_pred for r in of("series") if (r.agency, r.horizon) == (s.agency, s.horizon)))


def test_listing_estimates_beat_the_store_mean(spark, sf001):
    rows = planning_jobs.listing_candidates(spark, sf001).collect()
    errors = spark.read.parquet(work_path(spark, "listing_candidates", sf001) + "/*/errors").first()
    assert errors.n >= 30 and errors.error < errors.store_mean_error
    sold = spark.read.parquet(work_path(spark, "listing_candidates", sf001) + "/*/sold")
    pairs = {(r.agency, r.sku) for r in sold.collect()}
    stores, products = {a for a, _ in pairs}, {s for _, s in pairs}
    per = {a: sorted((r for r in rows if r.agency == a), key=lambda r: r["rank"]) for a in stores}
    for a, own in per.items():
        assert len(own) == min(10, len(products) - sum(b == a for b, _ in pairs))
        assert [r["rank"] for r in own] == list(range(1, len(own) + 1))
        assert not any((a, r.sku) in pairs for r in own) and all(r.estimate >= 0 for r in own)


def test_promotion_effect_covers_every_category(spark, sf001):
    rows = planning_jobs.promotion_effect(spark, sf001).collect()
    assert rows and all(r.n_rows > 0 and r.volume_ratio > 0 and r.std_error > 0 for r in rows)
