"""Physical-plan checks: no Python in the hot path, one series shuffle per feature build."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from monthcast.plans import baseline_jobs, explore_jobs, feature_jobs, ingest_jobs
from monthcast.plans.model_jobs import FEED_PANEL
from monthcast.plans.tables import panel

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

JOBS = [
    baseline_jobs.baseline_scorecard,
    baseline_jobs.forecast_long,
    feature_jobs.build_features,
    feature_jobs.origin_features,
    feature_jobs.apply_profile,
    explore_jobs.distribution_summary,
    explore_jobs.spike_stats,
    explore_jobs.histogram,
    explore_jobs.zero_streaks,
    explore_jobs.top_series,
    ingest_jobs.assemble_panel,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_feature_build_shuffles_the_panel_once_by_series(spark, sf0001):
    spark.catalog.clearCache()  # a panel that another test caches would appear in the plan
    df = feature_jobs.build_features(spark, sf0001)
    df.write.format("noop").mode("overwrite").save()
    plan = _plan(df)
    by_series = re.findall(r"Exchange hashpartitioning\(agency#\d+, sku#\d+, \d+\)", plan)
    dedup = re.findall(r"Exchange hashpartitioning\(agency#\d+, sku#\d+, date#\d+, \d+\)", plan)
    assert len(by_series) == 1 and len(dedup) == 1, plan
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" not in plan, plan


def test_training_panel_is_sorted_by_a_hash_and_has_the_same_rows(spark, sf0001):
    fast, plain = FEED_PANEL.load(spark, sf0001), panel(spark, sf0001)
    sorts = re.findall(r"Sort \[(\w+)#", _plan(fast))
    assert sorts and "agency" not in sorts and "xxhash64(agency" in _plan(fast), _plan(fast)
    assert fast.columns == plain.columns
    assert fast.exceptAll(plain).count() == 0 and plain.exceptAll(fast).count() == 0


def test_holdout_filter_is_applied_before_the_dedup_shuffle(spark, sf0001):
    p = panel(spark, sf0001, ("volume",))
    cutoff = p.select(F.add_months(F.trunc(F.max("date"), "month"), -4)).first()[0]
    plan = _plan(baseline_jobs.baseline_seasonal_naive(spark, sf0001))
    below = plan.split("Exchange hashpartitioning(agency")[-1]
    filters = [line for line in below.splitlines() if "Filter" in line]
    assert any(f"> {cutoff}" in line or f"> {(cutoff - dt.date(1970, 1, 1)).days}" in line for line in filters), plan


def test_scorecard_reads_the_feed_once(spark, sf0001):
    spark.catalog.clearCache()
    plan = _plan(baseline_jobs.baseline_scorecard(spark, sf0001))
    assert plan.split("== Initial Plan ==")[-1].count("FileScan") == 1 and "Join" not in plan, plan


def test_top_series_pushes_its_keys_into_the_scan(spark, sf0001, capsys):
    explore_jobs.top_series(spark, sf0001).explain("formatted")
    out = capsys.readouterr().out
    pushed = [line for line in out.splitlines() if "PushedFilters" in line]
    assert any("EqualTo(agency" in line and "EqualTo(sku" in line for line in pushed), out


def test_volume_only_jobs_read_a_pruned_schema(spark, sf0001, capsys):
    baseline_jobs.baseline_scorecard(spark, sf0001).explain("formatted")
    out = capsys.readouterr().out
    schemas = [line for line in out.splitlines() if "ReadSchema" in line]
    assert schemas and all("price_regular" not in line and "avg_max_temp" not in line for line in schemas), out
