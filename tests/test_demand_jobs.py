"""Forecasts for rare sales and new products, filled months and past states of the panel."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from monthcast.operators.calendar import COMPLETE_PANEL_SQL
from monthcast.operators.intermittent import INTERMITTENT_FORECAST_SQL, smoothed_sales
from monthcast.operators.new_products import NEW_PRODUCT_FORECAST_SQL
from monthcast.plans import demand_jobs, explore_jobs
from monthcast.plans.model_jobs import batch_forecast, ensure_bundle, forecast_from_csv, train_forecaster
from monthcast.session import shared_root, work_path
from monthcast.sources.csv import write_csv
from monthcast.sources.history import PANEL_AS_KNOWN_SQL, panel_at, record_history
from monthcast.sources.panel import sales_panel
from tests.helpers import series
from tests.oracle import assert_same, duck

CASES = {
    "panel_as_known": (demand_jobs.panel_as_known, PANEL_AS_KNOWN_SQL, ("agency", "sku", "date", "known_from")),
    "intermittent_forecast": (demand_jobs.intermittent_forecast, INTERMITTENT_FORECAST_SQL, ("agency", "sku")),
    "new_product_forecast": (demand_jobs.new_product_forecast, NEW_PRODUCT_FORECAST_SQL, ("agency", "sku", "horizon")),
    "complete_panel": (demand_jobs.complete_panel, COMPLETE_PANEL_SQL, ("agency", "sku", "date")),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_sql(spark, data_root, name, folder):
    job, sql, key = CASES[name]
    assert_same(job(spark, f"{data_root}/{folder}"), duck(f"{data_root}/{folder}", sql), key)


def test_smoothing_by_hand(spark):
    row = smoothed_sales(series(spark, [0, None, 10, 0, 20, -5])).first()
    # 10 at chance 1; a month without: 0.9; a sale of 20: size 11, chance 0.91; the negative month is unknown
    assert (row.sale_size, row.sale_chance, row.y_pred) == pytest.approx((11.0, 0.91, 10.01))
    never = smoothed_sales(series(spark, [0, None, 0])).first()
    assert (never.sale_size, never.sale_chance, never.y_pred) == (None, 0.0, 0.0)


def test_smoothing_is_scored_by_segment(spark, sf0001):
    demand_jobs.intermittent_forecast(spark, sf0001)
    scores = spark.read.parquet(work_path(spark, "intermittent_forecast", sf0001) + "/*/scores")
    assert {r.segment for r in scores.collect()} <= {"regular", "intermittent", "dormant"} and scores.where("smoothed_wape >= 0").count() > 0


FEED = "row_idx long, agency string, sku string, date string, volume double, loaded_at timestamp"


def at(day):
    return dt.datetime(2024, 1, day)


def test_corrections_are_invisible_before_they_arrive(spark):
    rows = [
        (1, "A", "S", "2023-12-01", 5.0, at(2)),
        (1, "A", "S", "2023-12-01", 5.0, at(2)),
        (2, "A", "S", "2023-12-01", 7.0, at(9)),
        (3, "A", "S", "2023-12-01", 8.0, at(9)),
        (4, "A", "S", "2023-11-01", float("nan"), at(5)),
    ]
    history = record_history(spark.createDataFrame(rows, FEED).withColumns({c: F.lit(1.0) for c in ("price_regular", "price_actual", "discount_in_percent", "avg_max_temp")}))
    known = lambda t: {(r.date.month, r.volume) for r in panel_at(history, t).collect()}
    assert known(at(1)) == set()
    assert known(at(2)) == {(12, 5.0)}
    assert known(at(8)) == {(12, 5.0), (11, None)}
    assert known(at(9)) == {(12, 8.0), (11, None)}


def test_the_latest_known_panel_is_the_panel(spark, sf001):
    feed = spark.read.parquet(f"{sf001}/monthly_volume.parquet")
    now, want = panel_at(record_history(feed), dt.datetime(2100, 1, 1)), sales_panel(feed)
    assert now.exceptAll(want).count() == 0 and want.exceptAll(now).count() == 0


def test_training_on_other_panels(spark, sf0001):
    for source in (demand_jobs.panel_known_at("2022-06-01"), demand_jobs.FILLED_PANEL):
        assert [r.horizon for r in train_forecaster(spark, sf0001, source).collect()] == ["1", "2", "3", "4", "overall"]


def test_store_features_cost_no_series(spark, sf001):
    def forecast_series(*source):
        return {(r.agency, r.sku) for r in batch_forecast(spark, sf001, *source).select("agency", "sku").distinct().collect()}

    incomes = spark.read.parquet(f"{sf001}/agency_master.parquet").where("avg_household_income is not null")
    known = {r.agency for r in incomes.collect()}
    found = forecast_series(demand_jobs.STORE_PANEL)
    assert found == forecast_series() and any(a not in known for a, _ in found)
    names = ensure_bundle(spark, sf001, source=demand_jobs.STORE_PANEL).load_metadata()["feature_names"]
    assert {"avg_population", "avg_household_income", "store_age_months", "store_known", "income_known"} <= set(names) and len(names) == 37


def export(spark, n_months):
    months = [(y, m) for y in range(2019, 2024) for m in range(1, 13)][:n_months]
    rows = [(f"A{a}", "S", f"{y}-{m:02}-01", float(a + m)) for a in range(30) for y, m in months]
    return spark.createDataFrame(rows, "agency string, sku string, date string, volume double")


def test_csv_without_optional_columns(spark, tmp_path):
    write_csv(export(spark, 48), str(tmp_path / "sales"))
    assert forecast_from_csv(spark, str(tmp_path / "sales")).count() == 30 * 4


def test_csv_without_a_complete_row(spark, tmp_path):
    write_csv(export(spark, 14), str(tmp_path / "sales"))
    with pytest.raises(ValueError, match="history too short"):
        forecast_from_csv(spark, str(tmp_path / "sales"))


@pytest.mark.parametrize("job", [explore_jobs.distribution_summary, explore_jobs.histogram, explore_jobs.covariate_drift])
def test_reports_leave_no_panel_behind(spark, sf0001, job):
    assert job(spark, sf0001).count() > 0
    scratch = os.path.join(shared_root(spark).removeprefix("file:"), "monthcast", "scratch")
    assert os.path.isdir(scratch) and os.listdir(scratch) == []
