"""Model training and forecasting on a seasonal panel built here."""

import math
import tempfile

import pytest
from pyspark.sql import functions as F

from monthcast.config import FeatureConfig, TrainConfig
from monthcast.plans import model as ML
from monthcast.plans.model_jobs import forecast, train
from monthcast.sources.bundle import Bundle


@pytest.fixture(scope="module")
def seasonal(spark):
    """60 months x 40 series: level x (1 + 0.5 sin(2 pi month / 12)) plus small deterministic noise."""
    months = spark.range(60).withColumnRenamed("id", "t")
    ids = spark.range(40).withColumnRenamed("id", "s")
    grid = ids.join(months)
    date = F.add_months(F.lit("2015-01-01").cast("date"), F.col("t").cast("int"))
    level = F.lit(50.0) + F.col("s") * 10.0
    noise = ((F.col("t") * 7 + F.col("s") * 13) % 11 - 5) * 0.2
    vol = level * (F.lit(1.0) + 0.5 * F.sin(F.lit(2 * math.pi) * F.month(date) / 12.0)) + noise
    return grid.select(
        F.format_string("A%03d", F.col("s")).alias("agency"),
        F.lit("S1").alias("sku"),
        date.alias("date"),
        vol.alias("volume"),
        F.lit(10.0).alias("price_regular"),
        F.lit(9.0).alias("price_actual"),
        F.lit(10.0).alias("discount_in_percent"),
        F.lit(15.0).alias("avg_max_temp"),
    ).cache()


@pytest.fixture(scope="module")
def trained(spark, seasonal):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/bundle"
    return train(spark, seasonal, root, FeatureConfig(), TrainConfig(max_iter=15))


def test_training_uses_test_scope_and_writes_the_bundle(trained):
    assert trained.scope == "test"
    assert trained.n_train > 0 and trained.n_test > 0
    meta = trained.bundle.load_metadata()
    assert meta["horizons"] == [1, 2, 3, 4] and len(meta["feature_names"]) == 32
    rows = trained.metrics.collect()
    assert [r.horizon for r in rows] == ["1", "2", "3", "4", "overall"]
    assert all(r.mae >= 0 and r.wape >= 0 for r in rows)


def test_forecast_one_row_per_series_and_horizon(spark, seasonal, trained):
    out = forecast(spark, seasonal, trained.bundle).collect()
    assert len(out) == 40 * 4
    assert all(math.isfinite(r.y_pred) and r.y_pred >= 0 for r in out)
    assert {r.forecast_date.isoformat() for r in out if r.horizon == 1} == {"2020-01-01"}
    assert {r.forecast_date.isoformat() for r in out if r.horizon == 4} == {"2020-04-01"}


def test_reloaded_models_predict_identically(spark, seasonal, trained):
    b = trained.bundle
    meta = b.load_metadata()
    cfg = b.feature_config()
    rows = spark.read.parquet(f"{b.root}/rows/split=test")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    models = ML.fit_models(rows, meta["raw_feature_names"], meta["feature_names"], cfg, TrainConfig(max_iter=2))
    Bundle(spark, root).save_models(models)
    again = Bundle(spark, root).load_models(cfg.horizons)
    p1 = ML.predict(rows, models, meta["raw_feature_names"], meta["feature_names"], cfg).orderBy("agency", "date").collect()
    p2 = ML.predict(rows, again, meta["raw_feature_names"], meta["feature_names"], cfg).orderBy("agency", "date").collect()
    assert p1 == p2


def test_too_short_history_fails(spark, seasonal):
    short = seasonal.where(F.col("date") < "2015-08-01")
    with pytest.raises(ValueError, match="history too short"):
        ML.split_dates(short, FeatureConfig(), TrainConfig(test_size=4))


def test_unforecastable_series_are_listed_with_their_missing_features(spark, seasonal, trained):
    from monthcast.plans.model_jobs import origin_rows, unforecastable

    short = seasonal.where("agency = 'A000'").withColumn("agency", F.lit("NEW")).where("date >= '2019-06-01'")
    origins = origin_rows(spark, seasonal.unionByName(short), trained.bundle)
    skipped = unforecastable(origins, trained.bundle).collect()
    assert [r.agency for r in skipped] == ["NEW"]
    assert "lag_12" in skipped[0].missing_features and "series_mean_train" in skipped[0].missing_features
    assert forecast(spark, None, trained.bundle, origins).where("agency = 'NEW'").count() == 0


def test_single_pass_training_rows_equal_a_prefix_build(spark, sf0001):
    from monthcast.operators import features as FE
    from monthcast.plans.tables import panel

    cfg = FeatureConfig()
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/bundle"
    train(spark, panel(spark, sf0001), root, cfg, TrainConfig(max_iter=2))
    data = spark.read.parquet(f"{root}/panel")
    meta = Bundle(spark, root).load_metadata()
    train_dates, test_dates = ML.split_dates(data, cfg, TrainConfig())
    prefix = data.where(F.col("date") <= F.lit(train_dates[-1]))
    direct = FE.build_features(prefix, cfg, profile_rows=F.lit(True), base=meta["base_year"])
    direct = FE.complete_rows(direct, meta["raw_feature_names"] + cfg.label_cols)
    stored = spark.read.parquet(f"{root}/rows/split=train").select(*direct.columns)
    assert stored.exceptAll(direct).count() == 0 and direct.exceptAll(stored).count() == 0
    full = FE.build_features(data, cfg, profile_rows=F.col("date") <= F.lit(train_dates[-1]), base=meta["base_year"])
    want_test = FE.complete_rows(full.where(F.col("date").isin(*test_dates)), meta["raw_feature_names"] + cfg.label_cols)
    got_test = spark.read.parquet(f"{root}/rows/split=test").select(*want_test.columns)
    assert got_test.exceptAll(want_test).count() == 0 and want_test.exceptAll(got_test).count() == 0


def test_settings_retrain_and_a_stopped_training_is_not_used(spark, sf0001, monkeypatch):
    from monthcast.plans import model_jobs as J

    quick, other = TrainConfig(max_iter=1), TrainConfig(max_iter=1, max_depth=2)
    first = J.ensure_bundle(spark, sf0001, quick)
    assert J.ensure_bundle(spark, sf0001, quick).root == first.root

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(Bundle, "save_metadata", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            J.ensure_bundle(spark, sf0001, other)
    assert J.ensure_bundle(spark, sf0001, quick).root == first.root
    changed = J.ensure_bundle(spark, sf0001, other)
    assert '"max_depth": 2' in changed.load_metadata()["train_config"]


def test_csv_columns_are_matched_by_name(spark, seasonal):
    from monthcast.plans.model_jobs import forecast_from_csv
    from monthcast.sources.csv import read_sales_csv, write_csv

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up covariates for this test.
    wide = seasonal.select("sku", (F.month("date") == 7).alias("festival"), F.month("date").alias("holidays"), *[c for c in seasonal.columns if c != "sku"])
    write_csv(wide, f"{folder}/sales")
    back = read_sales_csv(spark, f"{folder}/sales")
    assert {r.sku for r in back.select("sku").distinct().collect()} == {"S1"}
    assert dict(back.dtypes)["festival"] == "boolean" and dict(back.dtypes)["holidays"] == "double"
    assert forecast_from_csv(spark, f"{folder}/sales").count() == 40 * 4
    write_csv(wide.drop("sku", "volume"), f"{folder}/short")
    with pytest.raises(ValueError, match="sku, volume"):
        read_sales_csv(spark, f"{folder}/short")
    write_csv(wide.withColumn("remark", F.lit("a text")), f"{folder}/text")
    with pytest.raises(ValueError, match="remark"):
        forecast_from_csv(spark, f"{folder}/text")
