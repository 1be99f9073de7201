"""Naive-forecast and accuracy jobs over the final four months of the panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.config import FeatureConfig
from monthcast.functions.values import expm1_floor
from monthcast.operators import baselines as B
from monthcast.operators import metrics as M
from monthcast.operators.explore import zero_streaks
from monthcast.operators.features import transform_labels
from monthcast.operators.reshape import forecast_long as to_long
from monthcast.operators.reshape import last_value_forecast
from monthcast.operators.splits import holdout_bounds
from monthcast.operators.windows import SeriesWindow
from monthcast.plans.tables import TARGET, panel
from monthcast.session import work_path

HORIZONS = (1, 2, 3, 4)


def baseline_last_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each holdout month forecast with the series' last known volume at the cutoff."""
    return B.baseline_last_value(panel(spark, data_dir, TARGET))


def baseline_seasonal_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each holdout month forecast with the same series' volume one year earlier."""
    return B.baseline_seasonal_naive(panel(spark, data_dir, TARGET))


def baseline_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage, MAE, RMSE, sMAPE and WAPE of both naive forecasts."""
    preds = B.baseline_forecasts(panel(spark, data_dir, TARGET))
    return M.scorecard(preds, {"last_value": "pred_last_value", "seasonal_naive": "pred_seasonal_naive"})


def mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE of the last-value forecast over the holdout."""
    return M.mae(B.baseline_last_value(panel(spark, data_dir, TARGET)))


def wape(spark: SparkSession, data_dir: str) -> DataFrame:
    """WAPE of the last-value forecast over the holdout."""
    return M.wape(B.baseline_last_value(panel(spark, data_dir, TARGET)))


def _last_value_by_horizon(spark, data_dir) -> DataFrame:
    preds = B.baseline_forecasts(panel(spark, data_dir, TARGET))
    return preds.select("y", "h", F.col("pred_last_value").alias("y_pred"))


def horizon_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-horizon MAE and WAPE of the last-value forecast, with unweighted means."""
    return M.horizon_metrics(_last_value_by_horizon(spark, data_dir), HORIZONS)


def metrics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same metrics in long form, tagged with scope 'test'."""
    return M.metrics_table(M.horizon_metrics(_last_value_by_horizon(spark, data_dir), HORIZONS), "test", HORIZONS)


def _labels(spark, data_dir) -> DataFrame:
    p = panel(spark, data_dir, TARGET)
    y = F.col("volume")
    p = p.withColumn("volume", F.when(y >= 0, y))
    sw = SeriesWindow()
    return p.select("agency", "sku", "date", *[sw.lead("volume", h).alias(f"y_h{h}") for h in HORIZONS])


def target_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-horizon labels on the log1p training scale (negative volumes as NULL)."""
    z = transform_labels(_labels(spark, data_dir), FeatureConfig())
    return z.select("agency", "sku", "date", *[f"z_h{h}" for h in HORIZONS])


def inverse_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """log1p-scale values back to volume units, floored at zero."""
    z = target_transform(spark, data_dir)
    return z.select("agency", "sku", "date", *[expm1_floor(f"z_h{h}").alias(f"p_h{h}") for h in HORIZONS])


def forecast_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last-value forecasts from each series' latest month in the long forecast layout."""
    return to_long(last_value_forecast(panel(spark, data_dir, TARGET), HORIZONS), HORIZONS)


def demand_segments(history: DataFrame) -> DataFrame:
    """(agency, sku, segment, volume): dormant after 12 zero months in a row, intermittent after any, else regular."""
    streak = F.col("max_zero_streak")
    segment = F.when(streak >= 12, "dormant").when(streak > 0, "intermittent").otherwise("regular")
    volume = history.groupBy("agency", "sku").agg(F.sum("volume").alias("volume"))
    return zero_streaks(history).select("agency", "sku", segment.alias("segment")).join(volume, ["agency", "sku"])


def segment_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both naive forecasts scored in regular, intermittent and dormant series.

    A series is dormant after 12 zero months in a row before the holdout, and
    intermittent after any.  Its segment is written as a table.
    """
    p = panel(spark, data_dir, TARGET)
    cutoff, _ = bounds = holdout_bounds(p)
    series = demand_segments(p.where(F.col("date") <= cutoff))
    path = work_path(spark, "segment_scorecard", data_dir, "series")
    series.write.mode("overwrite").parquet(path)
    series = spark.read.parquet(path)

    sizes = series.groupBy("segment").agg(F.count("segment").alias("n_series"), F.sum("volume").alias("total_volume"))
    preds = B.baseline_forecasts(p, bounds=bounds).join(series.select("agency", "sku", "segment"), ["agency", "sku"])
    scores = preds.groupBy("segment").agg(
        F.count("y").alias("n_scored"),
        *[M.scorecard_aggs("y", f"pred_{m}")[-1].alias(f"{m}_wape") for m in ("last_value", "seasonal_naive")],
    )
    names = spark.createDataFrame([("regular",), ("intermittent",), ("dormant",)], "segment string")
    out = names.join(sizes, "segment", "left").join(scores, "segment", "left")
    return out.fillna(0, ["n_series", "total_volume", "n_scored"])
