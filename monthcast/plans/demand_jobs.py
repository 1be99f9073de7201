"""Jobs for demand that the model does not cover: rare sales, new products, skipped months, past states."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.operators import metrics as M
from monthcast.operators.baselines import baseline_forecasts
from monthcast.operators.calendar import fill_months
from monthcast.operators.intermittent import smoothed_sales
from monthcast.operators.new_products import seasonal_forecast
from monthcast.operators.splits import holdout_bounds
from monthcast.plans.baseline_jobs import demand_segments
from monthcast.plans.model_jobs import PanelSource
from monthcast.plans.tables import TARGET, agency_master, feed, panel, sku_catalog
from monthcast.session import work_path
from monthcast.sources.history import panel_at, record_history
from monthcast.sources.panel import product_panel, with_filled_store_features

log = logging.getLogger(__name__)


def intermittent_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected monthly volume of every series from the size of its sales and the chance of one.

    How well this forecasts the final four months is written beside the
    last-value forecast, for regular, intermittent and dormant series.
    """
    root = work_path(spark, "intermittent_forecast", data_dir, uuid.uuid4().hex)
    panel(spark, data_dir, TARGET).write.parquet(f"{root}/panel")
    p = spark.read.parquet(f"{root}/panel")
    cutoff, _ = bounds = holdout_bounds(p)
    history = p.where(F.col("date") <= cutoff)
    own = smoothed_sales(history).select("agency", "sku", "y_pred").join(demand_segments(history), ["agency", "sku"])
    scored = baseline_forecasts(p, bounds=bounds).withColumn("y", F.when(F.col("y") >= 0, F.col("y"))).join(own, ["agency", "sku"])
    wapes = [M.wape_agg("y", "y_pred").alias("smoothed_wape"), M.wape_agg("y", "pred_last_value").alias("last_value_wape")]
    scored.groupBy("segment").agg(*wapes).write.parquet(f"{root}/scores")
    return smoothed_sales(p)


def new_product_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the products a store has sold for less than 13 months, by the season of longer-sold ones."""
    return seasonal_forecast(product_panel(feed(spark, data_dir), TARGET), sku_catalog(spark, data_dir))


def filled_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel without gaps, as training and forecasting take it."""
    return fill_months(product_panel(feed(spark, data_dir))).drop("volume_known")


#: Train on and forecast from the panel without gaps, where lags count calendar months.
FILLED_PANEL = PanelSource("complete_panel", filled_panel)


#: Train on and forecast from the panel with its stores' catchment, income and age as features.
STORE_PANEL = PanelSource(
    "store_features", lambda spark, data_dir: with_filled_store_features(panel(spark, data_dir), agency_master(spark, data_dir))
)


def complete_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every series with one row per calendar month, written as a table; the months put in are counted."""
    path = work_path(spark, "complete_panel", data_dir, uuid.uuid4().hex)
    fill_months(product_panel(feed(spark, data_dir))).write.parquet(path)
    table = spark.read.parquet(path)
    log.info("complete_panel %s: %d months without a known volume", path, table.where("not volume_known").count())
    return table


def panel_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record that was ever the known one of its month, with the time it was; written as a table."""
    path = work_path(spark, "panel_as_known", data_dir, uuid.uuid4().hex)
    record_history(feed(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def panel_known_at(moment: str) -> PanelSource:
    """Train on and forecast from what had arrived by ``moment`` ('YYYY-MM-DD' or with a time)."""
    name = "known_at_" + "".join(c for c in moment if c.isalnum())
    return PanelSource(name, lambda spark, data_dir: panel_at(record_history(feed(spark, data_dir)), moment))
