"""Jobs for planners: forecasts that add up, promotions, product listings and drift."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.operators import incremental_drift as DR
from monthcast.operators import listing as LS
from monthcast.operators.promotion import discount_effect
from monthcast.operators.reconcile import reconcile, yearly_forecast
from monthcast.operators.splits import latest_date
from monthcast.plans.model_jobs import EXPORT_PANEL, ensure_bundle, forecast
from monthcast.plans.tables import TARGET, export_panel, feed, sku_catalog
from monthcast.session import ensure_checkpoint_dir, work_path
from monthcast.sources.panel import product_panel
from monthcast.sources.table import is_folder

log = logging.getLogger(__name__)


def reconciled_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts per series, per store and in total for the next four months, made to add up.

    Series are forecast by the model, stores and the total by their own summed
    history.  Only series that reach the latest month take part.  Reads the
    sales export.
    """
    root = work_path(spark, "reconciled_forecasts", data_dir, uuid.uuid4().hex)
    sales = export_panel(spark, data_dir)
    last = latest_date(sales)
    own = forecast(spark, sales, ensure_bundle(spark, data_dir, source=EXPORT_PANEL))
    now = F.col("forecast_date") == F.add_months(last, F.col("horizon"))
    own.where(now).select("agency", "sku", "horizon", F.col("y_pred").alias("y_base")).write.parquet(f"{root}/series")
    series = spark.read.parquet(f"{root}/series")
    y = F.when(F.col("volume") >= 0, F.col("volume"))
    summed = sales.join(series.select("agency", "sku").distinct(), ["agency", "sku"]).groupBy("agency", "date").agg(F.sum(y).alias("y"))
    summed.write.parquet(f"{root}/stores")
    monthly = spark.read.parquet(f"{root}/stores")
    total = monthly.groupBy("date").agg(F.sum("y").alias("y"))
    out = reconcile(series, yearly_forecast(monthly, ["agency"], last), yearly_forecast(total, [], last))
    return out.select("level", "agency", "sku", F.add_months(last, F.col("horizon")).alias("forecast_date"), "horizon", "y_base", "y_pred")


def promotion_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product category, how much more is sold at a discount ten points deeper.  Reads the sales export."""
    return discount_effect(export_panel(spark, data_dir, ("volume", "discount_in_percent")), sku_catalog(spark, data_dir))


def listing_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten products for each store that it doesn't sell yet but probably would sell most of.

    How well the estimates meet hidden volumes is written beside the guess
    from the store's mean.
    """
    ensure_checkpoint_dir(spark)
    root = work_path(spark, "listing_candidates", data_dir, uuid.uuid4().hex)
    LS.numbered(LS.sold_pairs(product_panel(feed(spark, data_dir), TARGET))).write.parquet(f"{root}/sold")
    pairs = spark.read.parquet(f"{root}/sold")
    LS.hidden_errors(pairs).write.parquet(f"{root}/errors")
    return LS.candidates(pairs)


def incremental_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month by month, how far the feed's last twelve months moved from the twelve before.

    Summaries of past months are kept.  The next run reads only records that
    arrived since the latest summarised month began.
    """
    path = work_path(spark, "incremental_drift", data_dir, "months")
    records = feed(spark, data_dir)
    summaries = spark.read.schema(DR.monthly_summaries(records).schema)
    latest = summaries.parquet(path).agg(F.max("month")).first()[0] if is_folder(spark, path) else None
    if latest:
        begins = F.timestamp_seconds(F.unix_date(F.lit(latest)).cast("long") * 86400)
        records = records.where(F.col("loaded_at") >= begins)
    new = DR.monthly_summaries(records)
    new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)
    return DR.drift(summaries.parquet(path))
