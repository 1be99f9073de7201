"""Locating and loading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.sources.feed import read_feed
from monthcast.sources.panel import PANEL_VALUES, sales_panel


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, table_path(data_dir, "monthly_volume"))


def agency_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "agency_master"))


def sku_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "sku_catalog"))


def sales_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "sales_export"))


def panel(spark: SparkSession, data_dir: str, values=PANEL_VALUES, by_hash: bool = False) -> DataFrame:
    """The deduplicated monthly panel of the folder's feed, carrying ``values``."""
    return sales_panel(feed(spark, data_dir), values=values, by_hash=by_hash)


def model_panel_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed's panel for jobs that train or forecast, which write it or shuffle it by series."""
    return panel(spark, data_dir, by_hash=True)


def export_panel(spark: SparkSession, data_dir: str, values=PANEL_VALUES) -> DataFrame:
    """The panel of the folder's sales export; its records have no arrival time, so the largest row number wins."""
    rows = sales_export(spark, data_dir).withColumn("loaded_at", F.lit(None).cast("timestamp"))
    return sales_panel(rows, values=values, by_hash=True)


# Column sets for jobs that need only part of the panel.
TARGET = ("volume",)
DATES_ONLY = ()


def panel_from_table(spark: SparkSession, table_root: str, values=PANEL_VALUES) -> DataFrame:
    """The same panel, served from a keyed panel table that ``upsert_panel`` maintains.

    The table is already one row per key, so reading it replaces the feed's
    dedup shuffle with a scan, and date filters prune its partitions.  Only
    first-of-month rows belong to the panel.
    """
    from monthcast.sources.table import KeyedPanelTable

    rows = KeyedPanelTable(spark, table_root).read().where(F.dayofmonth("date") == 1)
    return rows.select("agency", "sku", "date", *values)
