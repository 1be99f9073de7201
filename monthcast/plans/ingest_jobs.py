"""Ingest jobs: typed copies of the feed, the keyed panel table and the wide
modelling panel."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.sources import feed as FD
from monthcast.sources.panel import assemble_panel as attach_stores
from monthcast.sources.panel import with_store_features
from monthcast.sources.table import merge_feed
from monthcast.plans.tables import DATES_ONLY, agency_master, feed, panel, sales_export
from monthcast.session import work_path

log = logging.getLogger(__name__)


def lenient_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exploration frame: no file index, bad dates NULL, ids required, month and year added."""
    return FD.lenient_ingest(feed(spark, data_dir))


def prepare_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strictly typed sales export; fails on missing required columns or any unparseable date."""
    return FD.prepare_panel(sales_export(spark, data_dir))


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strictly typed sales export with missing or NaN volumes set to 0.0."""
    return FD.clean_sales(sales_export(spark, data_dir))


def panel_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed feed as a Parquet table and return it as read back."""
    path = work_path(spark, "panel_ingest", data_dir, "typed_feed")
    stats = FD.write_panel_ingest(feed(spark, data_dir), path)
    log.info("panel_ingest %s: %s", path, json.dumps(stats))
    return spark.read.parquet(path)


def upsert_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the keyed panel table (latest record per key) and return the table."""
    root = work_path(spark, "upsert_panel", data_dir, "panel_table")
    table, stats = merge_feed(spark, feed(spark, data_dir), root)
    log.info("upsert_panel %s: %s", root, json.dumps(stats))
    return table


def assemble_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows with their store's catchment covariates (NULL for unknown stores)."""
    return attach_stores(panel(spark, data_dir), agency_master(spark, data_dir))


def store_covariate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each panel row's store features: catchment population, household income and the store's age."""
    return with_store_features(panel(spark, data_dir, DATES_ONLY), agency_master(spark, data_dir))


def quarantine_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set invalid records aside with their reasons and write the rest as the accepted table.

    One write sorts every record into ``accepted=true`` or ``accepted=false``;
    the number of records per reason is stored beside them.
    """
    root = work_path(spark, "quarantine_feed", data_dir)
    checked = FD.with_reasons(feed(spark, data_dir))
    checked.withColumn("accepted", F.size("reasons") == 0).write.mode("overwrite").partitionBy("accepted").parquet(f"{root}/records")
    set_aside = spark.read.schema(checked.schema.add("accepted", "boolean")).parquet(f"{root}/records").where("not accepted")
    reasons = set_aside.select(F.explode("reasons").alias("reason")).groupBy("reason").agg(F.count("reason").alias("n_records"))
    reasons.write.mode("overwrite").parquet(f"{root}/reasons")
    return set_aside.drop("accepted")
