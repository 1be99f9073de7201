"""The model bundle on shared storage.

Layout under the bundle folder::

    models/h{h}/        one fitted model per horizon: its trees (Parquet)
    profile/            the training-window series profile (Parquet)
    metadata/           one JSON row: scope, horizons, columns, counts,
                        feature names, base year, full feature config,
                        and tree settings
    metrics/            metrics table as JSON
    metrics_csv/        the same as a headed CSV folder
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from monthcast.config import FeatureConfig
from monthcast.operators.boosting import BoostedTrees
from monthcast.sources.csv import write_csv
from monthcast.sources.store import load_profile, save_profile

METADATA_SCHEMA = (
    "scope string, horizons array<int>, target_transform string, date_col string, target_col string, "
    "id_cols array<string>, n_series bigint, n_train_samples bigint, n_test_samples bigint, "
    "feature_names array<string>, raw_feature_names array<string>, categorical_features array<string>, "
    "base_year int, feature_config string, train_config string"
)


class Bundle:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def model_path(self, h: int) -> str:
        return f"{self.root}/models/h{h}"

    def save_models(self, models: dict) -> None:
        for h, m in models.items():
            m.save(self.spark, self.model_path(h))

    def load_models(self, horizons) -> dict:
        return {h: BoostedTrees.load(self.spark, self.model_path(h)) for h in horizons}

    def save_profile(self, profile: DataFrame) -> None:
        save_profile(profile, f"{self.root}/profile")

    def load_profile(self, ids=("agency", "sku")) -> DataFrame:
        return load_profile(self.spark, f"{self.root}/profile", ids)

    def save_metadata(self, meta: dict) -> None:
        df = self.spark.createDataFrame([meta], METADATA_SCHEMA)
        df.coalesce(1).write.mode("overwrite").json(f"{self.root}/metadata")

    def load_metadata(self) -> dict:
        return self.spark.read.schema(METADATA_SCHEMA).json(f"{self.root}/metadata").first().asDict()

    def metadata_frame(self) -> DataFrame:
        return self.spark.read.schema(METADATA_SCHEMA).json(f"{self.root}/metadata")

    def save_metrics(self, metrics: DataFrame) -> None:
        metrics = metrics.coalesce(1)
        metrics.write.mode("overwrite").json(f"{self.root}/metrics")
        write_csv(metrics, f"{self.root}/metrics_csv")

    def load_metrics(self) -> DataFrame:
        return self.spark.read.schema("scope string, horizon string, mae double, wape double").json(f"{self.root}/metrics")

    def feature_config(self) -> FeatureConfig:
        return FeatureConfig.from_json(self.load_metadata()["feature_config"])

    @classmethod
    def latest(cls, spark: SparkSession, folder: str) -> Bundle | None:
        """The newest complete bundle in ``folder``.

        Every training writes a bundle of its own there, its metadata last, so
        one that stopped half-way is never taken for complete.
        """
        pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/metadata/_SUCCESS")
        fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        names = [f.getPath().getParent().getParent().getName() for f in fs.globStatus(pattern) or []]
        return cls(spark, f"{folder}/{max(names)}") if names else None


def new_bundle_path(folder: str) -> str:
    """A path for one more bundle in ``folder``; later paths sort last."""
    return f"{folder}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def config_json(obj) -> str:
    from dataclasses import asdict

    return json.dumps(asdict(obj), sort_keys=True, default=list)
