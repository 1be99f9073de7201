"""Feature, label, profile and split jobs over the panel of a data folder.

Every per-row job below is a projection over the shared series window, so
each costs one shuffle by series (plus the panel's own dedup shuffle).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.config import FeatureConfig
from monthcast.operators import assortment
from monthcast.operators import features as FE
from monthcast.operators import splits as S
from monthcast.operators import windows as W
from monthcast.operators.profile import profile_columns_in_window
from monthcast.operators.profile import series_profile as fit_profile
from monthcast.operators.reshape import last_observation as latest_rows
from monthcast.operators.windows import SeriesWindow, clamped_discount, past
from monthcast.plans.tables import DATES_ONLY, TARGET, panel, table_path
from monthcast.session import result_table, work_path, written_once

IDS = ("agency", "sku", "date")
TRAIN_HOLDBACK = 8  # the latest 8 dates: 4 test origins and 4 label-only months


def _per_row(spark, data_dir, *cols, values=TARGET) -> DataFrame:
    return panel(spark, data_dir, values).select(*IDS, *cols)


def _sw() -> SeriesWindow:
    return SeriesWindow()


def _rolling(p: DataFrame, column: str, named: dict) -> DataFrame:
    """Statistics of ``column`` over earlier rows: name -> (function, number of rows)."""
    rows = _sw().with_past(p, {column: max(n for _, n in named.values())})
    return rows.select(*IDS, *[fn(past(column, n)).alias(name) for name, (fn, n) in named.items()])


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cyclical month features and the calendar quarter per panel row."""
    return _per_row(spark, data_dir, *FE.calendar_columns("date"), values=DATES_ONLY)


def time_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month counter from January of the panel's earliest year."""
    p = panel(spark, data_dir, DATES_ONLY)
    return p.select(*IDS, FE.time_index("date", FE.base_year(p)))


def target_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    sw = _sw()
    return _per_row(spark, data_dir, *[sw.lag("volume", k).alias(f"lag_{k}") for k in (1, 2, 3, 4, 6, 12)])


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rolling(panel(spark, data_dir, TARGET), "volume", {f"roll_mean_{n}": (W.rolling_mean, n) for n in (3, 6, 12)})


def rolling_std(spark: SparkSession, data_dir: str) -> DataFrame:
    sw = _sw()
    return _per_row(spark, data_dir, *[sw.rolling_std("volume", n).alias(f"roll_std_{n}") for n in (3, 6, 12)])


def zero_lag_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_row(spark, data_dir, _sw().zero_lag_flag("volume").alias("is_zero_lag1"))


def zero_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rolling(panel(spark, data_dir, TARGET), "volume", {"zeros_last_3": (W.zero_count, 3)})


def nonzero_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rolling(panel(spark, data_dir, TARGET), "volume", {"nonzero_rate_12": (W.nonzero_rate, 12)})


def time_since_last_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    sw = _sw()
    p = panel(spark, data_dir, TARGET).withColumn("_rn", sw.row_number())
    return p.select(*IDS, sw.time_since_last_sale("volume", "_rn", 24).alias("time_since_last_sale"))


def price_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_row(spark, data_dir, _sw().price_lag("price_actual").alias("price_lag1"), values=("price_actual",))


def price_rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rolling(panel(spark, data_dir, ("price_actual",)), "price_actual", {"price_roll_mean_3": (W.rolling_mean, 3)})


def clip_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_row(spark, data_dir, clamped_discount().alias("discount_in_percent"), values=("discount_in_percent",))


def discount_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    p = panel(spark, data_dir, ("discount_in_percent",)).withColumn("_disc", clamped_discount())
    return p.select(*IDS, _sw().discount_flag("_disc").alias("has_discount_lag1"))


def discount_rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    p = panel(spark, data_dir, ("discount_in_percent",)).withColumn("_disc", clamped_discount())
    return _rolling(p, "_disc", {"discount_roll_mean_3": (W.rolling_mean, 3)})


def horizon_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    sw = _sw()
    return _per_row(spark, data_dir, *[sw.lead("volume", h).alias(f"y_h{h}") for h in (1, 2, 3, 4)])


def last_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' latest panel row: the forecast origin."""
    return latest_rows(panel(spark, data_dir, TARGET))


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile statistics fitted on every panel row."""
    return fit_profile(panel(spark, data_dir, TARGET))


def series_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_profile(spark, data_dir).select("agency", "sku", "series_age_train")


def _train_profile(p: DataFrame) -> DataFrame:
    return fit_profile(S.training_window(p, TRAIN_HOLDBACK))


def _in_training_window(p: DataFrame):
    return F.col("date") < S.nth_latest_date(p, TRAIN_HOLDBACK)


def apply_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every panel row with its series' training-window profile (NULL when unseen).

    The profile is computed over each series' window rather than joined, so
    the job shuffles the panel once.
    """
    p = panel(spark, data_dir, TARGET)
    sw = SeriesWindow()
    with_rn = p.withColumn("_rn", sw.row_number()).withColumn("_in_profile", _in_training_window(p))
    return with_rn.select(*IDS, *profile_columns_in_window(("agency", "sku"), "volume", "_rn", F.col("_in_profile")))


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 32 model features and four labels for every panel row."""
    p = panel(spark, data_dir)
    return FE.build_features(p, FeatureConfig(), profile_rows=_in_training_window(p))


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's feature columns with their sanitised names, in frame order."""
    names = FE.select_features(build_features(spark, data_dir))
    rows = [(i + 1, raw, safe) for i, (raw, safe) in enumerate(names)]
    return spark.createDataFrame(rows, "position int, raw_name string, safe_name string")


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of feature rows with every feature and label present; fails if none is."""
    p = panel(spark, data_dir)
    cfg = FeatureConfig()
    feats = FE.build_features(p, cfg, profile_rows=F.lit(True))
    path = work_path(spark, "drop_incomplete", data_dir, uuid.uuid4().hex)
    FE.complete_rows(feats, FE.feature_names(feats, cfg) + cfg.label_cols).select(*IDS).write.parquet(path)
    kept = spark.read.parquet(path)
    if kept.isEmpty():
        raise ValueError("no complete feature row: every row misses a feature or a label")
    return kept


def origin_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full feature row at each series' latest date (incomplete rows kept)."""
    p = panel(spark, data_dir)
    return FE.build_features(p, FeatureConfig(), profile_rows=_in_training_window(p), mode="predict", origins_only=True)


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train / val / test / unused label per distinct panel date."""
    return S.temporal_split(panel(spark, data_dir, DATES_ONLY), horizon=4, val_size=4, test_size=4)


def cutoff_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """'train' up to four months before the latest date, 'test' after."""
    return S.cutoff_split(panel(spark, data_dir, DATES_ONLY), n=4).select(*IDS, "split")


def profile_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training-window profile as Parquet and read it back."""
    from monthcast.sources.store import load_profile, save_profile

    path = work_path(spark, "profile_parquet", data_dir, "series_profile")
    save_profile(_train_profile(panel(spark, data_dir, TARGET)), path)
    return load_profile(spark, path)


def assortment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each row's store sold the month before: total, products, category and product share.

    Four branches of the plan read the panel, so it is built and written once; only the features stay.
    """
    catalog = spark.read.parquet(table_path(data_dir, "sku_catalog"))
    with written_once(panel(spark, data_dir, TARGET)) as p:
        return result_table(assortment.assortment_features(p, catalog), "assortment_features", data_dir)
