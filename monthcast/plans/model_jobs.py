"""Training, forecasting and model-evaluation jobs.

``train_forecaster`` always trains and writes a bundle for its input folder.
The jobs that report on a trained model (fit_model, predict, evaluate_model,
model_bundle, batch_forecast) reuse that bundle while the input files and the
settings are unchanged, and train it first otherwise.
"""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from monthcast.config import FeatureConfig, TrainConfig
from monthcast.operators import baselines as B
from monthcast.operators import features as FE
from monthcast.operators import metrics as M
from monthcast.operators.quantiles import running_totals
from monthcast.operators.reshape import forecast_long
from monthcast.operators.splits import holdout_bounds
from monthcast.operators.windows import SeriesWindow
from monthcast.operators.profile import series_profile
from monthcast.plans import model as ML
from monthcast.plans.tables import export_panel, model_panel_source, table_path
from monthcast.session import ensure_checkpoint_dir, work_path
from monthcast.sources.bundle import Bundle, config_json, new_bundle_path
from monthcast.sources.csv import read_csv, read_sales_csv, write_csv
from monthcast.sources.feed import FEED_SCHEMA
from monthcast.sources.panel import PANEL_VALUES, sales_panel

log = logging.getLogger(__name__)


ROWS = {"train": "split=train", "test": "split=test"}


def read_rows(spark: SparkSession, root: str, split: str, like: DataFrame | None = None) -> DataFrame:
    """The complete training or test rows a training run wrote (empty when none survived)."""
    path = f"{root}/rows/{ROWS[split]}"
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    if p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        return spark.read.parquet(path)
    if like is None:
        raise FileNotFoundError(f"no {split} rows under {root}")
    return like.limit(0)


class _Clock:
    """Logs the wall time of each training step."""

    def __init__(self, name: str):
        import time

        self._time, self.name = time.time, name
        self.t = self._time()

    def lap(self, step: str) -> None:
        now = self._time()
        log.info("%s: %s in %.1fs", self.name, step, now - self.t)
        self.t = now


@dataclass
class TrainResult:
    bundle: Bundle
    metrics: DataFrame
    scope: str
    n_train: int
    n_test: int


# Changed whenever the bundle layout or the feature build is, so that older bundles are not reused.
BUNDLE_LAYOUT = "bundle-v5"


def fingerprint(spark: SparkSession, path: str, *settings) -> str:
    """A short hash of the Parquet files under ``path`` (names, sizes, times) and of the settings.

    Spark gathers the files itself, so a feed of very many files costs the driver nothing.
    """
    file = [F.col(f"_metadata.{c}").alias(c) for c in ("file_path", "file_size", "file_modification_time")]
    files = spark.read.parquet(path).select(*file).distinct()
    held = files.agg(F.count("file_path"), F.sum("file_size"), F.bit_xor(F.xxhash64(*files.columns))).first()
    parts = [BUNDLE_LAYOUT, *map(str, held), *map(config_json, settings)]
    return hashlib.sha256("|".join(parts).encode()).hexdigest()[:20]


def train(
    spark: SparkSession,
    sales: DataFrame,
    root: str,
    cfg: FeatureConfig = FeatureConfig(),
    tcfg: TrainConfig = TrainConfig(),
) -> TrainResult:
    """Split, fit one model per horizon, evaluate, and write the bundle under ``root``.

    The model panel is written once under ``root`` and every later step reads
    that table: the split dates, the profile, and the training and test rows.
    Both feature frames take the training-window profile from inside their
    series window; the grouped profile is saved for forecasting.
    """
    ensure_checkpoint_dir(spark)
    clock = _Clock(root)
    bundle = Bundle(spark, root)
    ML.model_panel(sales, cfg).write.mode("overwrite").parquet(f"{root}/panel")
    clock.lap("panel written")
    data = spark.read.parquet(f"{root}/panel")
    d = F.col(cfg.date_col)
    train_dates, test_dates = ML.split_dates(data, cfg, tcfg)
    if not train_dates:
        raise ValueError("no training origin dates left after the test window")
    last_train = train_dates[-1]
    train_src = data.where(d <= F.lit(last_train))
    base = int(train_src.select(F.min(F.year(d))).first()[0])
    bundle.save_profile(series_profile(train_src, cfg.id_cols, cfg.date_col, cfg.target_col))
    profile = bundle.load_profile(cfg.id_cols)
    clock.lap("split and profile")

    if test_dates and not tcfg.isolated_holdout:
        # One window pass over the full history serves both frames.  Features
        # are causal and the profile mask is the training window, so training
        # rows match a build on the training prefix alone once each label
        # whose h-th next row falls after the window is cleared.
        # Whether a label lies in the window is looked up first, while rows are narrow.
        sw = SeriesWindow(cfg.id_cols, cfg.date_col)
        inside = {h: f"_inside_h{h}" for h in cfg.horizons}
        marked = data.select("*", *[(sw.lead(cfg.date_col, h) <= F.lit(last_train)).alias(c) for h, c in inside.items()])
        feats = FE.build_features(marked, cfg, profile_rows=d <= F.lit(last_train), base=base)
        names = FE.select_features(feats.drop(*inside.values()), cfg)
        raw_names, safe_names = [r for r, _ in names], [s for _, s in names]
        needed = raw_names + cfg.label_cols
        split = F.when(d <= F.lit(last_train), F.lit("train")).when(d.isin(*test_dates), F.lit("test"))
        labels = [
            F.when((split == "train") & ~F.col(inside[h]), F.lit(None).cast("double"))
            .otherwise(F.col(f"y_h{h}"))
            .alias(f"y_h{h}")
            for h in cfg.horizons
        ]
        plain = [c for c in feats.columns if c not in cfg.label_cols and c not in inside.values()]
        rows = feats.select(*plain, *labels, split.alias("split")).where(F.col("split").isNotNull())
        # Both frames in one pass and one write; label-only months are never written.
        complete = FE.complete_rows(rows, needed)
        complete.write.mode("overwrite").partitionBy("split").parquet(f"{root}/rows")
    else:
        train_feats = FE.build_features(train_src, cfg, profile_rows=F.lit(True), base=base)
        names = FE.select_features(train_feats, cfg)
        raw_names, safe_names = [r for r, _ in names], [s for _, s in names]
        needed = raw_names + cfg.label_cols
        complete = FE.complete_rows(train_feats, needed)
        complete.write.mode("overwrite").parquet(f"{root}/rows/{ROWS['train']}")
        if test_dates:
            src = data.where(d >= F.lit(test_dates[0]))
            test_feats = FE.build_features(src, cfg, profile_rows=d <= F.lit(last_train), base=base)
            test_rows = FE.complete_rows(test_feats.where(d.isin(*test_dates)), needed)
        else:
            test_rows = FE.complete_rows(train_feats, needed).limit(0)
        test_rows.write.mode("overwrite").parquet(f"{root}/rows/{ROWS['test']}")
    train_rows = read_rows(spark, root, "train", like=complete)
    test_rows = read_rows(spark, root, "test", like=train_rows)
    n_train, n_test = train_rows.count(), test_rows.count()
    clock.lap("training and test rows written")
    if n_train == 0:
        raise ValueError("no complete training row: history too short for the configured lags and horizons")

    models = ML.fit_models(train_rows, raw_names, safe_names, cfg, tcfg)
    clock.lap("models fitted")
    bundle.save_models(models)
    scope = "test" if n_test > 0 else "train"
    eval_rows = test_rows if n_test > 0 else train_rows
    scored = ML.predict(eval_rows, models, raw_names, safe_names, cfg)
    wide = M.horizon_metrics(ML.long_errors(scored, cfg), cfg.horizons)
    metrics = M.metrics_table(wide, scope, cfg.horizons)
    bundle.save_metrics(metrics)
    bundle.save_metadata(
        {
            "scope": scope,
            "horizons": list(cfg.horizons),
            "target_transform": cfg.target_transform,
            "date_col": cfg.date_col,
            "target_col": cfg.target_col,
            "id_cols": list(cfg.id_cols),
            "n_series": profile.count(),
            "n_train_samples": n_train,
            "n_test_samples": n_test,
            "feature_names": safe_names,
            "raw_feature_names": raw_names,
            "categorical_features": [],
            "base_year": base,
            "feature_config": cfg.to_json(),
            "train_config": config_json(tcfg),
        }
    )
    clock.lap("evaluated and saved")
    log.info("trained %s: scope=%s train=%d test=%d", root, scope, n_train, n_test)
    return TrainResult(bundle, bundle.load_metrics(), scope, n_train, n_test)


@dataclass(frozen=True)
class PanelSource:
    """A panel to train on and forecast from: how to load it from which table, and a name that sets its bundles apart."""

    name: str
    load: Callable[[SparkSession, str], DataFrame]
    table: str = "monthly_volume"


FEED_PANEL = PanelSource("", model_panel_source)
EXPORT_PANEL = PanelSource("sales_export", export_panel, "sales_export")


def _bundle_folder(
    spark, data_dir, cfg: FeatureConfig, tcfg: TrainConfig, kind: str = "bundle", source: PanelSource = FEED_PANEL
) -> str:
    """Where bundles for this feed, as it is now, and these settings lie."""
    kind = f"{kind}_{source.name}" if source.name else kind
    return work_path(spark, kind, data_dir, fingerprint(spark, table_path(data_dir, source.table), cfg, tcfg))


def ensure_bundle(
    spark: SparkSession,
    data_dir: str,
    tcfg: TrainConfig = TrainConfig(),
    cfg: FeatureConfig = FeatureConfig(),
    source: PanelSource = FEED_PANEL,
) -> Bundle:
    """The bundle trained on this folder's feed with these settings, training it first if there is none."""
    folder = _bundle_folder(spark, data_dir, cfg, tcfg, source=source)
    return Bundle.latest(spark, folder) or train(spark, source.load(spark, data_dir), new_bundle_path(folder), cfg, tcfg).bundle


def holdout_forecast(spark: SparkSession, data_dir: str, p: DataFrame, cutoff) -> DataFrame:
    """Forecasts of the panel's final four months by a model that saw nothing after ``cutoff``."""
    history = p.where(F.col("date") <= cutoff)
    folder = _bundle_folder(spark, data_dir, FeatureConfig(), TrainConfig(), "holdout_bundle")
    bundle = Bundle.latest(spark, folder) or train(spark, history, new_bundle_path(folder)).bundle
    return forecast(spark, history, bundle)


def origin_rows(spark: SparkSession, sales: DataFrame, bundle: Bundle) -> DataFrame:
    """Each series' feature row at its latest date, rebuilt with the bundle's config, profile and base year."""
    meta = bundle.load_metadata()
    cfg = bundle.feature_config()
    data = ML.model_panel(sales, cfg)
    profile = bundle.load_profile(cfg.id_cols)
    return FE.build_features(
        data, cfg, profile=profile if cfg.use_series_profile else None, base=meta["base_year"], mode="predict", origins_only=True
    )


def unforecastable(origins: DataFrame, bundle: Bundle) -> DataFrame:
    """Series whose origin row misses a feature, with the names of the missing features.

    Such a series never sold, is too short for the longest lag, or is unknown
    to the training profile; it gets no forecast.
    """
    meta = bundle.load_metadata()
    cfg = bundle.feature_config()
    names = list(meta["raw_feature_names"])
    missing = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in names]), lambda x: x.isNotNull())
    return origins.select(*cfg.id_cols, cfg.date_col, missing.alias("missing_features")).where(F.size("missing_features") > 0)


def forecast(spark: SparkSession, sales: DataFrame, bundle: Bundle, origins: DataFrame | None = None) -> DataFrame:
    """Forecast every series with a complete origin row from the bundle, in long form.

    Features are rebuilt with the saved config, profile and base year over
    each series' full history; the origin is its latest date.  The origin rows
    are written beside the bundle unless given.  Fails when none is complete.
    """
    meta = bundle.load_metadata()
    cfg = bundle.feature_config()
    if origins is None:
        path = f"{bundle.root}/origins/{uuid.uuid4().hex}"
        origin_rows(spark, sales, bundle).write.parquet(path)
        origins = spark.read.parquet(path)
    complete = FE.complete_rows(origins, list(meta["raw_feature_names"]))
    if complete.isEmpty():
        raise ValueError("no series has a complete origin row to forecast from")
    models = bundle.load_models(cfg.horizons)
    scored = ML.predict(complete, models, list(meta["raw_feature_names"]), list(meta["feature_names"]), cfg)
    return forecast_long(scored.select(*cfg.id_cols, cfg.date_col, *[f"p_h{h}" for h in cfg.horizons]), cfg.horizons, cfg.id_cols, cfg.date_col)


# ---- jobs ---------------------------------------------------------------


def train_forecaster(spark: SparkSession, data_dir: str, source: PanelSource = FEED_PANEL) -> DataFrame:
    """Train the per-horizon models on the folder's feed; returns the metrics table."""
    cfg, tcfg = FeatureConfig(), TrainConfig()
    root = new_bundle_path(_bundle_folder(spark, data_dir, cfg, tcfg, source=source))
    return train(spark, source.load(spark, data_dir), root, cfg, tcfg).metrics


def batch_forecast(spark: SparkSession, data_dir: str, source: PanelSource = FEED_PANEL) -> DataFrame:
    """Forecast 1-4 months past each series' last month; also written as a headed CSV folder.

    The origin rows (one per series) are written once and read by both the
    forecast and the list of series that cannot be forecast, which is
    written beside the forecasts with the features each one misses.
    """
    bundle = ensure_bundle(spark, data_dir, source=source)
    out_dir = work_path(spark, "batch_forecast", data_dir, *filter(None, [source.name]))
    origin_rows(spark, source.load(spark, data_dir), bundle).write.mode("overwrite").parquet(f"{out_dir}/origins")
    origins = spark.read.parquet(f"{out_dir}/origins")
    skipped = unforecastable(origins, bundle)
    skipped.write.mode("overwrite").parquet(f"{out_dir}/skipped_series")
    log.info("batch_forecast: %d series without a complete origin row", spark.read.parquet(f"{out_dir}/skipped_series").count())
    out = forecast(spark, None, bundle, origins)
    path = f"{out_dir}/forecast_csv"
    write_csv(out, path)
    return spark.read.schema("agency string, sku string, forecast_date date, horizon int, y_pred double").option(
        "header", True
    ).csv(path)


def model_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reloaded bundle's run metadata."""
    bundle = ensure_bundle(spark, data_dir)
    return bundle.metadata_frame().select(
        "scope", "horizons", "target_transform", "date_col", "target_col", "id_cols",
        "n_series", "n_train_samples", "n_test_samples", "feature_names",
    )


def fit_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per horizon: training rows used and feature count of the fitted model."""
    bundle = ensure_bundle(spark, data_dir)
    meta = bundle.load_metadata()
    models = bundle.load_models(meta["horizons"])
    rows = [(h, int(meta["n_train_samples"]), len(models[h].features)) for h in meta["horizons"]]
    return spark.createDataFrame(rows, "horizon int, n_train_rows bigint, n_features int")


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions for every complete test row and horizon, on the volume scale."""
    bundle = ensure_bundle(spark, data_dir)
    meta = bundle.load_metadata()
    cfg = bundle.feature_config()
    rows = read_rows(spark, bundle.root, "test", like=read_rows(spark, bundle.root, "train"))
    scored = ML.predict(rows, bundle.load_models(cfg.horizons), list(meta["raw_feature_names"]), list(meta["feature_names"]), cfg)
    entries = [F.struct(F.lit(h).alias("horizon"), F.col(f"p_h{h}").alias("y_pred")) for h in cfg.horizons]
    return scored.select(*cfg.id_cols, cfg.date_col, F.inline(F.array(*entries)))


def evaluate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores on test rows, or training rows when no test row survived, with the scope used."""
    bundle = ensure_bundle(spark, data_dir)
    meta = bundle.load_metadata()
    cfg = bundle.feature_config()
    scope = meta["scope"]
    rows = read_rows(spark, bundle.root, "test" if scope == "test" else "train")
    scored = ML.predict(rows, bundle.load_models(cfg.horizons), list(meta["raw_feature_names"]), list(meta["feature_names"]), cfg)
    n_rows = meta["n_test_samples"] if scope == "test" else meta["n_train_samples"]
    return ML.evaluate(scored, scope, cfg, n_rows)


def model_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model against last-value and seasonal-naive forecasts on the final four months."""
    p = model_panel_source(spark, data_dir)
    cutoff, _ = bounds = holdout_bounds(p)
    fc = holdout_forecast(spark, data_dir, p, cutoff)
    # By month, as a series' latest month may lie before the cutoff.
    fc = fc.select("agency", "sku", F.col("forecast_date").alias("date"), F.col("y_pred").alias("pred_model"))
    preds = B.baseline_forecasts(p, bounds=bounds).join(fc, on=["agency", "sku", "date"], how="left")
    return M.scorecard(
        preds,
        {"model": "pred_model", "last_value": "pred_last_value", "seasonal_naive": "pred_seasonal_naive"},
    )


def forecast_vs_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts made four months before the latest month, beside the volumes that came since.

    Mean errors per forecast month and horizon are written as a table.
    """
    p = model_panel_source(spark, data_dir)
    cutoff, _ = holdout_bounds(p)
    y = F.col("volume")
    actuals = p.where(F.col("date") > cutoff).select("agency", "sku", F.col("date").alias("forecast_date"), F.when(y >= 0, y).alias("y_actual"))
    joined = holdout_forecast(spark, data_dir, p, cutoff).join(actuals, ["agency", "sku", "forecast_date"], "left")
    path = work_path(spark, "forecast_vs_actuals", data_dir, uuid.uuid4().hex)
    joined.select(
        "agency", "sku", F.expr("cast(add_months(forecast_date, -horizon) as date)").alias("origin_date"), "horizon",
        "forecast_date", "y_pred", "y_actual", F.abs(F.col("y_actual") - F.col("y_pred")).alias("abs_error"),
    ).write.parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    errors = [M.mae_agg("y_actual", "y_pred").alias("mae"), M.wape_agg("y_actual", "y_pred").alias("wape")]
    rows.groupBy("forecast_date", "horizon").agg(*errors).write.parquet(f"{path}/errors")
    return rows


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each horizon's trees rely on each feature: the share of error their splits on it remove."""
    bundle = ensure_bundle(spark, data_dir)
    meta = bundle.load_metadata()
    rows = []
    for h, model in bundle.load_models(meta["horizons"]).items():
        shares = zip(meta["raw_feature_names"], model.importances())
        ranked = sorted(shares, key=lambda s: (-s[1], s[0]))
        rows += [(h, name, share, rank) for rank, (name, share) in enumerate(ranked, 1)]
    return spark.createDataFrame(rows, "horizon int, feature string, importance double, rank int")


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each forecast with the range that held 80 percent of the test months, on the log scale."""
    bundle = ensure_bundle(spark, data_dir)
    meta = bundle.load_metadata()
    cfg = bundle.feature_config()
    if meta["n_test_samples"] == 0:
        raise ValueError("no complete test row to take the ranges from")
    models = bundle.load_models(cfg.horizons)
    scored = ML.predict(read_rows(spark, bundle.root, "test"), models, meta["raw_feature_names"], meta["feature_names"], cfg)
    error = F.abs(F.log1p("y") - F.log1p("y_pred")).alias("error")
    counts = ML.long_errors(scored, cfg).select("h", error).groupBy("h", "error").agg(F.count("h").alias("n"))
    running, totals = running_totals(counts, "h", "error", ["n"])
    enough = running.join(F.broadcast(totals), "h").where(F.col("n_upto") * 10 >= F.col("n_total") * 8)
    reach = {r.h: r.reach for r in enough.groupBy("h").agg(F.min("error").alias("reach")).collect()}
    r = F.element_at(F.create_map(*[F.lit(x) for pair in reach.items() for x in pair]), F.col("horizon"))
    p = F.col("y_pred")
    lower = F.greatest(F.lit(0.0), F.least(p, F.expm1(F.log1p(p) - r)))
    return batch_forecast(spark, data_dir).withColumns({"y_lower": lower, "y_upper": F.greatest(p, F.expm1(F.log1p(p) + r))})


def forecast_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """Train on a user's headed CSV and forecast each of its series; every extra column is a feature.

    Features of prices, discounts or temperatures that the file lacks are left out.

    The bundle, with its metrics per horizon, and the forecasts as headed CSV
    are written in the shared folder.
    """
    root = new_bundle_path(work_path(spark, "forecast_from_csv", path))
    sales = read_sales_csv(spark, path, absent_as_null=False)
    extras = [f for f in sales.schema.fields if f.name not in FEED_SCHEMA.names]
    if wrong := [f.name for f in extras if isinstance(f.dataType, StringType)]:
        raise ValueError(f"columns that are neither numeric nor boolean: {', '.join(wrong)}")
    sales = sales.withColumns({f.name: F.col(f.name).cast("double") for f in extras})
    p = sales_panel(sales, values=(*PANEL_VALUES, *[f.name for f in extras]), by_hash=True)
    out = forecast(spark, p, train(spark, p, root).bundle)
    write_csv(out, f"{root}/forecast_csv")
    return read_csv(spark, f"{root}/forecast_csv", out.schema)
