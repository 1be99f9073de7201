"""Split, fit, predict and evaluate: one global boosted-tree model per horizon.

Training rows are written once to the shared folder and read back, so the fit
(and any retry after a lost executor) scans a compact Parquet table instead of
recomputing the feature windows.  All horizons are fitted in the same passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.config import FeatureConfig, TrainConfig
from monthcast.functions.values import expm1_floor
from monthcast.operators import boosting
from monthcast.operators import features as FE
from monthcast.operators import metrics as M
from monthcast.operators.boosting import BoostedTrees


def model_panel(panel: DataFrame, cfg: FeatureConfig) -> DataFrame:
    """The panel as the model sees it: negative targets are unknown (NULL)."""
    y = F.col(cfg.target_col)
    return panel.withColumn(cfg.target_col, F.when(y >= 0, y))


def split_dates(panel: DataFrame, cfg: FeatureConfig, tcfg: TrainConfig) -> tuple[list, list]:
    """(training origin dates, test origin dates) from the sorted distinct dates.

    The distinct-date list is bounded by the calendar (twelve per year), so
    it is small enough to bring to the driver; the boundaries then become
    literals that prune scans.
    """
    dates = [r[0] for r in panel.select(cfg.date_col).distinct().orderBy(cfg.date_col).collect()]
    usable = dates[: len(dates) - cfg.max_horizon] if len(dates) > cfg.max_horizon else []
    need = tcfg.val_size + tcfg.test_size
    if len(usable) < max(need, 1):
        raise ValueError(f"history too short: {len(usable)} usable origin dates, need at least {max(need, 1)}")
    test = usable[len(usable) - tcfg.test_size :] if tcfg.test_size > 0 else []
    train = usable[: len(usable) - need]
    return train, test


def named_features(raw_names: list[str], safe_names: list[str]) -> list:
    """The features as double columns under their safe names."""
    return [F.col(r).cast("double").alias(s) for r, s in zip(raw_names, safe_names, strict=True)]


def fit_models(train: DataFrame, raw_names, safe_names, cfg: FeatureConfig, tcfg: TrainConfig) -> dict[int, BoostedTrees]:
    """One squared-error boosted-tree model per horizon on transformed labels."""
    labels = [f"z_h{h}" for h in cfg.horizons]
    data = FE.transform_labels(train, cfg).select(*named_features(raw_names, safe_names), *labels)
    return dict(zip(cfg.horizons, boosting.fit(data, safe_names, labels, tcfg), strict=True))


def predict(df: DataFrame, models: dict, raw_names, safe_names, cfg: FeatureConfig) -> DataFrame:
    """Add ``p_h{h}``: every horizon's prediction on the original scale, floored at 0."""
    row = F.struct(*named_features(raw_names, safe_names))
    out = df.withColumn("_z", boosting.predictions(row, [models[h] for h in cfg.horizons]))
    out = out.withColumns({f"_z_h{h}": F.col("_z")[i] for i, h in enumerate(cfg.horizons)})
    return out.select(*df.columns, *[expm1_floor(f"_z_h{h}", cfg.target_transform).alias(f"p_h{h}") for h in cfg.horizons])


def long_errors(scored: DataFrame, cfg: FeatureConfig) -> DataFrame:
    """(y, y_pred, h) rows from per-horizon label and prediction columns."""
    entries = [
        F.struct(F.lit(h).alias("h"), F.col(f"y_h{h}").alias("y"), F.col(f"p_h{h}").alias("y_pred"))
        for h in cfg.horizons
    ]
    return scored.select(F.inline(F.array(*entries)))


def evaluate(scored: DataFrame, scope: str, cfg: FeatureConfig, n_rows: int) -> DataFrame:
    """One row: scope, n_eval_rows, per-horizon MAE and WAPE and their means."""
    wide = M.horizon_metrics(long_errors(scored, cfg), cfg.horizons)
    return wide.select(F.lit(scope).alias("scope"), F.lit(int(n_rows)).cast("long").alias("n_eval_rows"), *wide.columns)
