"""The model's feature frame: calendar, target history, intermittency,
price and discount features, the series profile and multi-horizon labels.

Everything is planned from one window specification over the series, so a
full feature build costs one shuffle by series and one sort; the profile join
reuses that partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthcast.config import FeatureConfig
from monthcast.functions.values import clamp, log1p_checked, safe_feature_name
from monthcast.operators import windows as W
from monthcast.operators.profile import PROFILE_COLUMNS, apply_profile, profile_columns_in_window
from monthcast.operators.windows import SeriesWindow, past

_PASS_TYPES = (T.NumericType, T.BooleanType)


def check_and_sort_columns(df: DataFrame, cfg: FeatureConfig) -> None:
    required = list(cfg.id_cols) + [cfg.date_col, cfg.target_col]
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")


def calendar_columns(date: str = "date") -> list[Column]:
    m = F.month(date)
    angle = F.lit(2.0 * math.pi) * m / F.lit(12.0)
    return [F.sin(angle).alias("month_sin"), F.cos(angle).alias("month_cos"), F.quarter(date).alias("quarter")]


def base_year(panel: DataFrame, date: str = "date") -> int | None:
    """Smallest year of the panel dates (one small job over the date column)."""
    return panel.select(F.min(F.year(date))).first()[0]


def time_index(date: str, base) -> Column:
    """12 * (year - base) + month - 1: consecutive months differ by 1."""
    b = F.lit(None).cast("int") if base is None else (F.lit(int(base)) if isinstance(base, int) else base)
    return (F.lit(12) * (F.year(date) - b) + F.month(date) - 1).cast("int").alias("time_idx")


def _pass_through(df: DataFrame, cfg: FeatureConfig) -> list[str]:
    skip = set(cfg.id_cols) | {cfg.date_col, cfg.target_col} | set(cfg.non_feature_cols) | set(cfg.label_cols)
    out = []
    for f in df.schema.fields:
        if f.name in skip:
            continue
        if not isinstance(f.dataType, _PASS_TYPES):
            raise ValueError(f"column {f.name!r} of type {f.dataType.simpleString()} cannot be a model feature")
        out.append(f.name)
    return out


def build_features(
    panel: DataFrame,
    cfg: FeatureConfig = FeatureConfig(),
    profile: DataFrame | None = None,
    base=None,
    mode: str = "train",
    origins_only: bool = False,
    profile_rows: Column | None = None,
) -> DataFrame:
    """Ids, date, features in model order, then labels (train mode only).

    ``base`` is the base year of ``time_idx``: an int saved with a model, or
    ``None`` to take the smallest year of ``panel``.  ``profile`` is the
    fitted series profile; it is attached when ``cfg.use_series_profile``.
    ``origins_only`` keeps each series' latest row, found inside the same
    window pass (no join back).  ``profile_rows`` is the alternative to a
    fitted ``profile``: a boolean mask selecting each series' training
    prefix, from which the profile is computed inside the same window pass.
    """
    check_and_sort_columns(panel, cfg)
    ids, d, y = list(cfg.id_cols), cfg.date_col, cfg.target_col
    sw = SeriesWindow(ids, d)
    passthrough = _pass_through(panel, cfg)
    disc = cfg.discount_col if (cfg.use_discount and cfg.discount_col in panel.columns) else None
    price = cfg.price_col if (cfg.use_price and cfg.price_col in panel.columns) else None

    src = panel
    if disc:
        src = src.withColumn(disc, clamp(disc, cfg.discount_clip_min, cfg.discount_clip_max))
    src = src.withColumn("_rn", sw.row_number())
    in_window_profile = cfg.use_series_profile and profile is None and profile_rows is not None
    if in_window_profile:
        # Evaluated once per row, so a scalar subquery inside the mask runs once.
        src = src.withColumn("_in_profile", profile_rows)
    depths = {y: max([1, *cfg.lags, *cfg.rolling_windows, *([cfg.zeros_window, cfg.nonzero_window] if cfg.use_intermittence else [])])}
    if price:
        depths[price] = max(cfg.price_roll_windows, default=0)
    if disc:
        depths[disc] = max(cfg.discount_roll_windows, default=0)
    src = sw.with_past(src, depths)

    cols: list[Column] = [F.col(c) for c in ids] + [F.col(d)] + [F.col(c) for c in passthrough]
    names: list[str] = list(passthrough)
    if cfg.use_calendar:
        year0 = base if base is not None else base_year(panel, d)
        cal = calendar_columns(d) + [time_index(d, year0)]
        cols += cal
        names += ["month_sin", "month_cos", "quarter", "time_idx"]
    for k in cfg.lags:
        cols.append(past(y, k)[0].alias(f"lag_{k}"))
        names.append(f"lag_{k}")
    for n in cfg.rolling_windows:
        for stat in cfg.rolling_stats:
            rolled = W.rolling_mean(past(y, n)) if stat == "mean" else sw.rolling_std(y, n)
            cols.append(rolled.alias(f"roll_{stat}_{n}"))
            names.append(f"roll_{stat}_{n}")
    if cfg.use_intermittence:
        if 1 not in cfg.lags:
            cols.append(past(y, 1)[0].alias("lag_1"))
            names.append("lag_1")
        cols += [
            sw.zero_lag_flag(y).alias("is_zero_lag1"),
            W.zero_count(past(y, cfg.zeros_window)).alias(f"zeros_last_{cfg.zeros_window}"),
            W.nonzero_rate(past(y, cfg.nonzero_window)).alias(f"nonzero_rate_{cfg.nonzero_window}"),
            sw.time_since_last_sale(y, "_rn", cfg.tsls_cap).alias("time_since_last_sale"),
        ]
        names += ["is_zero_lag1", f"zeros_last_{cfg.zeros_window}", f"nonzero_rate_{cfg.nonzero_window}", "time_since_last_sale"]
    if price:
        cols.append(sw.price_lag(price).alias("price_lag1"))
        names.append("price_lag1")
        for n in cfg.price_roll_windows:
            cols.append(W.rolling_mean(past(price, n)).alias(f"price_roll_mean_{n}"))
            names.append(f"price_roll_mean_{n}")
    if disc:
        cols.append(sw.discount_flag(disc).alias("has_discount_lag1"))
        names.append("has_discount_lag1")
        for n in cfg.discount_roll_windows:
            cols.append(W.rolling_mean(past(disc, n)).alias(f"discount_roll_mean_{n}"))
            names.append(f"discount_roll_mean_{n}")
    labels = []
    if mode == "train":
        for h in cfg.horizons:
            cols.append(sw.lead(y, h).alias(f"y_h{h}"))
            labels.append(f"y_h{h}")

    if in_window_profile:
        cols += profile_columns_in_window(ids, y, "_rn", F.col("_in_profile"))
    if origins_only:
        cols.append(F.lead(F.col(d), 1).over(sw.w).isNull().alias("_origin"))
    feats = src.select(*cols)
    if origins_only:
        feats = feats.where(F.col("_origin")).drop("_origin")
    if cfg.use_series_profile and profile is not None:
        feats = apply_profile(feats, profile, ids)
    if in_window_profile or (cfg.use_series_profile and profile is not None):
        names += list(PROFILE_COLUMNS)
    return feats.select(*ids, d, *names, *labels)


def feature_names(features: DataFrame, cfg: FeatureConfig = FeatureConfig()) -> list[str]:
    """Feature columns of a feature frame, in frame order."""
    skip = set(cfg.id_cols) | {cfg.date_col, cfg.target_col} | set(cfg.non_feature_cols) | set(cfg.label_cols)
    return [c for c in features.columns if c not in skip]


def select_features(features: DataFrame, cfg: FeatureConfig = FeatureConfig()) -> list[tuple[str, str]]:
    """(raw name, safe name) of every feature, in frame order.

    Safe names replace brackets, braces, colons, commas and spaces with ``_``.
    Two features sharing a safe name, or a feature that is neither numeric
    nor boolean, is an error.
    """
    names = feature_names(features, cfg)
    types = {f.name: f.dataType for f in features.schema.fields}
    for n in names:
        if not isinstance(types[n], _PASS_TYPES):
            raise ValueError(f"column {n!r} of type {types[n].simpleString()} cannot be a model feature")
    safe = [safe_feature_name(n) for n in names]
    seen: dict[str, str] = {}
    for raw, s in zip(names, safe):
        if s in seen:
            raise ValueError(f"features {seen[s]!r} and {raw!r} share the safe name {s!r}")
        seen[s] = raw
    return list(zip(names, safe))


def complete_rows(features: DataFrame, columns: list[str]) -> DataFrame:
    """Rows with every listed column non-null."""
    return features.dropna(how="any", subset=columns)


def transform_labels(features: DataFrame, cfg: FeatureConfig = FeatureConfig(), prefix: str = "z_h") -> DataFrame:
    """Labels on the training scale (log1p, raising at or below -1, or identity)."""
    out = features
    for h in cfg.horizons:
        lab = F.col(f"y_h{h}")
        z = log1p_checked(lab) if cfg.target_transform == "log1p" else lab
        out = out.withColumn(f"{prefix}{h}", z)
    return out


def _roll_sql(x: str, n: int, agg: str) -> str:
    frame = f"(w ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)"
    return f"CASE WHEN count({x}) OVER {frame} = {n} THEN {agg} OVER {frame} END"


# DuckDB statement of the default feature frame, continuing the panel WITH
# list (see monthcast.sources.panel.PANEL_SQL).  ``feats`` holds every
# per-row feature and label; ``profile`` is fitted on the training window
# (all but the 8 latest distinct dates) and ``full_profile`` on every row.
FEATURES_SQL = (
    """
, ordered AS (
  SELECT *, row_number() OVER (PARTITION BY agency, sku ORDER BY d) AS rn,
         CASE WHEN discount_in_percent < 0 THEN 0.0 WHEN discount_in_percent > 100 THEN 100.0
              ELSE discount_in_percent END AS disc
  FROM panel
)
, feats AS (
  SELECT agency, sku, d, y, price_regular, price_actual, disc AS discount_in_percent, avg_max_temp,
         sin(2 * pi() * month(d) / 12) AS month_sin, cos(2 * pi() * month(d) / 12) AS month_cos,
         CAST(quarter(d) AS INTEGER) AS quarter,
         CAST(12 * (year(d) - (SELECT min(year(d)) FROM panel)) + month(d) - 1 AS INTEGER) AS time_idx,
"""
    + "".join(f"         lag(y, {k}) OVER w AS lag_{k},\n" for k in (1, 2, 3, 4, 6, 12))
    + "".join(
        f"         {_roll_sql('y', n, 'avg(y)')} AS roll_mean_{n},\n"
        f"         {_roll_sql('y', n, 'stddev_pop(y)')} AS roll_std_{n},\n"
        for n in (3, 6, 12)
    )
    + f"""         CAST(coalesce(lag(y, 1) OVER w, 0) = 0 AS INTEGER) AS is_zero_lag1,
         CAST({_roll_sql('y', 3, 'sum(CASE WHEN y = 0 THEN 1 ELSE 0 END)')} AS DOUBLE) AS zeros_last_3,
         {_roll_sql('y', 12, 'avg(CASE WHEN y > 0 THEN 1.0 ELSE 0.0 END)')} AS nonzero_rate_12,
         CASE WHEN lag(y, 1) OVER w IS NOT NULL
               AND max(CASE WHEN y > 0 THEN rn END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) IS NOT NULL
              THEN CAST(least(rn - max(CASE WHEN y > 0 THEN rn END)
                        OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1, 24) AS DOUBLE) END
           AS time_since_last_sale,
         lag(price_actual, 1) OVER w AS price_lag1,
         {_roll_sql('price_actual', 3, 'avg(price_actual)')} AS price_roll_mean_3,
         CAST(coalesce(lag(disc, 1) OVER w, 0) > 0 AS INTEGER) AS has_discount_lag1,
         {_roll_sql('disc', 3, 'avg(disc)')} AS discount_roll_mean_3,
"""
    + ",\n".join(f"         lead(y, {h}) OVER w AS y_h{h}" for h in (1, 2, 3, 4))
    + """,
         lead(d, 1) OVER w IS NULL AS is_origin
  FROM ordered
  WINDOW w AS (PARTITION BY agency, sku ORDER BY d)
)
, tw_cut AS (SELECT min(d) AS c8 FROM (SELECT DISTINCT d FROM panel ORDER BY d DESC LIMIT 8))
, train_rows AS (SELECT * FROM panel WHERE d < (SELECT c8 FROM tw_cut))
, profile AS (
  SELECT agency, sku, avg(y) AS series_mean_train,
         CASE WHEN count(y) = count(*) THEN stddev_pop(y) END AS series_std_train,
         count(*) FILTER (WHERE y > 0) / count(*) AS series_nonzero_rate_train,
         CAST(count(*) - coalesce(min(rn) FILTER (WHERE y > 0), 1) + 1 AS DOUBLE) AS series_age_train
  FROM (SELECT *, row_number() OVER (PARTITION BY agency, sku ORDER BY d) AS rn FROM train_rows)
  GROUP BY agency, sku
)
, full_profile AS (
  SELECT agency, sku, avg(y) AS series_mean_train,
         CASE WHEN count(y) = count(*) THEN stddev_pop(y) END AS series_std_train,
         count(*) FILTER (WHERE y > 0) / count(*) AS series_nonzero_rate_train,
         CAST(count(*) - coalesce(min(rn) FILTER (WHERE y > 0), 1) + 1 AS DOUBLE) AS series_age_train
  FROM ordered GROUP BY agency, sku
)
"""
)

FEATURE_COLUMNS_SQL = (
    "price_regular, price_actual, discount_in_percent, avg_max_temp, month_sin, month_cos, quarter, time_idx, "
    "lag_1, lag_2, lag_3, lag_4, lag_6, lag_12, roll_mean_3, roll_std_3, roll_mean_6, roll_std_6, "
    "roll_mean_12, roll_std_12, is_zero_lag1, zeros_last_3, nonzero_rate_12, time_since_last_sale, "
    "price_lag1, price_roll_mean_3, has_discount_lag1, discount_roll_mean_3, "
    "series_mean_train, series_std_train, series_nonzero_rate_train, series_age_train"
)

BUILD_FEATURES_SQL = FEATURES_SQL + f"""
SELECT agency, sku, d AS date, {FEATURE_COLUMNS_SQL}, y_h1, y_h2, y_h3, y_h4
FROM feats LEFT JOIN profile USING (agency, sku)
"""

ORIGIN_FEATURES_SQL = FEATURES_SQL + f"""
SELECT agency, sku, d AS date, {FEATURE_COLUMNS_SQL}
FROM feats LEFT JOIN profile USING (agency, sku) WHERE is_origin
"""

DROP_INCOMPLETE_SQL = FEATURES_SQL + """
SELECT agency, sku, d AS date FROM feats LEFT JOIN full_profile USING (agency, sku)
WHERE """ + " AND ".join(
    f"{c.strip()} IS NOT NULL" for c in FEATURE_COLUMNS_SQL.split(",")
) + " AND y_h1 IS NOT NULL AND y_h2 IS NOT NULL AND y_h3 IS NOT NULL AND y_h4 IS NOT NULL"


def feature_subset_sql(columns: str, source: str = "feats") -> str:
    """One of the per-row feature jobs: ids, date and ``columns`` of the feature frame."""
    return FEATURES_SQL + f"SELECT agency, sku, d AS date, {columns} FROM {source}"

TARGET_TRANSFORM_SQL = """
, nonneg AS (SELECT agency, sku, d, CASE WHEN y >= 0 THEN y END AS y FROM panel)
, labels AS (
  SELECT agency, sku, d,
         lead(y, 1) OVER w AS y_h1, lead(y, 2) OVER w AS y_h2, lead(y, 3) OVER w AS y_h3, lead(y, 4) OVER w AS y_h4
  FROM nonneg WINDOW w AS (PARTITION BY agency, sku ORDER BY d)
)
SELECT agency, sku, d AS date, ln(1 + y_h1) AS z_h1, ln(1 + y_h2) AS z_h2, ln(1 + y_h3) AS z_h3, ln(1 + y_h4) AS z_h4
FROM labels
"""

INVERSE_TRANSFORM_SQL = TARGET_TRANSFORM_SQL.replace(
    "SELECT agency, sku, d AS date, ln(1 + y_h1) AS z_h1, ln(1 + y_h2) AS z_h2, ln(1 + y_h3) AS z_h3, ln(1 + y_h4) AS z_h4",
    "SELECT agency, sku, d AS date, y_h1 AS p_h1, y_h2 AS p_h2, y_h3 AS p_h3, y_h4 AS p_h4",
)
