"""Forecast accuracy as aggregate expressions.

Each metric is a global or per-horizon aggregate, so Spark computes it with
partial aggregation in the map tasks and a tiny final merge.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EPS = 1e-9


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def mae_agg(y, p) -> Column:
    """Mean |y - p| over rows where both are present."""
    y, p = _c(y), _c(p)
    return F.avg(F.when(y.isNotNull() & p.isNotNull(), F.abs(y - p)))


def wape_agg(y, p) -> Column:
    """sum|y - p| / sum|y| over rows where both are present; the numerator when sum|y| is 0."""
    y, p = _c(y), _c(p)
    both = y.isNotNull() & p.isNotNull()
    num = F.sum(F.when(both, F.abs(y - p)))
    den = F.sum(F.when(both, F.abs(y)))
    return F.when(den == 0, num).otherwise(F.try_divide(num, den))


def mae(df: DataFrame, y: str = "y", p: str = "y_pred") -> DataFrame:
    return df.agg(mae_agg(y, p).alias("mae"))


def wape(df: DataFrame, y: str = "y", p: str = "y_pred") -> DataFrame:
    return df.agg(wape_agg(y, p).alias("wape"))


def horizon_metrics(df: DataFrame, horizons=(1, 2, 3, 4), y: str = "y", p: str = "y_pred", h: str = "h") -> DataFrame:
    """One row: h{h}_mae, h{h}_wape per horizon, then their unweighted means.

    Each horizon is a conditional aggregate in one pass over ``df``; the means
    are NULL if any horizon's value is NULL.
    """
    hc = _c(h)
    cols = []
    for k in horizons:
        in_h = hc == k
        yk = F.when(in_h, _c(y))
        pk = F.when(in_h, _c(p))
        cols += [mae_agg(yk, pk).alias(f"h{k}_mae"), wape_agg(yk, pk).alias(f"h{k}_wape")]
    wide = df.agg(*cols)
    n = float(len(horizons))
    mae_mean = reduce(lambda a, b: a + b, [F.col(f"h{k}_mae") for k in horizons]) / n
    wape_mean = reduce(lambda a, b: a + b, [F.col(f"h{k}_wape") for k in horizons]) / n
    return wide.select("*", mae_mean.alias("mae_mean"), wape_mean.alias("wape_mean"))


def metrics_table(wide: DataFrame, scope, horizons=(1, 2, 3, 4)) -> DataFrame:
    """Long form of :func:`horizon_metrics`: one row per horizon plus 'overall'."""
    scope_col = F.lit(scope) if isinstance(scope, str) else scope
    entries = [
        F.struct(F.lit(str(k)).alias("horizon"), F.col(f"h{k}_mae").alias("mae"), F.col(f"h{k}_wape").alias("wape"))
        for k in horizons
    ]
    entries.append(F.struct(F.lit("overall").alias("horizon"), F.col("mae_mean").alias("mae"), F.col("wape_mean").alias("wape")))
    return wide.select(scope_col.alias("scope"), F.inline(F.array(*entries)))


def scorecard_aggs(y, p) -> list[Column]:
    """coverage, mae, rmse, smape, wape of predictions ``p`` against actuals ``y``.

    Scored rows have a non-null actual; coverage is the share of them with a
    prediction, and the error statistics use the covered rows only.
    """
    y, p = _c(y), _c(p)
    scored = y.isNotNull()
    covered = scored & p.isNotNull()
    e = F.when(covered, p - y)
    ae = F.abs(e)
    return [
        F.try_divide(F.count_if(covered), F.count_if(scored)).cast("double").alias("coverage"),
        F.avg(ae).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.when(covered, 2 * ae / (F.abs(y) + F.abs(p) + F.lit(EPS)))).alias("smape"),
        (F.sum(ae) / (F.sum(F.when(covered, F.abs(y))) + F.lit(EPS))).alias("wape"),
    ]


def scorecard(df: DataFrame, methods: dict[str, str], y: str = "y") -> DataFrame:
    """One row per method; ``methods`` maps a method name to its prediction column.

    All methods are scored in a single aggregation over ``df``.
    """
    aggs = []
    for name, col in methods.items():
        aggs += [a.alias(f"{name}__{i}") for i, a in enumerate(scorecard_aggs(y, col))]
    wide = df.agg(*aggs)
    stats = ("coverage", "mae", "rmse", "smape", "wape")
    rows = [
        F.struct(F.lit(name).alias("method"), *[F.col(f"{name}__{i}").alias(s) for i, s in enumerate(stats)])
        for name in methods
    ]
    return wide.select(F.inline(F.array(*rows)))


def _score_sql(method: str, col: str) -> str:
    cov = f"y IS NOT NULL AND {col} IS NOT NULL"
    return f"""
  SELECT '{method}' AS method,
         CAST(count(*) FILTER (WHERE {cov}) AS DOUBLE) / nullif(count(*) FILTER (WHERE y IS NOT NULL), 0) AS coverage,
         avg(abs({col} - y)) FILTER (WHERE {cov}) AS mae,
         sqrt(avg(({col} - y) * ({col} - y)) FILTER (WHERE {cov})) AS rmse,
         avg(2 * abs({col} - y) / (abs(y) + abs({col}) + 1e-9)) FILTER (WHERE {cov}) AS smape,
         sum(abs({col} - y)) FILTER (WHERE {cov}) / (sum(abs(y)) FILTER (WHERE {cov}) + 1e-9) AS wape
  FROM preds"""


# DuckDB statements of the accuracy jobs, continuing the holdout WITH list
# (see monthcast.operators.baselines.HOLDOUT_SQL).
BASELINE_SCORECARD_SQL = _score_sql("last_value", "pred_lv") + "\nUNION ALL" + _score_sql("seasonal_naive", "pred_sn")

MAE_SQL = "SELECT avg(abs(y - pred_lv)) AS mae FROM preds WHERE y IS NOT NULL AND pred_lv IS NOT NULL"

WAPE_SQL = """
SELECT CASE WHEN sum(abs(y)) = 0 THEN sum(abs(y - pred_lv)) ELSE sum(abs(y - pred_lv)) / sum(abs(y)) END AS wape
FROM preds WHERE y IS NOT NULL AND pred_lv IS NOT NULL
"""

_PER_H = """
, per_h AS (
  SELECT h, avg(abs(y - pred_lv)) AS mae,
         CASE WHEN sum(abs(y)) = 0 THEN sum(abs(y - pred_lv)) ELSE sum(abs(y - pred_lv)) / sum(abs(y)) END AS wape
  FROM preds WHERE y IS NOT NULL AND pred_lv IS NOT NULL GROUP BY h
)
, hs AS (SELECT unnest([1, 2, 3, 4]) AS h)
, full_h AS (SELECT hs.h, per_h.mae, per_h.wape FROM hs LEFT JOIN per_h USING (h))
"""

HORIZON_METRICS_SQL = _PER_H + """
SELECT max(mae) FILTER (WHERE h = 1) AS h1_mae, max(wape) FILTER (WHERE h = 1) AS h1_wape,
       max(mae) FILTER (WHERE h = 2) AS h2_mae, max(wape) FILTER (WHERE h = 2) AS h2_wape,
       max(mae) FILTER (WHERE h = 3) AS h3_mae, max(wape) FILTER (WHERE h = 3) AS h3_wape,
       max(mae) FILTER (WHERE h = 4) AS h4_mae, max(wape) FILTER (WHERE h = 4) AS h4_wape,
       CASE WHEN count(mae) = 4 THEN avg(mae) END AS mae_mean,
       CASE WHEN count(wape) = 4 THEN avg(wape) END AS wape_mean
FROM full_h
"""

METRICS_TABLE_SQL = _PER_H + """
SELECT 'test' AS scope, CAST(h AS VARCHAR) AS horizon, mae, wape FROM full_h
UNION ALL
SELECT 'test', 'overall', CASE WHEN count(mae) = 4 THEN avg(mae) END, CASE WHEN count(wape) = 4 THEN avg(wape) END FROM full_h
"""

# Continues the holdout WITH list too.
SEGMENT_SCORECARD_SQL = """
, past AS (SELECT p.* FROM panel p, cut WHERE p.d <= cut.c)
, marked AS (
  SELECT *, sum(CASE WHEN y = 0 THEN 0 ELSE 1 END) OVER (PARTITION BY agency, sku ORDER BY d) AS run FROM past
)
, runs AS (SELECT agency, sku, run, count(*) FILTER (WHERE y = 0) AS zeros, sum(y) AS volume FROM marked GROUP BY ALL)
, series AS (
  SELECT agency, sku, sum(volume) AS volume,
         CASE WHEN max(zeros) >= 12 THEN 'dormant' WHEN max(zeros) > 0 THEN 'intermittent' ELSE 'regular' END AS segment
  FROM runs GROUP BY ALL
)
, scored AS (
  SELECT segment, count(y) AS n_scored,
         sum(abs(pred_lv - y)) / (sum(abs(y)) FILTER (WHERE pred_lv IS NOT NULL) + 1e-9) AS last_value_wape,
         sum(abs(pred_sn - y)) / (sum(abs(y)) FILTER (WHERE pred_sn IS NOT NULL) + 1e-9) AS seasonal_naive_wape
  FROM preds JOIN series USING (agency, sku) GROUP BY segment
)
SELECT segment, count(series.agency) AS n_series, coalesce(sum(volume), 0) AS total_volume,
       coalesce(any_value(n_scored), 0) AS n_scored, any_value(last_value_wape) AS last_value_wape,
       any_value(seasonal_naive_wape) AS seasonal_naive_wape
FROM (SELECT unnest(['regular', 'intermittent', 'dormant']) AS segment)
LEFT JOIN series USING (segment) LEFT JOIN scored USING (segment) GROUP BY segment
"""
