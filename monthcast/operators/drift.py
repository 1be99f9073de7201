"""Drift of the panel's columns: the latest months against all earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.operators.quantiles import running_totals
from monthcast.operators.splits import latest_date

WINDOWS = ("baseline", "current")


def covariate_drift(panel: DataFrame, columns, n_months: int = 12, date: str = "date") -> DataFrame:
    """One row per column: null share and mean in both windows, and ``drift``.

    Drift is the largest distance between the two cumulative distributions: 0
    for equal ones, 1 where they do not overlap.  Values are counted before
    they are sorted, and no column meets in one task.
    """
    current = F.col(date) > F.add_months(latest_date(panel, date), -n_months)
    inside = {"baseline": ~current, "current": current}
    aggs = [F.count_if(inside[w]).alias(f"_{w}_rows") for w in WINDOWS]
    aggs += [F.avg(F.when(inside[w], F.col(c))).alias(f"_{w}_{c}") for w in WINDOWS for c in columns]
    aggs += [F.count_if(inside[w] & F.col(c).isNull()).alias(f"_{w}_null_{c}") for w in WINDOWS for c in columns]
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            *[F.try_divide(F.col(f"_{w}_null_{c}"), F.col(f"_{w}_rows")).cast("double").alias(f"{w}_null_share") for w in WINDOWS],
            *[F.col(f"_{w}_{c}").alias(f"{w}_mean") for w in WINDOWS],
        )
        for c in columns
    ]
    summary = panel.agg(*aggs).select(F.inline(F.array(*entries)))

    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    counts = (
        panel.select(current.alias("_current"), F.inline(values))
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count_if(~F.col("_current")).alias("baseline"), F.count_if(F.col("_current")).alias("current"))
    )
    running, totals = running_totals(counts, "column_name", "value", WINDOWS)
    share = {w: F.try_divide(F.col(f"{w}_upto"), F.col(f"{w}_total")) for w in WINDOWS}
    apart = running.join(F.broadcast(totals), "column_name").groupBy("column_name").agg(
        F.max(F.abs(share["baseline"] - share["current"])).alias("drift")
    )
    return summary.join(apart, "column_name", "left")


COVARIATE_DRIFT_SQL = """
, split AS (SELECT *, d > (SELECT max(d) - INTERVAL 12 MONTH FROM panel) AS cur FROM panel)
, long AS (
  SELECT cur, unnest(['volume', 'price_regular', 'price_actual', 'discount_in_percent', 'avg_max_temp']) AS column_name,
         unnest([y, price_regular, price_actual, discount_in_percent, avg_max_temp]) AS value FROM split
)
, per_value AS (
  SELECT column_name, value, count(*) FILTER (WHERE NOT cur) AS b, count(*) FILTER (WHERE cur) AS c
  FROM long WHERE value IS NOT NULL GROUP BY ALL
)
, steps AS (
  SELECT column_name,
         sum(b) OVER w / nullif(sum(b) OVER (PARTITION BY column_name), 0) AS fb,
         sum(c) OVER w / nullif(sum(c) OVER (PARTITION BY column_name), 0) AS fc
  FROM per_value WINDOW w AS (PARTITION BY column_name ORDER BY value)
)
, apart AS (SELECT column_name, max(abs(fb - fc)) AS drift FROM steps GROUP BY column_name)
, summary AS (
  SELECT column_name,
         count(*) FILTER (WHERE NOT cur AND value IS NULL) / nullif(count(*) FILTER (WHERE NOT cur), 0) AS baseline_null_share,
         count(*) FILTER (WHERE cur AND value IS NULL) / nullif(count(*) FILTER (WHERE cur), 0) AS current_null_share,
         avg(value) FILTER (WHERE NOT cur) AS baseline_mean, avg(value) FILTER (WHERE cur) AS current_mean
  FROM long GROUP BY column_name
)
SELECT * FROM summary LEFT JOIN apart USING (column_name)
"""
