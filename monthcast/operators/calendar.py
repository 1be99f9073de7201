"""Filling the months a series skips, so that its rows are months."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CARRIED = ("price_regular", "price_actual", "discount_in_percent", "avg_max_temp")


def fill_months(panel: DataFrame, carried=CARRIED) -> DataFrame:
    """One row per series and calendar month between its first and last, without gaps.

    A month that is missing, unknown or negative has volume 0 and
    ``volume_known`` false.  The ``carried`` columns keep their latest known
    value.  Each row brings the missing months after it, so there is no join
    with a calendar.
    """
    order = Window.partitionBy("agency", "sku").orderBy("date")
    latest = {c: F.last(c, ignorenulls=True).over(order) for c in carried}
    following = F.coalesce(F.add_months(F.lead("date").over(order), -1), F.col("date"))
    known = F.coalesce(F.col("volume") >= 0, F.lit(False))
    rows = panel.select("agency", "sku", "date", F.when(known, F.col("volume")).alias("volume"), following.alias("_until"), *[v.alias(c) for c, v in latest.items()])
    every = rows.withColumn("_month", F.explode(F.sequence("date", "_until", F.expr("interval 1 month"))))
    own = (F.col("_month") == F.col("date")) & F.col("volume").isNotNull()
    return every.select(
        "agency", "sku", F.col("_month").alias("date"), F.when(own, F.col("volume")).otherwise(0.0).alias("volume"), own.alias("volume_known"), *carried
    )


#: The same in DuckDB, continuing the panel WITH list.
COMPLETE_PANEL_SQL = """
, p AS (
  SELECT * REPLACE (upper(trim(sku)) AS sku) FROM parsed WHERE d IS NOT NULL AND day(d) = 1
  QUALIFY row_number() OVER (PARTITION BY agency, upper(trim(sku)), d ORDER BY loaded_at DESC, row_idx DESC) = 1
), months AS (
  SELECT agency, sku, CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 MONTH)) AS DATE) AS d FROM p GROUP BY agency, sku
)
SELECT agency, sku, d AS date, CASE WHEN y >= 0 THEN y ELSE 0 END AS volume, coalesce(y >= 0, false) AS volume_known,
       last_value(price_regular IGNORE NULLS) OVER w AS price_regular, last_value(price_actual IGNORE NULLS) OVER w AS price_actual,
       last_value(discount_in_percent IGNORE NULLS) OVER w AS discount_in_percent, last_value(avg_max_temp IGNORE NULLS) OVER w AS avg_max_temp
FROM months LEFT JOIN p USING (agency, sku, d)
WINDOW w AS (PARTITION BY agency, sku ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
