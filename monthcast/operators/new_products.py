"""Forecasts for products that a store has sold for less than 13 months.

Such a series is too short for the model's yearly lag.  Its level comes from
its own few months, the shape of the year from the stores that have sold the
product for longer, or else from its whole category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FULL_YEAR = 13


def seasonal_forecast(panel: DataFrame, catalog: DataFrame, horizons=(1, 2, 3, 4)) -> DataFrame:
    """(agency, sku, forecast_date, horizon, y_pred) for every short series with a known volume.

    A month's index is its mean share of a long series' mean volume.
    ``panel`` has one row per (agency, sku, date); ``catalog`` has one category
    per sku.  Negative volumes are unknown.
    """
    y = F.when(F.col("volume") >= 0, F.col("volume"))
    series = Window.partitionBy("agency", "sku")
    rows = panel.select("agency", "sku", "date", y.alias("y"), F.month("date").alias("month")).withColumns(
        {"n": F.count(F.lit(1)).over(series), "mean": F.avg("y").over(series)}
    )
    share = F.when(F.col("mean") > 0, F.col("y") / F.col("mean"))
    long = rows.where(F.col("n") >= FULL_YEAR).groupBy("sku", "month").agg(F.sum(share).alias("total"), F.count(share).alias("count"))
    # At most twelve rows per product from here on.
    category = catalog.select("sku", "category")
    sums = long.join(category, "sku", "left")
    by_category = sums.where("category is not null").groupBy("category", "month").agg((F.sum("total") / F.sum("count")).alias("category_index"))
    by_product = sums.select("sku", "month", F.try_divide("total", "count").alias("own_index"))

    short = rows.where(F.col("n") < FULL_YEAR).groupBy("agency", "sku").agg(
        F.max("date").alias("origin"), F.collect_list(F.when(F.col("y").isNotNull(), F.struct("month", "y"))).alias("known")
    )
    past = F.transform("known", lambda m: F.struct(F.lit(0).alias("horizon"), m["month"].alias("month"), m["y"].alias("y")))
    ahead = F.array(*[F.struct(F.lit(h).alias("horizon"), F.month(F.add_months("origin", h)).alias("month"), F.lit(None).cast("double").alias("y")) for h in horizons])
    needed = short.where(F.size("known") > 0).select("agency", "sku", "origin", F.inline(F.concat(past, ahead)))
    indexed = (
        needed.join(category, "sku", "left").join(by_product, ["sku", "month"], "left").join(by_category, ["category", "month"], "left")
        .withColumn("index", F.coalesce("own_index", "category_index", F.lit(1.0)))
    )
    of_series = indexed.groupBy("agency", "sku", "origin").agg(
        F.sum("y").alias("sold"),
        F.sum(F.when(F.col("horizon") == 0, F.col("index"))).alias("expected"),
        F.collect_list(F.when(F.col("horizon") > 0, F.struct("horizon", "index"))).alias("ahead"),
    )
    level = F.when(F.col("expected") == 0, 0.0).otherwise(F.try_divide("sold", "expected"))
    return of_series.select("agency", "sku", "origin", level.alias("level"), F.inline("ahead")).select(
        "agency", "sku", F.expr("add_months(origin, horizon)").alias("forecast_date"), "horizon", (F.col("index") * F.col("level")).alias("y_pred")
    )


#: The same in DuckDB, over views named monthly_volume and sku_catalog.
NEW_PRODUCT_FORECAST_SQL = """
, p AS (
  SELECT agency, upper(trim(sku)) AS sku, d, month(d) AS m, CASE WHEN y >= 0 THEN y END AS y FROM parsed
  WHERE d IS NOT NULL AND day(d) = 1
  QUALIFY row_number() OVER (PARTITION BY agency, upper(trim(sku)), d ORDER BY loaded_at DESC, row_idx DESC) = 1
), s AS (SELECT agency, sku, count(*) AS n, avg(y) AS mean, max(d) AS origin FROM p GROUP BY ALL),
ratio AS (SELECT p.sku, p.m, c.category, p.y / s.mean AS r FROM p JOIN s USING (agency, sku) LEFT JOIN sku_catalog c ON c.sku = p.sku
          WHERE s.n >= 13 AND s.mean > 0 AND p.y IS NOT NULL),
own AS (SELECT sku, m, avg(r) AS i FROM ratio GROUP BY ALL),
cat AS (SELECT category, m, avg(r) AS i FROM ratio WHERE category IS NOT NULL GROUP BY ALL),
idx AS (
  SELECT k.sku, t.m, coalesce(own.i, cat.i, 1) AS i
  FROM (SELECT DISTINCT sku FROM p) k CROSS JOIN (SELECT unnest(range(1, 13)) AS m) t LEFT JOIN sku_catalog c ON c.sku = k.sku
  LEFT JOIN own ON own.sku = k.sku AND own.m = t.m LEFT JOIN cat ON cat.category = c.category AND cat.m = t.m
), level AS (
  SELECT agency, sku, origin, CASE WHEN sum(i) = 0 THEN 0 ELSE sum(y) / sum(i) END AS level
  FROM p JOIN s USING (agency, sku) JOIN idx USING (sku, m) WHERE n < 13 AND y IS NOT NULL GROUP BY ALL
)
SELECT agency, l.sku, CAST(origin + to_months(CAST(h AS INTEGER)) AS DATE) AS forecast_date, CAST(h AS INTEGER) AS horizon, level * i AS y_pred
FROM level l CROSS JOIN (SELECT unnest(range(1, 5)) AS h) t JOIN idx ON idx.sku = l.sku AND idx.m = month(origin + to_months(CAST(h AS INTEGER)))
"""
