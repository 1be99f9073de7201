"""Forecasts for products that sell only now and then.

Two numbers follow each series through time: the size of its sales and the
chance of one.  The size moves a little towards each sale, the chance towards 1
with a sale and towards 0 without, so a product that stopped selling fades out.
Both are folded over the series inside one aggregate; a series is never longer
than the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How far size and chance move with each month.
STEP = 0.1


def smoothed_sales(panel: DataFrame, step: float = STEP, ids=("agency", "sku"), date: str = "date", target: str = "volume") -> DataFrame:
    """(ids, last_date, sale_size, sale_chance, y_pred) per series; y_pred is expected in each coming month.

    Unknown months (NULL) and negative ones change nothing.  A series without
    any sale has no size, chance 0 and forecast 0.
    """
    y = F.col(target)
    months = F.array_sort(F.collect_list(F.when(y >= 0, F.struct(F.col(date).alias("d"), y.alias("y")))))
    start = F.struct(F.lit(None).cast("double").alias("size"), F.lit(0.0).alias("chance"))

    def follow(state, month):
        size, chance, y = state["size"], state["chance"], month["y"]
        sold = y > 0
        first = F.struct(F.when(sold, y).alias("size"), F.when(sold, 1.0).otherwise(0.0).alias("chance"))
        moved = F.struct(
            F.when(sold, size + step * (y - size)).otherwise(size).alias("size"),
            (chance + step * (F.when(sold, 1.0).otherwise(0.0) - chance)).alias("chance"),
        )
        return F.when(size.isNull(), first).otherwise(moved)

    per_series = panel.groupBy(*ids).agg(F.max(date).alias("last_date"), F.aggregate(months, start, follow).alias("_s"))
    out = per_series.select(*ids, "last_date", F.col("_s.size").alias("sale_size"), F.col("_s.chance").alias("sale_chance"))
    return out.withColumn("y_pred", F.coalesce(F.col("sale_size") * F.col("sale_chance"), F.lit(0.0)))


#: The same in closed form in DuckDB, continuing the panel WITH list: each month's weight fades by a tenth a month.
INTERMITTENT_FORECAST_SQL = """
, known AS (
  SELECT agency, sku, d, y, y > 0 AS sold, min(CASE WHEN y > 0 THEN d END) OVER (PARTITION BY agency, sku) AS first_sale
  FROM panel WHERE y >= 0
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY agency, sku ORDER BY d DESC) - 1 AS after,
         row_number() OVER (PARTITION BY agency, sku, sold ORDER BY d DESC) - 1 AS sales_after
  FROM known WHERE d >= first_sale
), folded AS (
  SELECT agency, sku,
         sum(CASE WHEN sold THEN y * pow(0.9, sales_after) * CASE WHEN d = first_sale THEN 1 ELSE 0.1 END END) AS sale_size,
         sum(CASE WHEN sold THEN pow(0.9, after) * CASE WHEN d = first_sale THEN 1 ELSE 0.1 END ELSE 0 END) AS sale_chance
  FROM placed GROUP BY agency, sku
)
SELECT agency, sku, max(d) AS last_date, any_value(sale_size) AS sale_size,
       coalesce(any_value(sale_chance), 0) AS sale_chance,
       coalesce(any_value(sale_size) * any_value(sale_chance), 0) AS y_pred
FROM panel LEFT JOIN folded USING (agency, sku) GROUP BY agency, sku
"""
