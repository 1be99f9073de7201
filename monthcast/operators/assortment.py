"""What a store sold the month before: features on its assortment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def assortment_features(panel: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per panel row, the store's volume, products, category volume and product share one month earlier.

    Products are compared by their trimmed, upper-cased code.  Negative
    volumes are unknown.  All four features are NULL if the store has no row
    in that month; the category's is also NULL for a product without one.
    Sums are taken per product first, so a large store spreads over tasks.
    """
    y = F.when(F.col("volume") >= 0, F.col("volume"))
    categories = catalog.select(F.col("sku").alias("_product"), F.col("category").alias("_category"))
    rows = panel.select("agency", "sku", "date", F.upper(F.trim("sku")).alias("_product"), y.alias("_y"))
    rows = rows.join(categories, "_product", "left")

    next_month = F.add_months("date", 1).alias("date")
    by_product = rows.groupBy("agency", next_month, "_product", "_category").agg(
        F.coalesce(F.sum("_y"), F.lit(0.0)).alias("_product_volume")
    )
    by_category = by_product.groupBy("agency", "date", "_category").agg(F.sum("_product_volume").alias("_category_volume"))
    by_store = by_product.groupBy("agency", "date").agg(
        F.sum("_product_volume").alias("store_volume_lag1"), F.count_if(F.col("_product_volume") > 0).alias("n_products_lag1")
    )
    out = (
        rows.join(by_store, ["agency", "date"], "left")
        .join(by_category, ["agency", "date", "_category"], "left")
        .join(by_product.drop("_category"), ["agency", "date", "_product"], "left")
    )
    total = F.col("store_volume_lag1")
    known = total.isNotNull()
    return out.select(
        "agency", "sku", "date", total, "n_products_lag1",
        F.when(known & F.col("_category").isNotNull(), F.coalesce("_category_volume", F.lit(0.0))).alias("category_volume_lag1"),
        F.when(known, F.try_divide(F.coalesce("_product_volume", F.lit(0.0)), total)).alias("product_share_lag1"),
    )


ASSORTMENT_FEATURES_SQL = """
, sold AS (
  SELECT p.agency, p.sku, p.d, upper(trim(p.sku)) AS product, c.category, CASE WHEN p.y >= 0 THEN p.y END AS y
  FROM panel p LEFT JOIN sku_catalog c ON c.sku = upper(trim(p.sku))
)
, store AS (
  SELECT agency, d, coalesce(sum(y), 0) AS v, count(DISTINCT CASE WHEN y > 0 THEN product END) AS n FROM sold GROUP BY ALL
)
, cat AS (SELECT agency, d, category, coalesce(sum(y), 0) AS v FROM sold GROUP BY ALL)
, prod AS (SELECT agency, d, product, coalesce(sum(y), 0) AS v FROM sold GROUP BY ALL)
SELECT s.agency, s.sku, s.d AS date, store.v AS store_volume_lag1, store.n AS n_products_lag1,
       CASE WHEN store.v IS NOT NULL AND s.category IS NOT NULL THEN coalesce(cat.v, 0) END AS category_volume_lag1,
       CASE WHEN store.v <> 0 THEN coalesce(prod.v, 0) / store.v END AS product_share_lag1
FROM sold s
LEFT JOIN store ON store.agency = s.agency AND store.d = (s.d - INTERVAL 1 MONTH)::DATE
LEFT JOIN cat ON cat.agency = s.agency AND cat.d = (s.d - INTERVAL 1 MONTH)::DATE AND cat.category = s.category
LEFT JOIN prod ON prod.agency = s.agency AND prod.d = (s.d - INTERVAL 1 MONTH)::DATE AND prod.product = s.product
"""
