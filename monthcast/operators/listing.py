"""Which products a store should list: those it would probably sell most of.

Stores and products get a few hidden factors each, learned from what is sold
where (alternating least squares on the logarithm of the volume, less the
store's mean).  Their product estimates what a store would sell of a product it
does not have.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthcast.operators.quantiles import running_totals

TOP = 10


def sold_pairs(panel: DataFrame, months: int = 12) -> DataFrame:
    """(agency, sku, volume): mean known volume of the products each store sold in the latest ``months``."""
    last = panel.agg(F.max("date")).first()[0]
    y = F.when(F.col("volume") >= 0, F.col("volume"))
    recent = panel.where(F.col("date") > F.add_months(F.lit(last), -months))
    return recent.groupBy("agency", "sku").agg(F.avg(y).alias("volume"), F.max(y).alias("_most")).where("_most > 0").drop("_most")


def numbered(pairs: DataFrame) -> DataFrame:
    """Add whole numbers ``store`` and ``product`` for the ids, counted without bringing them to one task."""
    for column, name in (("agency", "store"), ("sku", "product")):
        ids = pairs.select(F.lit(0).alias("g"), F.col(column), F.lit(1).alias("n")).distinct()
        running, _ = running_totals(ids, "g", column, ["n"])
        pairs = pairs.join(running.select(column, F.col("n_upto").cast("int").alias(name)), column)
    return pairs


class Estimator:
    """Estimates ln(1 + volume) of any store and product from known pairs."""

    def __init__(self, known: DataFrame, rank: int = 8, regularisation: float = 0.05):
        z = F.log1p("volume")
        self.means = known.groupBy("agency", "store").agg(F.avg(z).alias("mean"))
        self.overall = known.agg(F.avg(z)).first()[0]
        centred = known.join(self.means, ["agency", "store"]).select("store", "product", (z - F.col("mean")).alias("rating"))
        als = ALS(userCol="store", itemCol="product", ratingCol="rating", rank=rank, regParam=regularisation, maxIter=10, seed=7, coldStartStrategy="nan")
        self.model: ALSModel = als.fit(centred)

    def estimate(self, pairs: DataFrame) -> DataFrame:
        """Add ``mean``, the guess from the store alone, and ``z``; unknown products are guessed from the store."""
        found = self.model.transform(pairs).join(self.means.drop("agency"), "store", "left").fillna({"mean": self.overall})
        return found.withColumn("z", F.col("mean") + F.coalesce(F.nanvl(F.col("prediction").cast("double"), F.lit(0.0)), F.lit(0.0)))


def hidden_errors(pairs: DataFrame, share: float = 0.1, least: int = 60) -> DataFrame:
    """(n, error, store_mean_error): mean absolute errors of ln(1 + volume) on a hidden tenth of the pairs.

    Which pairs are hidden depends on their ids alone.  Small tables hide more, about ``least``.
    """
    share = max(share, min(0.5, least / max(1, pairs.count())))
    hidden = F.pmod(F.xxhash64("agency", "sku"), F.lit(10_000)) < int(10_000 * share)
    rated = Estimator(pairs.where(~hidden)).estimate(pairs.where(hidden)).withColumn("true", F.log1p("volume"))
    off = [F.avg(F.abs(F.col("true") - F.col(c))).alias(n) for c, n in (("z", "error"), ("mean", "store_mean_error"))]
    return rated.agg(F.count("true").alias("n"), *off)


def candidates(pairs: DataFrame, top: int = TOP) -> DataFrame:
    """(agency, sku, rank, estimate): each store's ``top`` products by estimated volume that only others sell."""
    own = Estimator(pairs)
    most = pairs.groupBy("store").count().agg(F.max("count")).first()[0]
    # So many per store that the wanted ones remain once its own are taken out; never more than there are products.
    best = own.model.recommendForAllUsers(top + most).select("store", F.inline("recommendations"))
    other = best.join(pairs.select("store", "product"), ["store", "product"], "left_anti")
    named = other.join(pairs.select("product", "sku").distinct(), "product").join(own.means, "store")
    estimate = F.greatest(F.lit(0.0), F.expm1(F.col("mean") + F.col("rating")))
    order = Window.partitionBy("agency").orderBy(F.desc("estimate"), "sku")
    ranked = named.select("agency", "sku", estimate.alias("estimate")).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= top).select("agency", "sku", "rank", "estimate")
