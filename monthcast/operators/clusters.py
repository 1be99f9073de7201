"""Groups of stores that sell in the same months of the year."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CLUSTERS = 5
#: Each start may end in other clusters; the tightest are kept.
STARTS = 3


def yearly_profiles(panel: DataFrame) -> DataFrame:
    """(agency, profile): the share of a store's volume in each calendar month, over all products and years.

    Stores that sold nothing have no profile.
    """
    months = [F.coalesce(F.sum(F.when(F.month("date") == m, F.col("volume"))), F.lit(0.0)) for m in range(1, 13)]
    total = F.sum("volume").alias("_total")
    sums = panel.groupBy("agency").agg(F.array(*months).alias("_months"), total).where("_total != 0")
    return sums.select("agency", F.transform("_months", lambda v: v / F.col("_total")).alias("profile"))


def store_clusters(profiles: DataFrame, clusters: int = CLUSTERS, starts: int = STARTS) -> DataFrame:
    """(agency, cluster, distance) by k-means; ``distance`` is to the mean profile of the store's cluster.

    Equal profiles share a cluster, so there are never more clusters than
    distinct profiles.  ``profiles`` is read many times: hand in a stored one.
    """
    alike = profiles.groupBy(F.transform("profile", lambda v: F.round(v, 9)).alias("profile")).agg(F.count("*").alias("stores"))
    points = alike.select(array_to_vector("profile").alias("features"), F.col("stores").cast("double").alias("weight")).cache()
    k = min(clusters, points.count())
    if k < 2:
        placed = profiles.withColumn("cluster", F.lit(0))
    else:
        # Starting from distinct profiles, no cluster begins empty.
        fits = [
            KMeans(k=k, initMode="random", seed=seed, maxIter=200, tol=1e-9, weightCol="weight").fit(points) for seed in range(starts)
        ]
        best = min(fits, key=lambda model: model.summary.trainingCost)
        rounded = F.transform("profile", lambda v: F.round(v, 9))
        placed = best.transform(profiles.withColumn("features", array_to_vector(rounded))).withColumnRenamed("prediction", "cluster")
    points.unpersist()
    mean = F.array(*[F.avg(F.get("profile", F.lit(i))) for i in range(12)]).alias("_mean")
    means = placed.groupBy("cluster").agg(mean)
    squares = F.zip_with("profile", "_mean", lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))
    return placed.join(means, "cluster").select("agency", "cluster", distance.alias("distance"))
