"""Exact percentiles of a few large groups, computed without a single-task merge.

Spark's exact ``percentile`` aggregate merges every distinct value of a group
in one task, which does not survive a group holding billions of values.  Here
the work is spread out:

1. values are counted per (group, value) with map-side combine, so repeated
   values (say, a third of all rows being 0) collapse before any shuffle;
2. the counts are range-partitioned by (group, value); each partition's
   running count is computed locally, and partition offsets come from a table
   of one row per (partition, group);
3. every group's target ranks, ``q * (n - 1)`` rounded down and up, are matched
   to the value whose rank interval holds them, and interpolated linearly.

The target table and the offset table are bounded by (#groups x #percentiles)
and (#partitions x #groups), so broadcasting them is safe for the small
number of groups this operator is meant for (report measures, not series).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthcast.session import ensure_checkpoint_dir


def running_totals(counts: DataFrame, group: str, value: str, sums, num_partitions: int | None = None):
    """Running sums over the sorted values of each group, without a group meeting in one task.

    Returns two tables: ``counts`` with ``{c}_upto`` for each column c of
    ``sums`` (the sum over values up to this one), and ``{c}_total`` per group.
    ``counts`` has one row per group and value.  It is read twice, so it is
    checkpointed in the shared folder.
    """
    if num_partitions is None:
        num_partitions = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = counts.repartitionByRange(num_partitions, group, value).withColumn("_pid", F.spark_partition_id())
    local = Window.partitionBy("_pid", group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ensure_checkpoint_dir(counts.sparkSession)
    ranged = ranged.withColumns({f"_{c}_local": F.sum(c).over(local) for c in sums}).checkpoint()

    part = ranged.groupBy("_pid", group).agg(*[F.sum(c).alias(c) for c in sums])
    before = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = part.select("_pid", group, *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_{c}_before") for c in sums])
    running = ranged.join(F.broadcast(offsets), on=["_pid", group]).select(
        group, value, *sums, *[(F.col(f"_{c}_before") + F.col(f"_{c}_local")).alias(f"{c}_upto") for c in sums]
    )
    return running, part.groupBy(group).agg(*[F.sum(c).alias(f"{c}_total") for c in sums])


def exact_percentiles(df: DataFrame, group: str, value: str, probs, num_partitions: int | None = None) -> DataFrame:
    """One row per (group, q): ``group``, ``q``, ``value`` (linear interpolation, NULLs ignored)."""
    v = F.col(value)
    counts = df.where(v.isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("n"))
    running, totals = running_totals(counts, group, value, ["n"], num_partitions)
    pos = (F.col("n_total") - 1).cast("double")
    targets = totals.select(
        group,
        F.array(
            *[
                F.struct(
                    F.lit(float(q)).alias("q"),
                    F.floor(pos * F.lit(float(q))).cast("long").alias("lo"),
                    F.ceil(pos * F.lit(float(q))).cast("long").alias("hi"),
                    (pos * F.lit(float(q)) - F.floor(pos * F.lit(float(q)))).alias("frac"),
                )
                for q in probs
            ]
        ).alias("_targets"),
    )

    placed = running.select(group, value, (F.col("n_upto") - F.col("n")).alias("_start"), F.col("n_upto").alias("_end"))
    start, end = F.col("_start"), F.col("_end")

    def inside(r):
        return (r >= start) & (r < end)

    hits = placed.join(F.broadcast(targets), on=group).select(
        group,
        value,
        start,
        end,
        F.explode(F.filter("_targets", lambda t: inside(t["lo"]) | inside(t["hi"]))).alias("_t"),
    )
    per_q = hits.groupBy(group, F.col("_t.q").alias("q")).agg(
        F.max(F.when(inside(F.col("_t.lo")), v)).alias("_vlo"),
        F.max(F.when(inside(F.col("_t.hi")), v)).alias("_vhi"),
        F.max(F.col("_t.frac")).alias("_frac"),
    )
    return per_q.select(group, "q", (F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * F.col("_frac")).alias(value))
