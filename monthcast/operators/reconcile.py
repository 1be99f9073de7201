"""Make forecasts per series, per store and in total add up.

Of all non-negative values that add up, those are taken that move the base
forecasts least: the sum of (y_pred - y_base)^2 / (y_base + 1) is smallest.

With a given pull on the total, each store's values follow on their own: its
series shrink or grow in proportion to their base + 1, and the smallest drop
out at 0 one after the other.  Sorted by base, a store's possible sets of
remaining series are its first k, and each holds for one range of pulls.  So a
single window pass turns every store into pieces, on which its volume is a
straight line in the pull.  The pull itself is then found by a few small sums
over the pieces, one step of Newton's method each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def reconcile(series: DataFrame, stores: DataFrame, total: DataFrame, max_steps: int = 100) -> DataFrame:
    """(level, agency, sku, horizon, y_base, y_pred) for all three levels.

    Inputs have a y_base >= 0 per horizon: ``series`` per (agency, sku),
    ``stores`` per agency, ``total`` for all.  Every store has a series.
    """
    base = {r["horizon"]: r["y_base"] for r in total.collect()}  # one row per horizon
    b = F.col("y_base")
    # A series is above 0 while its store's pull is below this share, which grows with the base.
    limit = b / (b + 1)
    order = Window.partitionBy("agency", "horizon").orderBy(F.desc("y_base"), "sku")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    joined = series.join(stores.select("agency", "horizon", F.col("y_base").alias("store_base")), ["agency", "horizon"])
    pieces = joined.select(
        "agency", "sku", "horizon", "y_base", "store_base",
        F.sum("y_base").over(upto).alias("p"), F.sum(b + 1).over(upto).alias("q"),
        limit.alias("drops_at"), F.lead(limit).over(order).alias("next_drops_at"),
    )
    # The pull on the total at which a store has this pull, while its first k series remain.
    weight = F.col("store_base") + 1
    outer = lambda pull: pull - (F.col("p") - pull * F.col("q") - F.col("store_base")) / weight
    pieces = pieces.withColumns({"high": outer(F.col("drops_at")), "low": F.coalesce(outer(F.col("next_drops_at")), F.lit(float("-inf")))})
    # Beyond the last drop a store sells nothing.
    total_of = lambda pull: (F.col("p") * weight + F.col("q") * (F.col("store_base") - pull * weight)) / (weight + F.col("q"))

    pull = dict.fromkeys(base, -1.0)  # below the answer, from where each step of the method comes closer
    for _ in range(max_steps):
        at = _by_horizon(pull)
        here = pieces.where((at >= F.col("low")) & (at < F.col("high")))
        slope = F.sum(F.col("q") * weight / (weight + F.col("q")))
        sums = {r["horizon"]: (r["volume"], r["slope"]) for r in here.groupBy("horizon").agg(F.sum(total_of(at)).alias("volume"), slope.alias("slope")).collect()}
        new = {}
        for h, own in base.items():
            volume, slope_h = sums.get(h, (0.0, 0.0))
            new[h] = pull[h] + (volume - own - (own + 1) * pull[h]) / (slope_h + own + 1)
        done = all(abs(new[h] - pull[h]) <= 1e-13 * (1 + abs(pull[h])) for h in base)
        pull = new
        if done:
            break

    at = _by_horizon(pull)
    inner = (at * weight + F.col("p") - F.col("store_base")) / (weight + F.col("q"))
    pulls = pieces.where((at >= F.col("low")) & (at < F.col("high"))).select("agency", "horizon", inner.alias("store_pull"))
    fitted = F.greatest(F.lit(0.0), b - F.col("store_pull") * (b + 1))
    level = series.join(pulls, ["agency", "horizon"], "left").select(
        "agency", "sku", "horizon", "y_base", F.coalesce(fitted, F.lit(0.0)).alias("y_pred")
    )
    by_store = level.groupBy("agency", "horizon").agg(F.sum("y_pred").alias("y_pred"))
    by_total = by_store.groupBy("horizon").agg(F.sum("y_pred").alias("y_pred"))
    none = F.lit(None).cast("string")
    columns = ["horizon", "y_base", "y_pred"]
    return (
        level.select(F.lit("series").alias("level"), "agency", "sku", *columns)
        .union(stores.join(by_store, ["agency", "horizon"]).select(F.lit("store"), "agency", none, *columns))
        .union(total.join(by_total, "horizon").select(F.lit("total"), none, none, *columns))
    )


def _by_horizon(values: dict[int, float]) -> Column:
    return F.coalesce(*[F.when(F.col("horizon") == h, F.lit(v)) for h, v in values.items()])


def yearly_forecast(monthly: DataFrame, ids: list[str], last, horizons=(1, 2, 3, 4)) -> DataFrame:
    """(ids, horizon, y_base) for summed volumes: the month a year earlier times the growth of the last year.

    ``monthly`` has (ids, date, y); ``last`` is the latest month.  Growth compares
    the last twelve months with the twelve before and stays between a half and
    two.  Without the month a year earlier it is the mean of the last twelve.
    """
    ago = F.months_between(last, "date").cast("int")
    y = F.col("y")
    recent, before = F.sum(F.when(ago < 12, y)), F.sum(F.when((ago >= 12) & (ago < 24), y))
    growth = F.coalesce(F.least(F.lit(2.0), F.greatest(F.lit(0.5), F.try_divide(recent, before))), F.lit(1.0))
    mean = F.coalesce(F.avg(F.when(ago < 12, y)), F.lit(0.0))
    per = [F.coalesce(F.max(F.when(ago == 12 - h, y)) * growth, mean).alias(f"p{h}") for h in horizons]
    wide = monthly.groupBy(*ids).agg(*per)
    return wide.select(*ids, F.inline(F.array(*[F.struct(F.lit(h).alias("horizon"), F.col(f"p{h}").alias("y_base")) for h in horizons])))
