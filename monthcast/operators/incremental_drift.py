"""Drift of the feed's values month by month, from one small summary per month.

A summary holds the number of records, the missing values and a mergeable
quantile sketch per column.  A run summarises only the records that arrived
since the last summarised month began; everything older is read from the
summaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthcast.functions.values import nan_to_null
from monthcast.sources.feed import MEASURE_COLUMNS

#: Size of a sketch; its shares are off by less than 0.001.
SKETCH_K = 4096
#: Each window is compared by this many quantiles, so drift may be off by two parts in it.
POINTS = 400
WINDOW = 12


def arrival_month(loaded_at: str = "loaded_at") -> Column:
    """First day of the calendar month in UTC."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds(loaded_at) / 86400).cast("int")), "month")


def monthly_summaries(records: DataFrame, columns=MEASURE_COLUMNS) -> DataFrame:
    """(month, column_name, n, n_null, sketch) of feed records; copies of a record (same row_idx) count once."""
    once = records.select("row_idx", arrival_month().alias("month"), *columns).dropDuplicates(["row_idx"])
    values = [F.struct(F.lit(c).alias("column_name"), nan_to_null(c).alias("value")) for c in columns]
    long = once.select("month", F.inline(F.array(*values)))
    return long.groupBy("month", "column_name").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("value").isNull()).alias("n_null"), F.kll_sketch_agg_double("value", SKETCH_K).alias("sketch")
    )


def drift(summaries: DataFrame) -> DataFrame:
    """(month, column_name, current_null_share, baseline_null_share, drift) for each month with two years behind it.

    The twelve months up to a month are compared with the twelve before.
    """
    first, last = summaries.agg(F.min("month"), F.max("month")).first()
    names = summaries.select("column_name").distinct()
    if first is None:
        every = names.select(F.lit(None).cast("date").alias("month"), "column_name").limit(0)
    else:
        start = F.add_months(F.lit(first), 2 * WINDOW - 1)
        months = F.when(start <= F.lit(last), F.sequence(start, F.lit(last), F.expr("interval 1 month")))
        every = names.select(F.explode(months).alias("month"), "column_name")
    # Each summary belongs to twelve current and twelve baseline windows.
    back = F.explode(F.sequence(F.lit(0), F.lit(2 * WINDOW - 1))).alias("back")
    spread = summaries.select("*", back).withColumn("month", F.expr("add_months(month, back)"))
    aggs = []
    for side, own in (("current", F.col("back") < WINDOW), ("baseline", F.col("back") >= WINDOW)):
        held = F.when(own & (F.col("n") > F.col("n_null")), F.col("sketch"))
        aggs += [
            F.try_divide(F.sum(F.when(own, F.col("n_null"))), F.sum(F.when(own, F.col("n")))).alias(f"{side}_null_share"),
            F.count(held).alias(f"{side}_known"),
            F.kll_merge_agg_double(held, SKETCH_K).alias(side),
        ]
    windows = spread.groupBy("month", "column_name").agg(*aggs)
    # Each window stands for itself by evenly spaced quantiles, whose running counts are compared.
    shares = F.array(*[F.lit((i + 0.5) / POINTS) for i in range(POINTS)])
    both = windows.where((F.col("current_known") > 0) & (F.col("baseline_known") > 0))
    points = None
    for side, sign in (("current", 1), ("baseline", -1)):
        own = both.select("month", "column_name", F.lit(sign).alias("sign"), F.explode(F.kll_sketch_get_quantile_double(side, shares)).alias("value"))
        points = own if points is None else points.union(own)
    upto = Window.partitionBy("month", "column_name").orderBy("value")
    apart = points.groupBy("month", "column_name", "value").agg(F.sum("sign").alias("sign")).withColumn("apart", F.abs(F.sum("sign").over(upto)))
    largest = apart.groupBy("month", "column_name").agg((F.max("apart") / POINTS).alias("drift"))
    rows = every.join(windows, ["month", "column_name"], "left").join(largest, ["month", "column_name"], "left")
    return rows.select("month", "column_name", "current_null_share", "baseline_null_share", "drift")
