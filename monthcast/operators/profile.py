"""Static per-series statistics fitted on the training window.

The profile is one aggregate per series.  Its only window (a row number, for
the series age) is partitioned by series, and the aggregate reuses that
partitioning, so fitting costs one shuffle.  The profile grows with the
number of series, so joins with it are left to the optimizer rather than
forced into a broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthcast.operators.windows import SeriesWindow

PROFILE_COLUMNS = ("series_mean_train", "series_std_train", "series_nonzero_rate_train", "series_age_train")


def series_profile(rows: DataFrame, ids=("agency", "sku"), date: str = "date", target: str = "volume") -> DataFrame:
    """Mean, population std (NULL if any value is NULL), share of rows with sales, and age.

    The age is the number of rows from the first sale to the end of the
    series, or the series length if it never sold.
    """
    sw = SeriesWindow(ids, date)
    y = F.col(target)
    n = F.count(F.lit(1))
    with_rn = rows.select(*ids, date, target).withColumn("_rn", sw.row_number())
    return with_rn.groupBy(*ids).agg(
        F.avg(y).alias("series_mean_train"),
        F.when(F.count(y) == n, F.stddev_pop(y)).alias("series_std_train"),
        (F.count_if(y > 0) / n).alias("series_nonzero_rate_train"),
        (n - F.coalesce(F.min(F.when(y > 0, F.col("_rn"))), F.lit(1)) + 1).cast("double").alias("series_age_train"),
    )


def profile_columns_in_window(
    ids=("agency", "sku"), target: str = "volume", rn: str = "_rn", in_profile: Column | None = None
) -> list[Column]:
    """The profile as whole-series window aggregates over rows where ``in_profile`` holds.

    This computes the same values as :func:`series_profile` fitted on those
    rows, inside the series window a feature build already plans, so the
    profile needs no second shuffle and no join back.  ``in_profile`` must
    select a prefix of each series in date order (a training window), so the
    row number over the full series equals the row number over the prefix.
    Series with no such row get NULLs.
    """
    keep = F.lit(True) if in_profile is None else in_profile
    whole = Window.partitionBy(*ids)
    y = F.when(keep, F.col(target))
    n = F.count(F.when(keep, F.lit(1))).over(whole)
    seen = n > 0
    mean = F.avg(y).over(whole)
    std = F.when(seen & (F.count(y).over(whole) == n), F.stddev_pop(y).over(whole))
    rate = F.try_divide(F.count(F.when(keep & (F.col(target) > 0), F.lit(1))).over(whole), n).cast("double")
    first_sale = F.min(F.when(keep & (F.col(target) > 0), F.col(rn))).over(whole)
    age = F.when(seen, (n - F.coalesce(first_sale, F.lit(1)) + 1).cast("double"))
    return [
        mean.alias("series_mean_train"),
        std.alias("series_std_train"),
        F.when(seen, rate).alias("series_nonzero_rate_train"),
        age.alias("series_age_train"),
    ]


def apply_profile(df: DataFrame, profile: DataFrame | None, ids=("agency", "sku")) -> DataFrame:
    """Left-join the profile; series absent from it get NULLs.

    ``profile`` is unique on ``ids``, so no row is dropped or repeated.
    """
    if profile is None:
        return df
    return df.join(profile.select(*ids, *PROFILE_COLUMNS), on=list(ids), how="left")
