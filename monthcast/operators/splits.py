"""Time-based splits of the panel.

Split boundaries are single dates: the latest panel date, the n-th latest
distinct date.  Each is computed once by a small job over the date column
(Catalyst drops the panel's dedup for it) and enters the plan as a literal,
so no cross join is needed and every filter that uses it sees a constant.
The distinct-date table is bounded by the calendar (at most twelve rows per
year), which is what makes the small windows over it safe at any data size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_date(panel: DataFrame, date: str = "date") -> Column:
    """The latest panel date, as a literal."""
    return F.lit(panel.select(F.max(date)).first()[0]).cast("date")


def nth_latest_date(panel: DataFrame, n: int, date: str = "date") -> Column:
    """The n-th latest distinct date (the earliest of the n latest), as a literal."""
    top = panel.select(date).distinct().orderBy(F.col(date).desc()).limit(n)
    return F.lit(top.select(F.min(date)).first()[0]).cast("date")


def training_window(panel: DataFrame, n_latest: int = 8, date: str = "date") -> DataFrame:
    """Rows whose date is not among the ``n_latest`` latest distinct dates."""
    if n_latest <= 0:
        return panel
    return panel.where(F.col(date) < nth_latest_date(panel, n_latest, date))


def temporal_split(
    panel: DataFrame, horizon: int = 4, val_size: int = 4, test_size: int = 4, date: str = "date"
) -> DataFrame:
    """Label every distinct date as train, val, test or unused.

    Over the sorted distinct dates the last ``horizon`` are unused (their
    labels would run past the data), the ``test_size`` before them are test,
    the ``val_size`` before those validation and the rest training.  A size of
    0 gives an empty window.  Fails when fewer than horizon + val + test dates
    exist.  One row per date: date, split, n_rows.
    """
    need = horizon + val_size + test_size
    per_date = panel.groupBy(date).agg(F.count(F.lit(1)).alias("n_rows"))
    if (found := panel.select(date).where(F.col(date).isNotNull()).distinct().count()) < need:
        raise ValueError(f"history too short: {found} distinct dates, need at least {need}")
    # The per-date table is calendar-bounded, so one ordered window over it is cheap.
    back = Window.orderBy(F.col(date).desc())
    ranked = per_date.withColumn("_pos", F.row_number().over(back))
    pos = F.col("_pos")
    split = (
        F.when(pos <= horizon, F.lit("unused"))
        .when(pos <= horizon + test_size, F.lit("test"))
        .when(pos <= horizon + test_size + val_size, F.lit("val"))
        .otherwise(F.lit("train"))
    )
    return ranked.select(F.col(date), split.alias("split"), F.col("n_rows"))


def cutoff_split(panel: DataFrame, n: int = 4, date: str = "date") -> DataFrame:
    """Tag rows 'train' up to n calendar months before the latest date, 'test' after."""
    cutoff = F.add_months(latest_date(panel, date), -n)
    return panel.withColumn("split", F.when(F.col(date) <= cutoff, F.lit("train")).otherwise(F.lit("test")))


def holdout_bounds(panel: DataFrame, n_months: int = 4, date: str = "date") -> tuple[Column, Column]:
    """(cutoff, latest): the holdout is the ``n_months`` month starts ending at the
    latest panel month, and the cutoff is the month start just before them."""
    last = F.trunc(latest_date(panel, date), "month")
    return F.add_months(last, -n_months), last


# DuckDB statements of the splits, continuing the panel WITH list (see
# monthcast.sources.panel.PANEL_SQL).
TEMPORAL_SPLIT_SQL = """
, per_date AS (SELECT d, count(*) AS n_rows, row_number() OVER (ORDER BY d DESC) AS pos FROM panel GROUP BY d)
SELECT d AS date,
       CASE WHEN pos <= 4 THEN 'unused' WHEN pos <= 8 THEN 'test' WHEN pos <= 12 THEN 'val' ELSE 'train' END AS split,
       n_rows
FROM per_date
"""

CUTOFF_SPLIT_SQL = """
SELECT agency, sku, d AS date,
       CASE WHEN d <= (SELECT max(d) FROM panel) - INTERVAL 4 MONTH THEN 'train' ELSE 'test' END AS split
FROM panel
"""
