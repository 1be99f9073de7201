"""Causal per-series window features.

All expressions here share one window specification, ``partitionBy(ids)
.orderBy(date)``, so however many of them a query uses Spark plans a single
shuffle by series and a single sort.  Frames count rows, not calendar months:
a gap in a series is not filled.  Every feature frame ends one row before the
current row, so a row's own target never enters its features.

Rolling means and counts are plain arithmetic on the last values, each of which
is looked up once.  Aggregates over sliding frames would go through every frame's
rows again for each row.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from monthcast.functions.values import clamp


class SeriesWindow:
    """Window helpers for one panel layout (ids, date)."""

    def __init__(self, ids=("agency", "sku"), date: str = "date"):
        self.ids = tuple(ids)
        self.date = date

    @property
    def w(self) -> WindowSpec:
        return Window.partitionBy(*self.ids).orderBy(self.date)

    def before(self) -> WindowSpec:
        """Every earlier row of the series."""
        return self.w.rowsBetween(Window.unboundedPreceding, -1)

    def with_past(self, df: DataFrame, depths: dict[str, int]) -> DataFrame:
        """``df`` with so many earlier values of each named column; :func:`past` gives them."""
        lags = [self.lag(c, k).alias(_past_name(c, k)) for c, n in depths.items() for k in range(1, n + 1)]
        return df.select("*", *lags)

    def row_number(self) -> Column:
        return F.row_number().over(self.w)

    # ---- target features -------------------------------------------------

    def lag(self, x, k: int) -> Column:
        return F.lag(_c(x), k).over(self.w)

    def lead(self, x, k: int) -> Column:
        return F.lead(_c(x), k).over(self.w)

    def rolling_std(self, x, n: int) -> Column:
        """Population standard deviation of the n earlier rows, NULL unless all n exist and are non-null."""
        x, frame = _c(x), self.w.rowsBetween(-n, -1)
        return F.when(F.count(x).over(frame) == n, F.stddev_pop(x).over(frame))

    def zero_lag_flag(self, y) -> Column:
        """1 when the previous value is 0, NULL or absent."""
        return (F.coalesce(self.lag(y, 1), F.lit(0.0)) == 0).cast("int")

    def time_since_last_sale(self, y, rn, cap: int) -> Column:
        """Rows strictly between the latest earlier sale and the current row, capped.

        ``rn`` is the row number over :attr:`w`, materialised beforehand
        because Spark does not nest window functions.  NULL when there is no
        previous row, the previous value is NULL, or no earlier row sold.
        """
        y, rn = _c(y), _c(rn)
        last_sale_rn = F.max(F.when(y > 0, rn)).over(self.before())
        gap = rn - last_sale_rn - 1
        prev = self.lag(y, 1)
        capped = F.when(gap > cap, F.lit(cap)).otherwise(gap)
        return F.when(prev.isNotNull() & last_sale_rn.isNotNull(), capped).cast("double")

    # ---- price and discount ----------------------------------------------

    def price_lag(self, price) -> Column:
        return self.lag(price, 1)

    def discount_flag(self, disc_clamped) -> Column:
        return (F.coalesce(self.lag(disc_clamped, 1), F.lit(0.0)) > 0).cast("int")


def _past_name(column: str, k: int) -> str:
    return f"_{column}_{k}_ago"


def past(column: str, n: int) -> list[Column]:
    """The n earlier values that :meth:`SeriesWindow.with_past` attached, oldest first."""
    return [F.col(_past_name(column, k)) for k in range(n, 0, -1)]


def _total(values: list[Column]) -> Column:
    return reduce(add, values)


def rolling_mean(values: list[Column]) -> Column:
    """Mean of earlier values; like all below NULL unless every value is known."""
    return _total(values) / len(values)


def zero_count(values: list[Column]) -> Column:
    return _total([(v == 0).cast("double") for v in values])


def nonzero_rate(values: list[Column]) -> Column:
    return rolling_mean([(v > 0).cast("double") for v in values])


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def clamped_discount(col: str = "discount_in_percent", lo: float = 0.0, hi: float = 100.0) -> Column:
    return clamp(col, lo, hi)
