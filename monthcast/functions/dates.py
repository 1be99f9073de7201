"""Date parsing and month arithmetic as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly four-digit year, two-digit month, two-digit day.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(text) -> Column:
    """Date denoted by trimmed ``YYYY-MM-DD`` text; NULL for anything else.

    Impossible days such as 2019-02-31, other layouts, empty text and
    missing-value tokens all give NULL.
    """
    t = F.trim(_col(text))
    # The pattern pins the layout; the built-in cast then checks the calendar
    # (it rejects 2019-02-31) and is much cheaper than a pattern-based parser.
    return F.when(t.rlike(ISO_DATE_PATTERN), t.try_cast("date"))


def is_month_start(d) -> Column:
    return F.dayofmonth(_col(d)) == 1
