"""Every past state of the panel: which record of a month was known, and when.

A restated month has several records.  Each is the known one from the moment it
arrived until the next one did.  A backtest that reads the panel of a past
moment therefore never sees a correction that came later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthcast.sources.panel import PANEL_KEY, PANEL_VALUES, latest_per_key, valid_month_rows

HISTORY_COLUMNS = ("agency", "sku", "date", "known_from", "known_until", *PANEL_VALUES, "row_idx")


def record_history(feed: DataFrame) -> DataFrame:
    """One row per record that was ever the known one of its (agency, sku, date).

    ``known_until`` is NULL for the records that still are.  Of records that
    arrive at the same moment, the one with the largest ``row_idx`` counts.
    """
    rows = valid_month_rows(feed).withColumn("known_from", F.col("loaded_at"))
    arrived = latest_per_key(rows, key=(*PANEL_KEY, "known_from"))
    later = F.lead("known_from").over(Window.partitionBy(*PANEL_KEY).orderBy("known_from"))
    return arrived.withColumn("known_until", later).select(*HISTORY_COLUMNS)


def panel_at(history: DataFrame, moment, values=PANEL_VALUES) -> DataFrame:
    """The panel as it stood at ``moment`` (a timestamp): one row per (agency, sku, date)."""
    t = F.lit(moment).cast("timestamp")
    known = history.where((F.col("known_from") <= t) & (F.col("known_until").isNull() | (F.col("known_until") > t)))
    return known.select(*PANEL_KEY, *values)


#: The history in DuckDB, continuing the panel WITH list.
PANEL_AS_KNOWN_SQL = """
, arrived AS (
  SELECT * FROM parsed WHERE d IS NOT NULL AND day(d) = 1
  QUALIFY row_number() OVER (PARTITION BY agency, sku, d, loaded_at ORDER BY row_idx DESC) = 1
)
SELECT agency, sku, d AS date, loaded_at AS known_from,
       lead(loaded_at) OVER (PARTITION BY agency, sku, d ORDER BY loaded_at) AS known_until,
       y AS volume, price_regular, price_actual, discount_in_percent, avg_max_temp, row_idx
FROM arrived
"""
