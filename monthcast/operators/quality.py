"""Data-quality counts over the leniently ingested feed.

Each check is a single conditional aggregate (partial in the map tasks); the
per-column checks evaluate every column in the same pass and unpivot the one
resulting row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthcast.functions.dates import iso_date


def column_counts(frame: DataFrame) -> DataFrame:
    """All conditional counts of the checks below in one pass and one row."""
    numeric = [f.name for f in frame.schema.fields if isinstance(f.dataType, T.NumericType)]
    return frame.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"null_{c}") for c in frame.columns],
        *[F.count_if(F.col(f"`{c}`") < 0).alias(f"negative_{c}") for c in numeric],
        F.count_if(F.col("price_actual") > F.col("price_regular")).alias("n_price_violations"),
        F.count_if(F.col("discount_in_percent") > 50).alias("n_above_50"),
        F.count_if(F.col("discount_in_percent") > 100).alias("n_above_100"),
    )


def missing_values(frame: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Columns with any NULL: count and percentage of rows (3 decimals, half away from zero).

    ``counts`` is the stored :func:`column_counts` of ``frame``, if there is one.
    """
    wide = column_counts(frame) if counts is None else counts
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"`null_{c}`").alias("missing_n")) for c in frame.columns]
    long = wide.select(F.col("n_rows").alias("__rows"), F.inline(F.array(*rows)))
    pct = F.round(F.try_divide(F.col("missing_n") * F.lit(100.0), F.col("__rows")), 3)
    return long.where(F.col("missing_n") > 0).select("column_name", F.col("missing_n").cast("long"), pct.alias("missing_pct"))


def key_counts(frame: DataFrame, key=("agency", "sku", "date")) -> DataFrame:
    """How many rows (``_n``) each key has."""
    return frame.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))


def duplicate_keys(frame: DataFrame) -> DataFrame:
    """Rows whose key occurs more than once (every copy), and how many such keys.

    NULL key parts compare equal, as in a GROUP BY.  A hot key is counted
    with map-side combine, so it never concentrates in one task.
    """
    return duplicates(key_counts(frame))


def duplicates(per_key: DataFrame) -> DataFrame:
    """:func:`duplicate_keys` from the rows per key."""
    n = F.col("_n")
    return per_key.agg(
        F.coalesce(F.sum(F.when(n > 1, n)), F.lit(0)).cast("long").alias("n_duplicate_rows"),
        F.count_if(n > 1).cast("long").alias("n_duplicate_keys"),
    )


def bad_dates(feed: DataFrame, date: str = "date") -> DataFrame:
    """Rows whose date text is missing or not a real YYYY-MM-DD date."""
    return feed.agg(F.count_if(iso_date(date).isNull()).cast("long").alias("n_bad_dates"))


def negative_values(frame: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Numeric columns with any value below zero, and how many; ``counts`` as in :func:`missing_values`."""
    names = [f.name for f in frame.schema.fields if isinstance(f.dataType, T.NumericType)]
    wide = column_counts(frame) if counts is None else counts
    rows = [F.struct(F.lit(n).alias("column_name"), F.col(f"`negative_{n}`").alias("n_negative")) for n in names]
    long = wide.select(F.inline(F.array(*rows)))
    return long.where(F.col("n_negative") > 0).select("column_name", F.col("n_negative").cast("long"))


def price_violations(frame: DataFrame) -> DataFrame:
    return frame.agg(F.count_if(F.col("price_actual") > F.col("price_regular")).cast("long").alias("n_price_violations"))


def discount_violations(frame: DataFrame, col: str = "discount_in_percent") -> DataFrame:
    d = F.col(col)
    return frame.agg(
        F.count_if(d > 50).cast("long").alias("n_above_50"), F.count_if(d > 100).cast("long").alias("n_above_100")
    )


def discount_examples(frame: DataFrame, k: int = 5, col: str = "discount_in_percent") -> DataFrame:
    """Up to k rows with an impossible discount, by agency, sku, date (a bounded top-k)."""
    return frame.where(F.col(col) > 100).orderBy("agency", "sku", "date").limit(k)


# DuckDB statements of the quality checks, continuing the panel WITH list
# (see monthcast.sources.panel.PANEL_SQL) with the leniently ingested feed.
LENIENT_SQL = """
, lenient AS (
  SELECT agency, sku,
         CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(trim(date), '%Y-%m-%d') AS DATE) END AS date,
         CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
         CASE WHEN isnan(price_regular) THEN NULL ELSE price_regular END AS price_regular,
         CASE WHEN isnan(price_actual) THEN NULL ELSE price_actual END AS price_actual,
         CASE WHEN isnan(discount_in_percent) THEN NULL ELSE discount_in_percent END AS discount_in_percent,
         CASE WHEN isnan(avg_max_temp) THEN NULL ELSE avg_max_temp END AS avg_max_temp,
         loaded_at
  FROM monthly_volume
)
, lenient_full AS (SELECT *, CAST(month(date) AS INTEGER) AS month, CAST(year(date) AS INTEGER) AS year FROM lenient)
"""

_LENIENT_COLUMNS = ("agency", "sku", "date", "volume", "price_regular", "price_actual", "discount_in_percent",
                    "avg_max_temp", "loaded_at", "month", "year")
_NUMERIC_COLUMNS = ("volume", "price_regular", "price_actual", "discount_in_percent", "avg_max_temp", "month", "year")

MISSING_VALUES_SQL = LENIENT_SQL + "SELECT * FROM (" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS missing_n, "
    f"round(100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*), 3) AS missing_pct FROM lenient_full"
    for c in _LENIENT_COLUMNS
) + ") WHERE missing_n > 0"

NEGATIVE_VALUES_SQL = LENIENT_SQL + "SELECT * FROM (" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} < 0) AS n_negative FROM lenient_full"
    for c in _NUMERIC_COLUMNS
) + ") WHERE n_negative > 0"

DUPLICATE_KEYS_SQL = LENIENT_SQL + """
SELECT CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS n_duplicate_rows,
       count(*) FILTER (WHERE n > 1) AS n_duplicate_keys
FROM (SELECT agency, sku, date, count(*) AS n FROM lenient_full GROUP BY agency, sku, date)
"""

BAD_DATES_SQL = LENIENT_SQL + "SELECT count(*) FILTER (WHERE date IS NULL) AS n_bad_dates FROM lenient"

PRICE_VIOLATIONS_SQL = LENIENT_SQL + (
    "SELECT count(*) FILTER (WHERE price_actual > price_regular) AS n_price_violations FROM lenient"
)

DISCOUNT_VIOLATIONS_SQL = LENIENT_SQL + """
SELECT count(*) FILTER (WHERE discount_in_percent > 50) AS n_above_50,
       count(*) FILTER (WHERE discount_in_percent > 100) AS n_above_100
FROM lenient
"""

PANEL_OVERVIEW_SQL = LENIENT_SQL + """
SELECT count(*) AS n_rows, CAST(11 AS INTEGER) AS n_columns, count(DISTINCT agency) AS n_stores,
       count(DISTINCT sku) AS n_products, count(DISTINCT (agency, sku)) AS n_series,
       count(DISTINCT date) AS n_dates, min(date) AS date_min, max(date) AS date_max,
       count(*) FILTER (WHERE day(date) = 1) / count(*) AS month_start_share
FROM lenient_full
"""
