"""The keyed monthly sales panel: one row per (agency, sku, month).

Feed records with a real first-of-month date are kept.  When a key arrives
more than once (re-sent chunks, restatements, late rows) the record with the
latest ``loaded_at`` wins, ties broken by the largest ``row_idx``.

The choice is a ``max`` over a struct that starts with ``(loaded_at,
row_idx)``.  ``max`` is associative, commutative and idempotent, so the panel
is the same whatever the batching, order or repetition of the feed, and Spark
plans it as a partial aggregate: copies of a hot key collapse inside each map
task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.functions.dates import iso_date, is_month_start
from monthcast.functions.values import nan_to_null

PANEL_KEY = ("agency", "sku", "date")
PANEL_VALUES = ("volume", "price_regular", "price_actual", "discount_in_percent", "avg_max_temp")


def valid_month_rows(feed: DataFrame, month_start_only: bool = True, values=PANEL_VALUES) -> DataFrame:
    """Feed rows with a parsed date, NaN measures as NULL, ids as stored.

    ``values`` names the measure columns to carry: a consumer that needs
    only the target asks for it alone, and the scan reads nothing else.
    """
    d = iso_date("date")
    cols = [F.col("agency"), F.col("sku"), d.alias("date")]
    cols += [nan_to_null(c).alias(c) for c in values if c in feed.columns]
    cols += [F.col("loaded_at"), F.col("row_idx")]
    rows = feed.select(*cols).where(F.col("date").isNotNull())
    if month_start_only:
        rows = rows.where(is_month_start("date"))
    return rows


def latest_per_key(rows: DataFrame, key=PANEL_KEY, by_hash: bool = False) -> DataFrame:
    """Keep the latest record per key (latest ``loaded_at``, then largest ``row_idx``).

    Rows are sorted to be grouped.  With ``by_hash`` a hash of the key is
    compared first, which tells keys apart much faster than texts that begin
    alike.  The result is then not partitioned by the key alone, so this suits
    jobs that write the panel or shuffle it again anyway.
    """
    values = [c for c in rows.columns if c not in key and c not in ("loaded_at", "row_idx")]
    rec = F.struct(F.col("loaded_at"), F.col("row_idx"), *[F.col(c) for c in values])
    first = [F.xxhash64(*key)] if by_hash else []
    agg = rows.groupBy(*first, *key).agg(F.max(rec).alias("_rec"))
    return agg.select(*key, *[F.col(f"_rec.{c}").alias(c) for c in values], "_rec.loaded_at", "_rec.row_idx")


def sales_panel(feed: DataFrame, keep_load_columns: bool = False, values=PANEL_VALUES, by_hash: bool = False) -> DataFrame:
    """The deduplicated panel used by every modelling and audit job.

    Columns: agency, sku, date, then the requested ``values`` (by default
    volume, price_regular, price_actual, discount_in_percent, avg_max_temp),
    and loaded_at, row_idx on request.  The surviving record of a key does
    not depend on which values are carried: (loaded_at, row_idx) picks it,
    and rows equal in both are exact copies.  ``by_hash`` is as in
    :func:`latest_per_key`.
    """
    if not values and not keep_load_columns:
        # Only the keys are wanted: a distinct is enough (a hash aggregate).
        return valid_month_rows(feed, values=()).select(*PANEL_KEY).distinct()
    panel = latest_per_key(valid_month_rows(feed, values=values), by_hash=by_hash)
    if not keep_load_columns:
        panel = panel.drop("loaded_at", "row_idx")
    return panel


def product_panel(feed: DataFrame, values=PANEL_VALUES) -> DataFrame:
    """The panel with each product under one code: case and outer spaces of ``sku`` don't matter."""
    rows = valid_month_rows(feed, values=values).withColumn("sku", F.upper(F.trim("sku")))
    return latest_per_key(rows).drop("loaded_at", "row_idx")


def upsert_rows(feed: DataFrame) -> DataFrame:
    """Rows eligible for the keyed panel table: any real YYYY-MM-DD date."""
    return valid_month_rows(feed, month_start_only=False)


def assemble_panel(panel: DataFrame, agency_master: DataFrame) -> DataFrame:
    """Attach each store's catchment covariates to its panel rows.

    ``agency_master`` is unique on ``agency``, so a left join never repeats a
    panel row; stores missing from the master get NULLs.  Adaptive execution
    chooses the join and splits a store that holds a large share of the rows.
    """
    stores = agency_master.select(
        "agency",
        nan_to_null("avg_population").alias("avg_population"),
        nan_to_null("avg_household_income").alias("avg_household_income"),
    )
    return panel.join(stores, on="agency", how="left").select(
        "agency", "sku", "date", *PANEL_VALUES, "avg_population", "avg_household_income"
    )


def with_store_features(panel: DataFrame, agency_master: DataFrame) -> DataFrame:
    """``panel`` with three store features: avg_population, avg_household_income, store_age_months.

    The age counts calendar months since the store opened and is negative
    before.  Unknown stores get NULLs; no row is dropped or repeated.  The
    feature build takes the new columns as they are, so training and
    forecasting on this panel use them.
    """
    stores = agency_master.select(
        "agency",
        nan_to_null("avg_population").alias("avg_population"),
        nan_to_null("avg_household_income").alias("avg_household_income"),
        F.col("opened_on").alias("_opened"),
    )
    months = 12 * (F.year("date") - F.year("_opened")) + F.month("date") - F.month("_opened")
    joined = panel.join(stores, on="agency", how="left").withColumn("store_age_months", months.cast("int"))
    return joined.select(*panel.columns, "avg_population", "avg_household_income", "store_age_months")


def with_filled_store_features(panel: DataFrame, agency_master: DataFrame) -> DataFrame:
    """``panel`` with the store features as a model can take them: 0 where unknown, and whether they are known.

    A model leaves out rows with a missing feature, so NULLs would cost every
    series of a store without an entry or an income.
    """
    rows = with_store_features(panel, agency_master)
    known = {"store_known": F.col("store_age_months"), "income_known": F.col("avg_household_income")}
    return rows.withColumns({n: c.isNotNull().cast("int") for n, c in known.items()}).fillna(
        0, ["avg_population", "avg_household_income", "store_age_months"]
    )


# The same panel in DuckDB SQL over a view named monthly_volume: used as an
# independent statement of the dedup rule in tests.  Query SQL elsewhere in
# the library continues this WITH list.
PANEL_SQL = """
WITH parsed AS (
  SELECT agency, sku,
         CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(trim(date), '%Y-%m-%d') AS DATE) END AS d,
         CASE WHEN isnan(volume) THEN NULL ELSE volume END AS y,
         CASE WHEN isnan(price_regular) THEN NULL ELSE price_regular END AS price_regular,
         CASE WHEN isnan(price_actual) THEN NULL ELSE price_actual END AS price_actual,
         CASE WHEN isnan(discount_in_percent) THEN NULL ELSE discount_in_percent END AS discount_in_percent,
         CASE WHEN isnan(avg_max_temp) THEN NULL ELSE avg_max_temp END AS avg_max_temp,
         loaded_at, row_idx
  FROM monthly_volume
), panel AS (
  SELECT agency, sku, d, y, price_regular, price_actual, discount_in_percent, avg_max_temp
  FROM parsed
  WHERE d IS NOT NULL AND day(d) = 1
  QUALIFY row_number() OVER (PARTITION BY agency, sku, d ORDER BY loaded_at DESC, row_idx DESC) = 1
)
"""

ASSEMBLE_PANEL_SQL = """
SELECT p.agency, p.sku, p.d AS date, p.y AS volume, p.price_regular, p.price_actual, p.discount_in_percent,
       p.avg_max_temp,
       CASE WHEN isnan(a.avg_population) THEN NULL ELSE a.avg_population END AS avg_population,
       CASE WHEN isnan(a.avg_household_income) THEN NULL ELSE a.avg_household_income END AS avg_household_income
FROM panel p LEFT JOIN agency_master a ON a.agency = p.agency
"""

STORE_FEATURES_SQL = """
SELECT p.agency, p.sku, p.d AS date,
       CASE WHEN isnan(a.avg_population) THEN NULL ELSE a.avg_population END AS avg_population,
       CASE WHEN isnan(a.avg_household_income) THEN NULL ELSE a.avg_household_income END AS avg_household_income,
       CAST(datediff('month', a.opened_on, p.d) AS INTEGER) AS store_age_months
FROM panel p LEFT JOIN agency_master a ON a.agency = p.agency
"""
