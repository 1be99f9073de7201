"""The raw monthly feed: schema, validation and the typed ingest variants.

The feed carries one row per delivered record.  Dates arrive as text and may
be missing or malformed; doubles may hold NaN.  These functions turn it into
typed frames without ever collecting rows to the driver: id checks and strict
date parsing fail inside the tasks that read the offending rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthcast.functions.dates import is_month_start, iso_date
from monthcast.functions.values import nan_to_null

FEED_SCHEMA = T.StructType(
    [
        T.StructField("row_idx", T.LongType()),
        T.StructField("agency", T.StringType()),
        T.StructField("sku", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("price_regular", T.DoubleType()),
        T.StructField("price_actual", T.DoubleType()),
        T.StructField("discount_in_percent", T.DoubleType()),
        T.StructField("avg_max_temp", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

REQUIRED_COLUMNS = ("agency", "sku", "date", "volume")
ID_COLUMNS = ("agency", "sku")
MEASURE_COLUMNS = ("volume", "price_regular", "price_actual", "discount_in_percent", "avg_max_temp")


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Scan the feed; Parquet keeps column pruning and filter pushdown."""
    return spark.read.parquet(path)


def require_columns(df: DataFrame, required=REQUIRED_COLUMNS) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")


def with_feed_schema(df: DataFrame) -> DataFrame:
    """The feed's columns in the types of ``FEED_SCHEMA``; a column the file lacks is an error."""
    require_columns(df)
    require_columns(df, FEED_SCHEMA.names)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in FEED_SCHEMA.fields])


def fail_unless(df: DataFrame, bad: Column, message: str) -> DataFrame:
    """``df``, but the task that meets a row where ``bad`` holds fails with ``message``.

    The check is a filter, so column pruning cannot drop it: it runs whatever
    the consumer selects, without a separate pass over the data.
    """
    return df.where(F.when(F.coalesce(bad, F.lit(False)), F.raise_error(F.lit(message))).otherwise(F.lit(True)))


def require_ids(df: DataFrame, ids=ID_COLUMNS) -> DataFrame:
    bad = None
    for c in ids:
        cond = F.col(c).isNull()
        bad = cond if bad is None else (bad | cond)
    return fail_unless(df, bad, f"null id in columns {', '.join(ids)}")


def require_parseable_dates(df: DataFrame, date: str = "date") -> DataFrame:
    """Fail on non-null date text that is not a real YYYY-MM-DD date."""
    t = F.trim(F.col(date))
    return fail_unless(df, t.isNotNull() & iso_date(date).isNull(), "unparseable date in column " + date)


def _clean_doubles(df: DataFrame) -> list[Column]:
    out = []
    for c in MEASURE_COLUMNS:
        if c in df.columns:
            out.append(nan_to_null(c).alias(c))
    return out


def _other_columns(df: DataFrame, handled) -> list[Column]:
    return [F.col(c) for c in df.columns if c not in handled]


def lenient_ingest(feed: DataFrame) -> DataFrame:
    """Exploration frame: no file index, bad dates NULL, ids required, month and year added."""
    require_columns(feed, ID_COLUMNS + ("date",))
    feed = require_ids(feed)
    d = iso_date("date")
    cols = [F.col("agency"), F.col("sku"), d.alias("date")]
    cols += _clean_doubles(feed)
    handled = set(ID_COLUMNS) | {"date", "row_idx"} | set(MEASURE_COLUMNS)
    cols += _other_columns(feed, handled)
    out = feed.select(*cols)
    return out.withColumn("month", F.month("date")).withColumn("year", F.year("date"))


def panel_ingest_frame(feed: DataFrame) -> DataFrame:
    """Typed copy of every feed row: lenient dates, NaN as NULL, ids checked, month and year."""
    feed = with_feed_schema(feed)
    out = require_ids(feed).select(
        "row_idx",
        "agency",
        "sku",
        iso_date("date").alias("date"),
        *_clean_doubles(feed),
        "loaded_at",
    )
    return out.withColumn("month", F.month("date")).withColumn("year", F.year("date"))


def write_panel_ingest(feed: DataFrame, path: str) -> dict:
    """Write the typed feed as Parquet and report how many dates failed to parse.

    The count is gathered by an observation on the same pass that writes the
    table, so the feed is read once.
    """
    typed = panel_ingest_frame(feed)
    obs = Observation("panel_ingest")
    typed = typed.observe(obs, F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("date").isNull()).alias("n_null_dates"))
    typed.write.mode("overwrite").parquet(path)
    return dict(obs.get)


def with_reasons(feed: DataFrame) -> DataFrame:
    """Each record once, NaN as NULL, with the names of the rules it breaks (``reasons``, sorted).

    Copies of a record share its ``row_idx``.  Missing numbers break no rule.
    """
    once = with_feed_schema(feed).dropDuplicates(["row_idx"])
    once = once.withColumns({c: nan_to_null(c) for c in MEASURE_COLUMNS})
    d = iso_date("date")
    discount = F.col("discount_in_percent")
    rules = {
        "bad_date": d.isNull() | ~is_month_start(d),
        "discount_out_of_range": (discount < 0) | (discount > 100),
        "negative_price": (F.col("price_regular") < 0) | (F.col("price_actual") < 0),
        "negative_volume": F.col("volume") < 0,
    }
    broken = [F.when(rule, F.lit(name)) for name, rule in rules.items()]
    return once.withColumn("reasons", F.array_compact(F.array(*broken)))


def prepare_panel(feed: DataFrame) -> DataFrame:
    """All columns, strict dates (the task fails on unparseable text), NaN as NULL.

    Rows are not sorted here: every consumer orders each series by date
    through its window specification.
    """
    require_columns(feed)
    checked = require_parseable_dates(feed)
    doubles = {f.name for f in feed.schema.fields if isinstance(f.dataType, T.DoubleType)}
    cols = [
        iso_date("date").alias("date") if c == "date" else (nan_to_null(c).alias(c) if c in doubles else F.col(c))
        for c in feed.columns
    ]
    return checked.select(*cols)


def clean_sales(feed: DataFrame, target: str = "volume") -> DataFrame:
    """:func:`prepare_panel`, then a missing or NaN target becomes 0.0."""
    out = prepare_panel(feed)
    return out.withColumn(target, F.coalesce(F.col(target).cast("double"), F.lit(0.0)))


# DuckDB statements of the typed ingest variants, continuing the panel WITH
# list (see monthcast.sources.panel.PANEL_SQL).
_TYPED_DATE_SQL = (
    "CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN CAST(try_strptime(trim(date), '%Y-%m-%d') AS DATE) END"
)
_DOUBLES_SQL = ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in MEASURE_COLUMNS)

LENIENT_INGEST_SQL = f"""
, typed AS (SELECT agency, sku, {_TYPED_DATE_SQL} AS date, {_DOUBLES_SQL}, loaded_at FROM monthly_volume)
SELECT *, CAST(month(date) AS INTEGER) AS month, CAST(year(date) AS INTEGER) AS year FROM typed
"""

PANEL_INGEST_SQL = f"""
, typed AS (SELECT row_idx, agency, sku, {_TYPED_DATE_SQL} AS date, {_DOUBLES_SQL}, loaded_at FROM monthly_volume)
SELECT *, CAST(month(date) AS INTEGER) AS month, CAST(year(date) AS INTEGER) AS year FROM typed
"""

# The strictly typed sales export, whose dates all parse.
_EXPORT_DOUBLES = ("price_regular", "price_actual", "discount_in_percent", "avg_max_temp", "market_volume",
                   "soft_drink_volume", "avg_population", "avg_household_income")


def _export_sql(volume: str) -> str:
    doubles = ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in _EXPORT_DOUBLES)
    return (
        f"SELECT row_idx, agency, sku, CAST(trim(date) AS DATE) AS date, {volume} AS volume, {doubles}, "
        "public_holidays, sports_event FROM sales_export"
    )


PREPARE_PANEL_SQL = _export_sql("CASE WHEN isnan(volume) THEN NULL ELSE volume END")
CLEAN_SALES_SQL = _export_sql("CASE WHEN volume IS NULL OR isnan(volume) THEN 0.0 ELSE volume END")

QUARANTINE_SQL = f"""
, once AS (SELECT DISTINCT row_idx, agency, sku, date, {_DOUBLES_SQL}, loaded_at FROM monthly_volume)
, typed AS (SELECT *, {_TYPED_DATE_SQL} AS d FROM once)
, checked AS (
  SELECT *, list_filter([
    CASE WHEN d IS NULL OR day(d) <> 1 THEN 'bad_date' END,
    CASE WHEN discount_in_percent < 0 OR discount_in_percent > 100 THEN 'discount_out_of_range' END,
    CASE WHEN price_regular < 0 OR price_actual < 0 THEN 'negative_price' END,
    CASE WHEN volume < 0 THEN 'negative_volume' END], lambda x: x IS NOT NULL) AS reasons
  FROM typed
)
SELECT * EXCLUDE (d) FROM checked WHERE len(reasons) > 0
"""
