"""The exploratory audit of the panel: overview, series structure, target
shape, seasonality and top-k views.

Per-series statistics are aggregates keyed by series; a series holds at most
one row per month, so every per-series group is bounded by the calendar.
Panel-wide statistics are partial aggregates.  Where a view needs the whole
ordered set of panel dates, it works on the distinct-date table, which is
itself calendar-bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthcast.operators.quality import key_counts
from monthcast.operators.quantiles import exact_percentiles
from monthcast.operators.windows import SeriesWindow

IDS = ("agency", "sku")
SUMMARY_PROBS = (0.01, 0.05, 0.10, 0.25, 0.50, 0.75, 0.90, 0.95, 0.99)
SUMMARY_NAMES = ("p1", "p5", "p10", "p25", "p50", "p75", "p90", "p95", "p99")


def panel_overview(frame: DataFrame) -> DataFrame:
    """One row: rows, columns, distinct stores, products, series and dates, date range, month-start share."""
    return overview(key_counts(frame), len(frame.columns))


def overview(per_key: DataFrame, n_columns: int) -> DataFrame:
    """:func:`panel_overview` from the rows per key (``_n``)."""
    d, n = F.col("date"), F.col("_n")
    rows = F.coalesce(F.sum(n), F.lit(0))
    return per_key.agg(
        rows.alias("n_rows"),
        F.lit(n_columns).cast("int").alias("n_columns"),
        F.count_distinct("agency").alias("n_stores"),
        F.count_distinct("sku").alias("n_products"),
        F.count_distinct("agency", "sku").alias("n_series"),
        F.count_distinct(d).alias("n_dates"),
        F.min(d).alias("date_min"),
        F.max(d).alias("date_max"),
        F.try_divide(F.coalesce(F.sum(F.when(F.dayofmonth(d) == 1, n)), F.lit(0)), rows).cast("double").alias("month_start_share"),
    )


def target_shape(panel: DataFrame, target: str = "volume") -> DataFrame:
    """Population skewness of the non-null target and the share of exact zeros among all rows."""
    y = F.col(target)
    return panel.agg(
        F.skewness(y).alias("skewness"),
        F.try_divide(F.count_if(y == 0), F.count(F.lit(1))).cast("double").alias("zero_rate"),
    )


def series_zero_rate(panel: DataFrame, target: str = "volume") -> DataFrame:
    y = F.col(target)
    return panel.groupBy(*IDS).agg((F.count_if(y == 0) / F.count(F.lit(1))).alias("zero_rate"))


def series_length(panel: DataFrame, date: str = "date") -> DataFrame:
    """Distinct dates per series.

    The panel is unique on (series, date), so a plain count is the distinct
    count, without the extra shuffle a distinct aggregate plans.
    """
    return panel.groupBy(*IDS).agg(F.count(F.lit(1)).alias("length"))


def short_series(panel: DataFrame, thresholds=(4, 8, 12), date: str = "date") -> DataFrame:
    """Per threshold t: how many series have fewer than t dates, and their share."""
    lengths = series_length(panel, date)
    n = F.count(F.lit(1))
    wide = lengths.agg(n.alias("_n"), *[F.count_if(F.col("length") < t).alias(f"_t{t}") for t in thresholds])
    rows = [F.struct(F.lit(t).alias("threshold"), F.col(f"_t{t}").alias("n_series")) for t in thresholds]
    return wide.select(F.col("_n"), F.inline(F.array(*rows))).select(
        "threshold", "n_series", F.try_divide(F.col("n_series"), F.col("_n")).cast("double").alias("share")
    )


def missing_months(panel: DataFrame, date: str = "date") -> DataFrame:
    """Months of the panel-wide calendar each series has no row in.

    The calendar runs from the month of the earliest to the month of the
    latest date.  A series covers as many calendar months as it has distinct
    months, so the count is arithmetic: no calendar is exploded per series.
    """
    n_months = panel.select(
        (F.months_between(F.trunc(F.max(date), "month"), F.trunc(F.min(date), "month")) + 1).cast("long")
    ).first()[0]
    bounds = F.lit(n_months).cast("long")
    # Panel dates are month starts, unique per series: each row covers one month.
    covered = panel.groupBy(*IDS).agg(F.count(F.lit(1)).alias("_covered"))
    return covered.select(*IDS, (bounds - F.col("_covered")).cast("long").alias("n_missing_months"))


def zero_streaks(panel: DataFrame, date: str = "date", target: str = "volume") -> DataFrame:
    """Longest run of consecutive exact zeros per series (NULL, negative or positive ends a run)."""
    sw = SeriesWindow(IDS, date)
    y = F.col(target)
    rn = F.col("_rn")
    with_rn = panel.select(*IDS, date, target).withColumn("_rn", sw.row_number())
    upto = sw.w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_break = F.max(F.when(~F.coalesce(y == 0, F.lit(False)), rn)).over(upto)
    streak = F.when(y == 0, rn - F.coalesce(last_break, F.lit(0))).otherwise(F.lit(0))
    per_row = with_rn.select(*IDS, streak.alias("_streak"))
    out = per_row.groupBy(*IDS).agg(F.max("_streak").cast("long").alias("max_zero_streak"))
    m = F.col("max_zero_streak")
    return out.select(*IDS, m, (m >= 12).alias("dormant_12"), (m >= 24).alias("dormant_24"))


def date_gaps(panel: DataFrame, date: str = "date") -> DataFrame:
    """Days between consecutive distinct panel dates (the date table is calendar-bounded)."""
    dates = panel.select(date).distinct()
    prev = F.lag(date).over(Window.orderBy(date))
    return (
        dates.select(F.col(date), prev.alias("prev_date"))
        .where(F.col("prev_date").isNotNull())
        .select(date, "prev_date", F.datediff(F.col(date), F.col("prev_date")).cast("int").alias("gap_days"))
    )


def spike_stats(panel: DataFrame, target: str = "volume") -> DataFrame:
    """Per series: IQR rule spikes above Q3 + 3 * IQR.

    Any NULL target makes the statistics NULL and ``n_spikes`` 0.  Quartiles
    are exact (linear interpolation) over the series, whose size is bounded
    by the calendar; the whole-series window and the final aggregate share
    one shuffle by series.
    """
    y = F.col(target)
    whole = Window.partitionBy(*IDS)
    complete = F.count(y).over(whole) == F.count(F.lit(1)).over(whole)
    q = F.percentile(y, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).over(whole)
    rows = panel.select(*IDS, target, complete.alias("_complete"), q.alias("_q"))
    q1, med, q3 = F.col("_q")[0], F.col("_q")[1], F.col("_q")[2]
    iqr = q3 - q1
    thresh = q3 + 3 * iqr
    per = rows.groupBy(*IDS).agg(
        F.first("_complete").alias("_complete"),
        F.first(iqr).alias("iqr"),
        F.first(thresh).alias("thresh"),
        F.count_if((iqr > 0) & (y > thresh)).alias("_n"),
        F.max(y).alias("max"),
        F.first(med).alias("median"),
    )
    ok = F.col("_complete")
    return per.select(
        *IDS,
        F.when(ok, F.col("iqr")).alias("iqr"),
        F.when(ok, F.col("thresh")).alias("thresh"),
        F.when(ok, F.col("_n")).otherwise(F.lit(0)).cast("long").alias("n_spikes"),
        F.when(ok, F.col("max")).alias("max"),
        F.when(ok, F.col("median")).alias("median"),
    )


def histogram(values: DataFrame, measure: str, value: str, bins: int) -> DataFrame:
    """Equal-width histogram of ``value`` per ``measure`` with ``bins`` bins, empty bins included.

    Bin i covers [lower, upper); the last bin also holds the maximum.  A
    constant column is widened to [v - 0.5, v + 0.5].  Only the per-measure
    (min, max) row and the bin grid are small; the values are counted with a
    partial aggregate.
    """
    v = F.col(value)
    clean = values.where(v.isNotNull())
    rng = clean.groupBy(measure).agg(F.min(v).alias("_min"), F.max(v).alias("_max"))
    lo = F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5).otherwise(F.col("_min"))
    hi = F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5).otherwise(F.col("_max"))
    rng = rng.select(measure, lo.alias("_lo"), ((hi - lo) / F.lit(float(bins))).alias("_w"))

    def lower(b):
        return F.col("_lo") + (b - 1) * F.col("_w")

    guess = F.floor((v - F.col("_lo")) / F.col("_w")).cast("int") + 1
    guess = F.when(guess < 1, F.lit(1)).when(guess > bins, F.lit(bins)).otherwise(guess)
    placed = clean.join(F.broadcast(rng), on=measure).select(measure, v, "_lo", "_w", guess.alias("_g"))
    g = F.col("_g")
    fixed = F.when((g > 1) & (v < lower(g)), g - 1).when((g < bins) & (v >= lower(g + 1)), g + 1).otherwise(g)
    counts = placed.groupBy(measure, fixed.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = rng.select(measure, "_lo", "_w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    b = F.col("bin")
    return grid.join(counts, on=[measure, "bin"], how="left").select(
        F.col(measure).alias("measure"),
        b.cast("int").alias("bin"),
        lower(b).alias("lower"),
        lower(b + 1).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def monthly_trend(panel: DataFrame, date: str = "date", target: str = "volume") -> DataFrame:
    y = F.col(target)
    return panel.groupBy(date).agg(
        F.coalesce(F.sum(y), F.lit(0.0)).alias("total_volume"), F.avg(y).alias("mean_volume")
    )


def month_seasonality(panel: DataFrame, date: str = "date", target: str = "volume") -> DataFrame:
    return panel.groupBy(F.month(date).alias("month")).agg(F.avg(target).alias("mean_volume"))


# Meteorological seasons: name, order, and the months that belong to it.
SEASONS = (("winter", 1, (12, 1, 2)), ("spring", 2, (3, 4, 5)), ("summer", 3, (6, 7, 8)), ("fall", 4, (9, 10, 11)))


def season_totals(panel: DataFrame, date: str = "date", target: str = "volume") -> DataFrame:
    """Total target per season, in one conditional aggregate."""
    m = F.month(date)
    aggs = [F.sum(F.when(m.isin(*months), F.col(target))).alias(f"_{name}") for name, _, months in SEASONS]
    wide = panel.agg(*aggs)
    rows = [
        F.struct(F.lit(name).alias("season"), F.lit(order).alias("season_order"), F.coalesce(F.col(f"_{name}"), F.lit(0.0)).alias("total_volume"))
        for name, order, _ in SEASONS
    ]
    return wide.select(F.inline(F.array(*rows)))


def summary_stats(long: DataFrame, measure: str = "measure", value: str = "value") -> DataFrame:
    """count, mean, sample std, min, p1..p99 and max per measure, exact and distributed."""
    v = F.col(value)
    basic = long.where(v.isNotNull()).groupBy(measure).agg(
        F.count(v).alias("count"),
        F.avg(v).alias("mean"),
        F.when(F.count(v) >= 2, F.stddev_samp(v)).alias("std"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )
    pct = exact_percentiles(long, measure, value, SUMMARY_PROBS)
    # The pivot output has one row per measure: bounded by the measure count.
    wide = pct.groupBy(measure).agg(
        *[F.max(F.when(F.abs(F.col("q") - F.lit(q)) < 1e-12, v)).alias(n) for q, n in zip(SUMMARY_PROBS, SUMMARY_NAMES)]
    )
    return basic.join(wide, on=measure, how="left").select(
        measure, "count", "mean", "std", "min", *SUMMARY_NAMES, "max"
    )


def _key_predicate(keys: list[tuple], ids=IDS):
    """OR of key equalities: pushed through the dedup aggregate into the Parquet scan."""
    cond = F.lit(False)
    for key in keys:
        part = F.lit(True)
        for c, v in zip(ids, key):
            part = part & (F.col(c) == F.lit(v))
        cond = cond | part
    return cond


def _rank_of(keys: list[tuple], ids=IDS):
    expr = None
    for i, key in enumerate(keys, start=1):
        hit = F.lit(True)
        for c, v in zip(ids, key):
            hit = hit & (F.col(c) == F.lit(v))
        expr = F.when(hit, F.lit(i)) if expr is None else expr.when(hit, F.lit(i))
    return expr.cast("int")


def _histories(panel: DataFrame, keys: list[tuple], rank: str, target: str) -> DataFrame:
    """Panel rows of the chosen series (in rank order) with their rank.

    ``keys`` is a top-k list, bounded by k.  As a key predicate it is pushed
    below the panel's dedup aggregate and into the scan, so only the chosen
    series' rows are read and deduplicated.
    """
    if not keys:
        return panel.limit(0).select(*IDS, "date", F.col(target).alias("volume"), F.lit(0).alias(rank))
    return panel.where(_key_predicate(keys)).select(
        *IDS, "date", F.col(target).alias("volume"), _rank_of(keys).alias(rank)
    )


def top_series(panel: DataFrame, k: int = 6, target: str = "volume") -> DataFrame:
    """Full histories of the k series with the largest total (ties by agency, sku)."""
    totals = panel.groupBy(*IDS).agg(F.coalesce(F.sum(target), F.lit(0.0)).alias("_total"))
    top = totals.orderBy(F.col("_total").desc(), "agency", "sku").limit(k).collect()
    return _histories(panel, [(r.agency, r.sku) for r in top], "rank", target)


def top_sku_stores(panel: DataFrame, k: int = 5, target: str = "volume") -> DataFrame:
    """Histories of the k stores selling most of the best-selling product."""
    by_sku = panel.groupBy("sku").agg(F.coalesce(F.sum(target), F.lit(0.0)).alias("_t"))
    focus = by_sku.orderBy(F.col("_t").desc(), "sku").limit(1).collect()
    if not focus:
        return _histories(panel, [], "store_rank", target)
    sku = focus[0].sku
    stores = panel.where(F.col("sku") == F.lit(sku)).groupBy("agency").agg(F.coalesce(F.sum(target), F.lit(0.0)).alias("_t"))
    top = stores.orderBy(F.col("_t").desc(), "agency").limit(k).collect()
    return _histories(panel, [(r.agency, sku) for r in top], "store_rank", target)


def top_spiky_series(stats: DataFrame, k: int = 10) -> DataFrame:
    order = [F.col("n_spikes").desc(), F.col("max").desc_nulls_last(), F.col("agency"), F.col("sku")]
    top = stats.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


# DuckDB statements of the audit views, continuing the panel WITH list (see
# monthcast.sources.panel.PANEL_SQL).
EXPLORE_SQL = """
, lens AS (SELECT agency, sku, count(DISTINCT d) AS len FROM panel GROUP BY agency, sku)
, miss AS (
  SELECT agency, sku,
         CAST((SELECT datediff('month', date_trunc('month', min(d)), date_trunc('month', max(d))) + 1 FROM panel)
              - count(DISTINCT date_trunc('month', d)) AS BIGINT) AS n_missing_months
  FROM panel GROUP BY agency, sku
)
, zrate AS (SELECT agency, sku, count(*) FILTER (WHERE y = 0) / count(*) AS zero_rate FROM panel GROUP BY agency, sku)
, runs AS (
  SELECT agency, sku, y,
         sum(CASE WHEN y = 0 THEN 0 ELSE 1 END) OVER (PARTITION BY agency, sku ORDER BY d ROWS UNBOUNDED PRECEDING) AS grp
  FROM panel
)
, streaks AS (
  SELECT agency, sku, CAST(max(nz) AS BIGINT) AS max_zero_streak
  FROM (SELECT agency, sku, grp, count(*) FILTER (WHERE y = 0) AS nz FROM runs GROUP BY agency, sku, grp)
  GROUP BY agency, sku
)
, gaps AS (
  SELECT d AS date, prev AS prev_date, CAST(datediff('day', prev, d) AS INTEGER) AS gap_days
  FROM (SELECT d, lag(d) OVER (ORDER BY d) AS prev FROM (SELECT DISTINCT d FROM panel))
  WHERE prev IS NOT NULL
)
, spikes AS (
  SELECT s.agency, s.sku,
         CASE WHEN ok THEN q3 - q1 END AS iqr,
         CASE WHEN ok THEN q3 + 3 * (q3 - q1) END AS thresh,
         CAST(CASE WHEN ok AND q3 - q1 > 0 THEN
              (SELECT count(*) FROM panel p WHERE p.agency = s.agency AND p.sku = s.sku AND p.y > s.q3 + 3 * (s.q3 - s.q1))
              ELSE 0 END AS BIGINT) AS n_spikes,
         CASE WHEN ok THEN mx END AS max,
         CASE WHEN ok THEN med END AS median
  FROM (SELECT agency, sku, count(y) = count(*) AS ok, quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.5) AS med,
               quantile_cont(y, 0.75) AS q3, max(y) AS mx
        FROM panel GROUP BY agency, sku) s
)
, totals AS (SELECT agency, sku, coalesce(sum(y), 0) AS total FROM panel GROUP BY agency, sku)
, measures AS (
  SELECT 'volume' AS measure, y AS value FROM panel
  UNION ALL SELECT 'series_length', CAST(len AS DOUBLE) FROM lens
  UNION ALL SELECT 'n_missing_months', CAST(n_missing_months AS DOUBLE) FROM miss
  UNION ALL SELECT 'zero_rate', zero_rate FROM zrate
  UNION ALL SELECT 'max_zero_streak', CAST(max_zero_streak AS DOUBLE) FROM streaks
  UNION ALL SELECT 'gap_days', CAST(gap_days AS DOUBLE) FROM gaps
)
"""

TARGET_SHAPE_SQL = """
SELECT (SELECT avg(power(y - m, 3)) / power(avg(power(y - m, 2)), 1.5)
        FROM panel, (SELECT avg(y) AS m FROM panel) WHERE y IS NOT NULL) AS skewness,
       count(*) FILTER (WHERE y = 0) / count(*) AS zero_rate
FROM panel
"""

SERIES_ZERO_RATE_SQL = EXPLORE_SQL + "SELECT * FROM zrate"
MISSING_MONTHS_SQL = EXPLORE_SQL + "SELECT * FROM miss"
ZERO_STREAKS_SQL = EXPLORE_SQL + """
SELECT agency, sku, max_zero_streak, max_zero_streak >= 12 AS dormant_12, max_zero_streak >= 24 AS dormant_24 FROM streaks
"""
DATE_GAPS_SQL = EXPLORE_SQL + "SELECT * FROM gaps"
SPIKE_STATS_SQL = EXPLORE_SQL + "SELECT * FROM spikes"
TOP_SPIKY_SERIES_SQL = EXPLORE_SQL + """
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY n_spikes DESC, max DESC NULLS LAST, agency, sku) AS INTEGER) AS rank
  FROM spikes) WHERE rank <= 10
"""
SERIES_LENGTH_SQL = EXPLORE_SQL + """
SELECT CAST(t AS INTEGER) AS threshold, count(*) FILTER (WHERE len < t) AS n_series,
       count(*) FILTER (WHERE len < t) / count(*) AS share
FROM lens, (SELECT unnest([4, 8, 12]) AS t) GROUP BY t
"""
MONTHLY_TREND_SQL = "SELECT d AS date, coalesce(sum(y), 0) AS total_volume, avg(y) AS mean_volume FROM panel GROUP BY d"
MONTH_SEASONALITY_SQL = "SELECT CAST(month(d) AS INTEGER) AS month, avg(y) AS mean_volume FROM panel GROUP BY month(d)"
SEASON_TOTALS_SQL = """
, seasons AS (
  SELECT * FROM (VALUES ('winter', 1, [12, 1, 2]), ('spring', 2, [3, 4, 5]), ('summer', 3, [6, 7, 8]),
                        ('fall', 4, [9, 10, 11])) t(season, season_order, months)
)
SELECT season, CAST(season_order AS INTEGER) AS season_order,
       coalesce((SELECT sum(y) FROM panel WHERE list_contains(months, month(d))), 0) AS total_volume
FROM seasons
"""
TOP_SERIES_SQL = EXPLORE_SQL + """
, ranked AS (SELECT agency, sku, CAST(row_number() OVER (ORDER BY total DESC, agency, sku) AS INTEGER) AS rank FROM totals)
SELECT p.agency, p.sku, p.d AS date, p.y AS volume, r.rank FROM panel p JOIN ranked r USING (agency, sku) WHERE r.rank <= 6
"""
TOP_SKU_STORES_SQL = """
, focus AS (SELECT sku FROM panel GROUP BY sku ORDER BY coalesce(sum(y), 0) DESC, sku LIMIT 1)
, stores AS (
  SELECT agency, sku, CAST(row_number() OVER (ORDER BY coalesce(sum(y), 0) DESC, agency) AS INTEGER) AS store_rank
  FROM panel WHERE sku = (SELECT sku FROM focus) GROUP BY agency, sku
)
SELECT p.agency, p.sku, p.d AS date, p.y AS volume, s.store_rank
FROM panel p JOIN stores s USING (agency, sku) WHERE s.store_rank <= 5
"""
DISTRIBUTION_SUMMARY_SQL = EXPLORE_SQL + """
SELECT measure, count(value) AS count, avg(value) AS mean,
       CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS std, min(value) AS min,
       quantile_cont(value, 0.01) AS p1, quantile_cont(value, 0.05) AS p5, quantile_cont(value, 0.10) AS p10,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.50) AS p50, quantile_cont(value, 0.75) AS p75,
       quantile_cont(value, 0.90) AS p90, quantile_cont(value, 0.95) AS p95, quantile_cont(value, 0.99) AS p99,
       max(value) AS max
FROM measures WHERE value IS NOT NULL GROUP BY measure
"""
HISTOGRAM_SQL = EXPLORE_SQL + """
, vals AS (
  SELECT 'series_length' AS measure, CAST(len AS DOUBLE) AS v FROM lens
  UNION ALL SELECT 'log1p_volume', ln(1 + y) FROM panel WHERE y IS NOT NULL AND y > -1
)
, nb AS (SELECT * FROM (VALUES ('series_length', 20), ('log1p_volume', 60)) t(measure, n))
, rng AS (
  SELECT measure, n, CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
         CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
  FROM vals JOIN nb USING (measure) GROUP BY measure, n
)
, grid AS (SELECT measure, n, lo, (hi - lo) / n AS w, unnest(range(1, n + 1)) AS bin FROM rng)
SELECT g.measure, CAST(g.bin AS INTEGER) AS bin, g.lo + (g.bin - 1) * g.w AS lower, g.lo + g.bin * g.w AS upper,
       (SELECT count(*) FROM vals v WHERE v.measure = g.measure AND v.v >= g.lo + (g.bin - 1) * g.w
          AND (g.bin = g.n OR v.v < g.lo + g.bin * g.w)) AS count
FROM grid g
"""
