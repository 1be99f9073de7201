"""Exploratory audit and data-quality jobs over a data folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.operators import baselines as BL
from monthcast.operators import clusters as CL
from monthcast.operators import explore as X
from monthcast.operators import metrics as MT
from monthcast.operators import quality as Q
from monthcast.operators.drift import covariate_drift as covariate_drift_of
from monthcast.plans.tables import DATES_ONLY, TARGET, feed, panel
from monthcast.session import ensure_checkpoint_dir, result_table, work_path, written_once
from monthcast.sources.feed import lenient_ingest as lenient
from monthcast.sources.panel import PANEL_VALUES, sales_panel


def _lenient(spark, data_dir) -> DataFrame:
    return lenient(feed(spark, data_dir))


def panel_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, distinct stores, products, series and dates, and date range of the loaded feed."""
    return X.panel_overview(_lenient(spark, data_dir))


def target_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.target_shape(panel(spark, data_dir, TARGET))


def series_zero_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.series_zero_rate(panel(spark, data_dir, TARGET))


def series_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many series are shorter than 4, 8 and 12 months."""
    return X.short_series(panel(spark, data_dir, DATES_ONLY))


def missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.missing_months(panel(spark, data_dir, DATES_ONLY))


def zero_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.zero_streaks(panel(spark, data_dir, TARGET))


def date_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.date_gaps(panel(spark, data_dir, DATES_ONLY))


def spike_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.spike_stats(panel(spark, data_dir, TARGET))


def top_spiky_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.top_spiky_series(X.spike_stats(panel(spark, data_dir, TARGET)))


def top_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.top_series(panel(spark, data_dir, TARGET))


def top_sku_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.top_sku_stores(panel(spark, data_dir, TARGET))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.monthly_trend(panel(spark, data_dir, TARGET))


def month_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.month_seasonality(panel(spark, data_dir, TARGET))


def season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.season_totals(panel(spark, data_dir, TARGET))


def _structure_measures(p: DataFrame) -> DataFrame:
    """(measure, value) rows for every measure the summary and histograms describe."""
    y = p.select(F.lit("volume").alias("measure"), F.col("volume").alias("value"))
    length = X.series_length(p).select(F.lit("series_length").alias("measure"), F.col("length").cast("double").alias("value"))
    missing = X.missing_months(p).select(F.lit("n_missing_months").alias("measure"), F.col("n_missing_months").cast("double").alias("value"))
    zr = X.series_zero_rate(p).select(F.lit("zero_rate").alias("measure"), F.col("zero_rate").alias("value"))
    streak = X.zero_streaks(p).select(F.lit("max_zero_streak").alias("measure"), F.col("max_zero_streak").cast("double").alias("value"))
    gaps = X.date_gaps(p).select(F.lit("gap_days").alias("measure"), F.col("gap_days").cast("double").alias("value"))
    return y.unionByName(length).unionByName(missing).unionByName(zr).unionByName(streak).unionByName(gaps)


def distribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, std, min, percentiles and max of volume and the series-structure measures.

    Six measures derive from the panel and the summary reads them twice, so
    the panel and the measure table are written once: the feed is
    deduplicated once.  Only the summary stays.
    """
    ensure_checkpoint_dir(spark)
    with written_once(panel(spark, data_dir, TARGET)) as p, written_once(_structure_measures(p)) as measures:
        return result_table(X.summary_stats(measures), "distribution_summary", data_dir)


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-bin histogram of series length and 60-bin histogram of log1p volume."""
    with written_once(panel(spark, data_dir, TARGET)) as p:
        return result_table(_histograms(p), "histogram", data_dir)


def _histograms(p: DataFrame) -> DataFrame:
    length = X.series_length(p).select(F.lit("series_length").alias("measure"), F.col("length").cast("double").alias("value"))
    y = F.col("volume")
    logv = p.where(y.isNotNull() & (y > -1)).select(F.lit("log1p_volume").alias("measure"), F.log1p(y).alias("value"))
    return X.histogram(length, "measure", "value", 20).unionByName(X.histogram(logv, "measure", "value", 60))


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.missing_values(_lenient(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.duplicate_keys(_lenient(spark, data_dir))


def bad_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.bad_dates(feed(spark, data_dir))


def negative_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.negative_values(_lenient(spark, data_dir).drop("loaded_at"))


def price_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.price_violations(_lenient(spark, data_dir))


def discount_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of discounts above 50 and 100 percent; up to five impossible rows are written as a table."""
    frame = _lenient(spark, data_dir)
    Q.discount_examples(frame).write.mode("overwrite").parquet(work_path(spark, "discount_violations", data_dir, "examples"))
    return Q.discount_violations(frame)


def covariate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far volumes, prices, discounts and temperatures of the last year moved from earlier ones."""
    ensure_checkpoint_dir(spark)
    with written_once(panel(spark, data_dir)) as p:
        return result_table(covariate_drift_of(p, PANEL_VALUES), "covariate_drift", data_dir)


def store_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores in up to five groups of similar yearly sales pattern, to plan models per group."""
    ensure_checkpoint_dir(spark)
    profiles = CL.yearly_profiles(panel(spark, data_dir, TARGET).where("volume >= 0"))
    return CL.store_clusters(profiles.checkpoint())


def _facts(section: str, one_row: DataFrame, metrics: dict[str, str]) -> DataFrame:
    """Unpivot chosen columns of a one-row frame into (section, metric, value)."""
    entries = [
        F.struct(F.lit(section).alias("section"), F.lit(m).alias("metric"), F.col(c).cast("double").alias("value"))
        for m, c in metrics.items()
    ]
    return one_row.select(F.inline(F.array(*entries)))


def audit_report(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """The whole exploratory audit of a feed, as a table of headline findings.

    The feed is read four times: for the keyed panel, the rows per key, the
    conditional counts and the examples.  Each is stored under ``out_dir``, and every view
    reads those tables and is written next to them.  The returned frame holds
    one row per headline number: section, metric, value.
    """
    ensure_checkpoint_dir(spark)

    def stored(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{out_dir}/{name}")
        return spark.read.parquet(f"{out_dir}/{name}")

    frame = lenient(raw)
    p = stored("panel", sales_panel(raw, values=("volume",)))
    keys = stored("key_counts", Q.key_counts(frame))
    counts = stored("column_counts", Q.column_counts(frame))
    spikes = stored("spike_stats", X.spike_stats(p))
    views = {
        "panel_overview": X.overview(keys, len(frame.columns)),
        "target_shape": X.target_shape(p),
        "series_zero_rate": X.series_zero_rate(p),
        "series_length": X.short_series(p),
        "missing_months": X.missing_months(p),
        "date_gaps": X.date_gaps(p),
        "zero_streaks": X.zero_streaks(p),
        "distribution_summary": X.summary_stats(_structure_measures(p).checkpoint()),
        "histogram": _histograms(p),
        "monthly_trend": X.monthly_trend(p),
        "month_seasonality": X.month_seasonality(p),
        "season_totals": X.season_totals(p),
        "top_series": X.top_series(p),
        "top_sku_stores": X.top_sku_stores(p),
        "top_spiky_series": X.top_spiky_series(spikes),
        "missing_values": Q.missing_values(frame, counts),
        "duplicate_keys": Q.duplicates(keys),
        "negative_values": Q.negative_values(frame, counts),
        "discount_examples": Q.discount_examples(frame),
        "baseline_scorecard": MT.scorecard(
            BL.baseline_forecasts(p), {"last_value": "pred_last_value", "seasonal_naive": "pred_seasonal_naive"}
        ),
    }
    read = {name: stored(name, df) for name, df in views.items()}

    streaks = read["zero_streaks"].agg(
        F.count_if(F.col("dormant_12")).alias("d12"), F.count_if(F.col("dormant_24")).alias("d24")
    )
    spiky = spikes.agg(
        F.count_if(F.col("n_spikes") > 0).alias("series"), F.coalesce(F.sum("n_spikes"), F.lit(0)).alias("points")
    )
    length = read["series_length"].groupBy().pivot("threshold", [4, 8, 12]).agg(F.first("n_series"))
    gaps = read["missing_months"].agg(
        F.count_if(F.col("n_missing_months") > 0).alias("n"),
        F.try_divide(F.count_if(F.col("n_missing_months") > 0), F.count(F.lit(1))).cast("double").alias("share"),
    )
    scores = read["baseline_scorecard"].groupBy().pivot("method", ["last_value", "seasonal_naive"]).agg(F.first("wape"))
    parts = [
        _facts("overview", read["panel_overview"], {
            "rows": "n_rows", "stores": "n_stores", "products": "n_products", "series": "n_series",
            "dates": "n_dates", "month_start_share": "month_start_share",
        }),
        _facts("series_structure", length, {"shorter_than_4": "4", "shorter_than_8": "8", "shorter_than_12": "12"}),
        _facts("series_structure", gaps, {"series_with_missing_months": "n", "share_with_missing_months": "share"}),
        _facts("target", read["target_shape"], {"skewness": "skewness", "zero_rate": "zero_rate"}),
        _facts("target", streaks, {"dormant_series_12": "d12", "dormant_series_24": "d24"}),
        _facts("target", spiky, {"series_with_spikes": "series", "spike_points": "points"}),
        _facts("quality", read["duplicate_keys"], {"duplicate_rows": "n_duplicate_rows", "duplicate_keys": "n_duplicate_keys"}),
        _facts("quality", counts, {
            "bad_dates": "null_date", "price_violations": "n_price_violations",
            "discount_above_50": "n_above_50", "discount_above_100": "n_above_100",
        }),
        _facts("baselines", scores, {"wape_last_value": "last_value", "wape_seasonal_naive": "seasonal_naive"}),
    ]
    return reduce(DataFrame.unionByName, parts)


def panel_audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overview, series structure, target shape, seasonality, top series, quality and baselines."""
    return audit_report(spark, feed(spark, data_dir), work_path(spark, "panel_audit_report", data_dir))
