import pytest

from monthcast.operators import drift as D
from monthcast.operators import explore as X
from monthcast.operators import quality as Q
from monthcast.plans import explore_jobs as J
from tests.oracle import assert_same, duck

SERIES = ("agency", "sku")
CASES = {
    "target_shape": (X.TARGET_SHAPE_SQL, None),
    "series_zero_rate": (X.SERIES_ZERO_RATE_SQL, SERIES),
    "missing_months": (X.MISSING_MONTHS_SQL, SERIES),
    "zero_streaks": (X.ZERO_STREAKS_SQL, SERIES),
    "date_gaps": (X.DATE_GAPS_SQL, ("date",)),
    "spike_stats": (X.SPIKE_STATS_SQL, SERIES),
    "top_spiky_series": (X.TOP_SPIKY_SERIES_SQL, SERIES),
    "series_length": (X.SERIES_LENGTH_SQL, ("threshold",)),
    "monthly_trend": (X.MONTHLY_TREND_SQL, ("date",)),
    "month_seasonality": (X.MONTH_SEASONALITY_SQL, ("month",)),
    "season_totals": (X.SEASON_TOTALS_SQL, ("season",)),
    "top_series": (X.TOP_SERIES_SQL, ("agency", "sku", "date")),
    "top_sku_stores": (X.TOP_SKU_STORES_SQL, ("agency", "sku", "date")),
    "distribution_summary": (X.DISTRIBUTION_SUMMARY_SQL, ("measure",)),
    "histogram": (X.HISTOGRAM_SQL, ("measure", "bin")),
    "panel_overview": (Q.PANEL_OVERVIEW_SQL, None),
    "missing_values": (Q.MISSING_VALUES_SQL, ("column_name",)),
    "negative_values": (Q.NEGATIVE_VALUES_SQL, ("column_name",)),
    "duplicate_keys": (Q.DUPLICATE_KEYS_SQL, None),
    "bad_dates": (Q.BAD_DATES_SQL, None),
    "price_violations": (Q.PRICE_VIOLATIONS_SQL, None),
    "covariate_drift": (D.COVARIATE_DRIFT_SQL, ("column_name",)),
    "discount_violations": (Q.DISCOUNT_VIOLATIONS_SQL, None),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    sql, key = CASES[name]
    assert_same(getattr(J, name)(spark, data_dir), duck(data_dir, sql), key)
