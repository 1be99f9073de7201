import pytest

from monthcast.operators import features as FE
from monthcast.plans import feature_jobs as J
from tests.oracle import assert_same, duck

KEY = ("agency", "sku", "date")
SUBSETS = {
    "calendar_features": "month_sin, month_cos, quarter",
    "time_index": "time_idx",
    "target_lags": "lag_1, lag_2, lag_3, lag_4, lag_6, lag_12",
    "rolling_mean": "roll_mean_3, roll_mean_6, roll_mean_12",
    "rolling_std": "roll_std_3, roll_std_6, roll_std_12",
    "zero_lag_flag": "is_zero_lag1",
    "zero_count": "zeros_last_3",
    "nonzero_rate": "nonzero_rate_12",
    "time_since_last_sale": "time_since_last_sale",
    "price_lag": "price_lag1",
    "price_rolling_mean": "price_roll_mean_3",
    "clip_discount": "discount_in_percent",
    "discount_flag": "has_discount_lag1",
    "discount_rolling_mean": "discount_roll_mean_3",
    "horizon_targets": "y_h1, y_h2, y_h3, y_h4",
}

OTHER = {
    "build_features": (FE.BUILD_FEATURES_SQL, KEY),
    "origin_features": (FE.ORIGIN_FEATURES_SQL, KEY),
    "drop_incomplete": (FE.DROP_INCOMPLETE_SQL, KEY),
    "series_profile": (FE.FEATURES_SQL + "SELECT * FROM full_profile", ("agency", "sku")),
    "series_age": (FE.FEATURES_SQL + "SELECT agency, sku, series_age_train FROM full_profile", ("agency", "sku")),
    "apply_profile": (
        FE.FEATURES_SQL
        + "SELECT agency, sku, d AS date, series_mean_train, series_std_train, series_nonzero_rate_train,"
        " series_age_train FROM panel LEFT JOIN profile USING (agency, sku)",
        KEY,
    ),
    "profile_parquet": (FE.FEATURES_SQL + "SELECT * FROM profile", ("agency", "sku")),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SUBSETS))
def test_per_row_feature_matches_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    assert_same(getattr(J, name)(spark, data_dir), duck(data_dir, FE.feature_subset_sql(SUBSETS[name])), KEY)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(OTHER))
def test_feature_job_matches_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    sql, key = OTHER[name]
    assert_same(getattr(J, name)(spark, data_dir), duck(data_dir, sql), key)
