"""Column expressions shared by the operators (all built-in Spark functions)."""

from monthcast.functions.dates import iso_date, is_month_start
from monthcast.functions.values import clamp, expm1_floor, log1p_checked, nan_to_null, safe_feature_name

__all__ = [
    "iso_date",
    "is_month_start",
    "clamp",
    "expm1_floor",
    "log1p_checked",
    "nan_to_null",
    "safe_feature_name",
]
