"""Numeric cleaning, target transforms and feature-name sanitising."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL, so ``NaN > 0`` can never count as a sale."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def clamp(c, lo: float, hi: float) -> Column:
    """Clamp to [lo, hi]; NULL stays NULL (``least``/``greatest`` would skip it)."""
    c = _col(c)
    return F.when(c < F.lit(lo), F.lit(float(lo))).when(c > F.lit(hi), F.lit(float(hi))).otherwise(c)


def log1p_checked(c) -> Column:
    """ln(1 + y); raises on y <= -1, where the transform is not finite."""
    c = _col(c)
    return F.when(c <= -1, F.raise_error(F.lit("label at or below -1 cannot be log1p-transformed"))).otherwise(
        F.log1p(c)
    )


def expm1_floor(c, transform: str = "log1p") -> Column:
    """Back to volume units, floored at zero; NULL stays NULL."""
    c = _col(c)
    p = F.expm1(c) if transform == "log1p" else c
    return F.when(p < 0, F.lit(0.0)).otherwise(p)


# Characters a model-matrix column name may not contain.
_UNSAFE = re.compile(r"[\[\]{}:, ]")


def safe_feature_name(name: str) -> str:
    return _UNSAFE.sub("_", name)
