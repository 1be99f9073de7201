import datetime as dt
import random

import numpy as np
import pytest

from monthcast.operators.promotion import discount_effect
from monthcast.operators.reconcile import reconcile


def by_projection(series, store_of, stores, total, steps=60000):
    """The same minimum by projected gradient descent."""
    b, s = np.array(series), np.array(store_of)
    y, sb = b.copy(), np.array(stores)
    rate = 0.5 / (1 / (b.min() + 1) + len(b) / (sb.min() + 1) + len(b) / (total + 1))
    for _ in range(steps):
        sums = np.bincount(s, y, len(sb))
        y = np.maximum(0, y - rate * ((y - b) / (b + 1) + ((sums - sb) / (sb + 1))[s] + (y.sum() - total) / (total + 1)))
    return y


@pytest.mark.parametrize("total", [0.0, 3.0, 40.0, 400.0])
def test_reconciled_values_are_the_closest_that_add_up(spark, total):
    random.seed(int(total))
    store_of = [i % 4 for i in range(18)]
    base = [random.choice([0.0, 0.5, random.uniform(0, 12)]) for _ in store_of]
    stores = [0.0, 5.0, 60.0, 20.0]
    rows = spark.createDataFrame([(f"A{s}", f"S{i}", 1, b) for i, (s, b) in enumerate(zip(store_of, base))], "agency string, sku string, horizon int, y_base double")
    per_store = spark.createDataFrame([(f"A{i}", 1, b) for i, b in enumerate(stores)], "agency string, horizon int, y_base double")
    of_all = spark.createDataFrame([(1, total)], "horizon int, y_base double")
    out = reconcile(rows, per_store, of_all).collect()
    got = {r.sku: r.y_pred for r in out if r.level == "series"}
    want = by_projection(base, store_of, stores, total)
    assert [got[f"S{i}"] for i in range(18)] == pytest.approx(want.tolist(), abs=1e-5)
    sums = {r.agency: r.y_pred for r in out if r.level == "store"}
    for i in range(4):
        assert sums[f"A{i}"] == pytest.approx(sum(got[f"S{j}"] for j in range(18) if store_of[j] == i))
    assert next(r.y_pred for r in out if r.level == "total") == pytest.approx(sum(got.values()))


def test_promotion_effect_equals_a_regression_with_all_constants(spark):
    random.seed(1)
    rows, catalog = [], [("S0", "tea"), ("S1", "tea"), ("S2", "flat")]
    for a in range(9):
        for s in range(4):
            for m in range(24):
                if random.random() < 0.8:
                    x = 20.0 if s == 2 else random.choice([0.0, 5.0, 30.0, 130.0, -4.0])
                    clamped = min(100.0, max(0.0, x))
                    # a planted effect of 0.02 per point
                    volume = np.exp(a * 0.3 + s + m % 12 * 0.1 + 0.02 * clamped + random.gauss(0, 0.1)) if random.random() < 0.95 else 0.0
                    rows.append((f"A{a}", f"S{s}", dt.date(2020 + m // 12, m % 12 + 1, 1), float(volume), x))
    panel = spark.createDataFrame(rows, "agency string, sku string, date date, volume double, discount_in_percent double")
    got = {r.category: r for r in discount_effect(panel, spark.createDataFrame(catalog, "sku string, category string")).collect()}
    assert set(got) == {"tea", "flat", None}
    assert got["flat"].volume_ratio is None and got["flat"].std_error is None and got["flat"].n_rows > 100
    for category, skus in (("tea", ("S0", "S1")), (None, ("S3",))):
        own = [r for r in rows if r[1] in skus and r[3] > 0]
        series, months = sorted({r[:2] for r in own}), sorted({r[2] for r in own})
        design = np.zeros((len(own), 1 + len(series) + len(months)))
        for i, r in enumerate(own):
            design[i, [0, 1 + series.index(r[:2]), 1 + len(series) + months.index(r[2])]] = [min(100.0, max(0.0, r[4])), 1, 1]
        y = np.log([r[3] for r in own])
        slope = np.linalg.lstsq(design, y, rcond=None)[0]
        left = design[:, 0] - design[:, 1:] @ np.linalg.lstsq(design[:, 1:], design[:, 0], rcond=None)[0]
        error = y - design @ slope
        scores = [sum(left[i] * error[i] for i, r in enumerate(own) if r[:2] == s) for s in series]
        assert got[category].n_rows == len(own)
        assert got[category].volume_ratio == pytest.approx(np.exp(10 * slope[0])) and abs(slope[0] - 0.02) < 0.002
        assert got[category].std_error == pytest.approx(np.sqrt(np.sum(np.square(scores))) / (left @ left))
