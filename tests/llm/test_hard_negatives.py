"""Hard negatives of random vectors, against all inner products."""

import math
import random

import pytest

from monthcast.llm import hard_negatives, jobs

SCHEMA = "vec_id long, embedding array<float>, label int, id string"


def by_hand(rows):
    kept = {}
    for i, vector, label, _ in rows:
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            kept[i] = ((label + 1) % 10 if i % 7 == 0 else label, [math.floor(256 * x) for x in vector])
    want = set()
    for a, (label, q) in kept.items():
        if a % 100:
            continue
        scored = sorted((-sum(x * y for x, y in zip(q, v)), i) for i, (_, v) in kept.items() if i != a)
        for p, positive in [r for r in scored if kept[r[1]][0] == label][:5]:
            fits = [r for r in scored if kept[r[1]][0] != label and 80 * -p <= 100 * -r[0] <= 100 * -p][:5]
            want.update((a, positive, n, i, -p, -s) for n, (s, i) in enumerate(fits, 1))
    return want


def vectors(n, dimensions, seed):
    random.seed(seed)
    # float32 values, so that rounding down agrees
    value = lambda: random.randrange(-60, 60) / 128
    rows = [[i, [value() for _ in range(dimensions)], random.randrange(10) if i % 3 else 4, "x"] for i in range(n)]
    for i in range(1, n // 3):
        rows[i][1] = list(rows[random.randrange(n)][1])  # repeated vectors, so ties
    return rows


@pytest.mark.parametrize("block", [64, 4096])
def test_equals_all_inner_products(spark, tmp_path, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    rows = vectors(900, 20, seed=block)
    rows[100][1], rows[5][1], rows[6][1], rows[7][2] = None, [None] * 20, [math.nan] * 20, None
    rows[8][1], rows[9][1], rows[200][1] = [math.inf] * 20, [0.5, 0.25], []
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(str(tmp_path / "embeddings.parquet"))
    found = jobs.mine_hard_negatives(spark, str(tmp_path))
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    got = [tuple(r) for r in found.collect()]
    want = by_hand([(i, v if v is None or len(v) == 20 else v + [0.0] * (20 - len(v)), *rest) for i, v, *rest in rows])
    assert len(got) == len(set(got)) > 50 and set(got) == want


def test_no_vectors(spark, tmp_path):
    spark.createDataFrame([(1, None, 1, "x")], SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert jobs.mine_hard_negatives(spark, str(tmp_path)).count() == 0
