"""The corpus pipeline on a small folder."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_pipeline_keeps_documents_and_columns(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(folder + "/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns, name
    out = corpus_pipeline.run(spark, folder)
    assert out.count() > 0 and out.where(~F.col("intact")).count() == 0


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PLAIN = "The river walks slowly past the green house and the old stone bridge of number "
STAGES = dict(corpus_pipeline.STAGES)


def rows(spark, lang="en"):
    texts = [None, "", " ", *[PLAIN * (i + 1) + str(i) for i in range(12)], "other words stand here, none of them repeated"]
    own = [(i, t, lang, "ab"[i % 2], len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame([*own, own[-1], own[0]], SCHEMA)


@pytest.mark.parametrize("name", STAGES)
def test_stage_takes_null_empty_and_repeated_rows(spark, data_root, name):
    docs = rows(spark)
    after = STAGES[name](spark, docs, data_root)
    assert 0 < after.count() <= 2 * docs.count()
    assert STAGES[name](spark, docs.limit(0), data_root).count() == 0


def test_documents_without_any_label_pass(spark, data_root):
    docs = rows(spark, lang=None)
    assert STAGES["language ID"](spark, docs, data_root).count() == docs.count()


def test_repeated_rows_are_kept_once(spark, data_root):
    kept = [r.doc_id for r in STAGES["SimHash near-dedup"](spark, rows(spark), data_root).collect()]
    assert len(kept) == len(set(kept)) and {0, 15} <= set(kept)
