"""Strict and lenient typing of the raw feed, on frames built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from monthcast.sources import feed as FD

# Made-up feed rows for these tests; some carry deliberately malformed dates.
ROW = (1, "A1", "S1", "2020-01-01", 5.0, 10.0, 9.0, 10.0, 20.0, dt.datetime(2020, 2, 1))


def _feed(spark, rows):
    return spark.createDataFrame(rows, FD.FEED_SCHEMA)


def test_prepare_panel_types_clean_rows(spark):
    rows = [ROW, (2, "A1", "S1", " 2020-02-01 ", float("nan"), 10.0, 9.0, 10.0, None, dt.datetime(2020, 3, 1)),
            (3, "A1", "S1", None, 1.0, 10.0, 9.0, 10.0, 20.0, dt.datetime(2020, 3, 1))]
    out = FD.prepare_panel(_feed(spark, rows)).orderBy("row_idx").collect()
    assert [r.date for r in out] == [dt.date(2020, 1, 1), dt.date(2020, 2, 1), None]
    assert out[1].volume is None


def test_prepare_panel_fails_on_bad_dates_even_when_counting(spark):
    rows = [ROW, (2, "A1", "S1", "2019-02-31", 1.0, 1.0, 1.0, 0.0, 1.0, dt.datetime(2020, 3, 1))]
    with pytest.raises(Exception, match="unparseable date"):
        FD.prepare_panel(_feed(spark, rows)).count()


def test_missing_columns_are_all_named(spark):
    df = _feed(spark, [ROW]).drop("date", "volume")
    with pytest.raises(ValueError, match="date, volume"):
        FD.prepare_panel(df)


def test_null_ids_fail(spark):
    rows = [ROW, (2, None, "S1", "2020-01-01", 1.0, 1.0, 1.0, 0.0, 1.0, dt.datetime(2020, 3, 1))]
    with pytest.raises(Exception, match="null id"):
        FD.lenient_ingest(_feed(spark, rows)).count()


def test_clean_sales_sets_missing_volume_to_zero(spark):
    rows = [ROW, (2, "A1", "S1", "2020-02-01", None, 1.0, 1.0, 0.0, 1.0, dt.datetime(2020, 3, 1)),
            (3, "A1", "S1", "2020-03-01", float("nan"), 1.0, 1.0, 0.0, 1.0, dt.datetime(2020, 4, 1)),
            (4, "A1", "S1", "2020-04-01", -2.0, 1.0, 1.0, 0.0, 1.0, dt.datetime(2020, 5, 1))]
    vols = [r.volume for r in FD.clean_sales(_feed(spark, rows)).orderBy("row_idx").collect()]
    assert vols == [5.0, 0.0, 0.0, -2.0]


def test_lenient_dates(spark):
    texts = ["2020-01-01", " 2020-01-01", "NA", "", None, "01/01/2020", "2020-02-30", "2020-03-17", "2020-1-1"]
    rows = [(i, "A", "S", t, 1.0, 1.0, 1.0, 0.0, 1.0, dt.datetime(2020, 1, 1)) for i, t in enumerate(texts)]
    out = [r.date for r in FD.lenient_ingest(_feed(spark, rows)).orderBy(F.col("volume")).collect()]
    assert sorted(out, key=lambda d: (d is None, d)) == sorted(
        [dt.date(2020, 1, 1), dt.date(2020, 1, 1), dt.date(2020, 3, 17)] + [None] * 6, key=lambda d: (d is None, d)
    )
