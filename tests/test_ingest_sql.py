import pytest
from pyspark.sql import functions as F

from monthcast.operators import assortment as A
from monthcast.plans import  ingest_jobs
from monthcast.plans.tables import feed
from monthcast.session import work_path
from monthcast.sources import feed as FD
from tests.oracle import assert_same, duck

KEY = ("agency", "sku", "date")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quarantine_splits_the_feed(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = ingest_jobs.quarantine_feed(spark, data_dir)
    want = duck(data_dir, FD.QUARANTINE_SQL)
    want["reasons"] = want["reasons"].map(",".join)
    assert_same(got.withColumn("reasons", F.concat_ws(",", "reasons")), want, ("row_idx",))
    root = work_path(spark, "quarantine_feed", data_dir)
    n_records = feed(spark, data_dir).select("row_idx").distinct().count()
    assert spark.read.parquet(f"{root}/records/accepted=true").count() + len(want) == n_records
    reasons = {r.reason: r.n_records for r in spark.read.parquet(f"{root}/reasons").collect()}
    assert reasons == want["reasons"].str.split(",").explode().value_counts().to_dict()


def test_typed_feed_has_fixed_types_and_names_missing_columns(spark, sf0001):
    raw = feed(spark, sf0001)
    narrow = raw.withColumn("row_idx", F.col("row_idx").cast("int")).withColumn("volume", F.col("volume").cast("float"))
    assert FD.panel_ingest_frame(narrow).schema["row_idx"].dataType.simpleString() == "bigint"
    assert FD.panel_ingest_frame(narrow).schema["volume"].dataType.simpleString() == "double"
    with pytest.raises(ValueError, match="avg_max_temp, loaded_at"):
        FD.panel_ingest_frame(raw.drop("avg_max_temp", "loaded_at"))
