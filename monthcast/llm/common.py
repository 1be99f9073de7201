"""Helpers shared by the text operators: reading documents, words, gapless numbering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.session import ensure_checkpoint_dir, ready

#: A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ready(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def word_count(text: Column) -> Column:
    """Number of words; NULL text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut the lineage in the shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_rank(df: DataFrame, order: list, name: str) -> DataFrame:
    """Number the rows 0, 1, 2... by ``order`` without meeting in one task.

    The rows are range-partitioned and sorted; each gets its place in its own
    partition plus the number of rows in the partitions before it.  That table
    of offsets has one row per partition, so it is safe to broadcast.
    """
    n = shuffle_partitions(df.sparkSession)
    placed = checkpointed(
        df.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id())
    )
    part = F.shiftright("_place", 33)
    sizes = placed.groupBy(part.alias("_part")).count().orderBy("_part").collect()
    starts, seen = {}, 0
    for row in sizes:
        starts[row["_part"]] = seen
        seen += row["count"]
    if not starts:
        return placed.withColumn(name, F.lit(0).cast("long")).drop("_place")
    offsets = F.array(*[F.lit(starts.get(i, 0)).cast("long") for i in range(max(starts) + 1)])
    within = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.withColumn(name, F.get(offsets, part.cast("int")) + within).drop("_place")
