"""Bring each document together with the next one, in one shuffle.

Ids are dealt into blocks of consecutive ids.  Each block also gets a copy of
the document that follows its last one, so no other task is needed to see it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from monthcast.llm.common import checkpointed, shuffle_partitions

BLOCK_ROWS = 128
MAX_BLOCKS = 1 << 14


def with_following(docs: DataFrame, apply, schema: str) -> DataFrame:
    """``apply`` gets an iterator of (doc_id, text, next text) and yields rows of ``schema``.

    Documents go by descending id, NULL last, and the last is followed by the
    first.  NULL text is given as empty.  Equal ids go by text.
    """
    count = docs.count()
    blocks = min(MAX_BLOCKS, count // BLOCK_ROWS + 1)
    shares = [i / blocks for i in range(1, blocks)]
    bounds = docs.agg(F.percentile_approx("doc_id", shares, 16 * blocks)).first()[0] if shares else []

    @arrow_udf("int")
    def block_of(ids: pa.Array) -> pa.Array:
        known = ids.fill_null(-(2**63)).to_numpy(zero_copy_only=False)
        return pa.array(len(cuts) - np.searchsorted(cuts, known).astype(np.int32), pa.int32())

    cuts = np.unique(np.array(bounds or [], np.int64))
    key = F.struct(F.col("doc_id").isNotNull().alias("known"), F.col("doc_id").alias("id"))
    ids = docs.select("doc_id", block_of("doc_id").alias("block"))
    firsts = checkpointed(ids.groupBy("block").agg(F.max(key).alias("first")))
    # One row per block, so at most MAX_BLOCKS: small enough for one task, and to broadcast.
    order = Window.orderBy("block")
    wrap = Window.partitionBy()
    copies = (
        firsts.withColumn("to", F.coalesce(F.lag("block").over(order), F.max("block").over(wrap)))
        .groupBy(F.col("first.id").alias("_id"))
        .agg(F.collect_list("to").alias("to"))
    )
    own = F.array(F.struct(F.col("block").alias("block"), F.lit(False).alias("copy")))
    more = F.transform("to", lambda b: F.struct(b.alias("block"), F.lit(True).alias("copy")))
    placed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), block_of("doc_id").alias("block")).join(
        F.broadcast(copies), F.col("doc_id") == F.col("_id"), "left"
    )
    dealt = placed.select("doc_id", "text", F.explode(F.when(F.col("to").isNull(), own).otherwise(F.concat(own, more))).alias("at"))
    sorted_ = (
        dealt.select("doc_id", "text", "at.*")
        .repartition(shuffle_partitions(docs.sparkSession), "block")
        .sortWithinPartitions("block", "copy", F.col("doc_id").desc_nulls_last(), "text")
    )

    def pairs(batches):
        before = None
        for batch in batches:
            for doc_id, text, block, copy in zip(*(batch.column(n) for n in ("doc_id", "text", "block", "copy")), strict=True):
                row = doc_id.as_py(), text.as_py(), block.as_py(), copy.as_py()
                if before and not before[3] and before[2] == row[2]:
                    yield before[0], before[1], row[1]
                before = row

    return sorted_.mapInArrow(lambda batches: apply(pairs(batches)), schema)
