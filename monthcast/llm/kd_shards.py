"""Sharding by a k-d tree: shards of near-equal bytes that hold alike documents.

A node of the tree covers a box of metadata.  It is cut at the weighted median
of its widest dimension, again and again, until a leaf holds the target bytes.
Dimensions are measured in ranks, so any sortable column can be one, and ties
(say, a source that holds a third of all rows) can still be cut anywhere.

The medians come from two histogram passes per level over narrow rows of ids,
bytes and ranks.  Only one row per node reaches the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthcast.llm.common import with_rank

BINS = 2048


def _per_node(values: list, node: str = "_node") -> Column:
    return F.get(F.array(*[F.lit(v).cast("long") for v in values]), F.col(node))


def _inside(nodes: list) -> Column:
    """The number of the node whose box holds the row."""
    out = F
    for number, (_, _, box) in enumerate(nodes[:-1]):
        held = F.lit(True)
        for i, (a, b) in box.items():
            held = held & (F.lit(True) if a is None else F.col(f"_rank{i}") >= a)
            held = held & (F.lit(True) if b is None else F.col(f"_rank{i}") < b)
        out = out.when(held, number)
    return F.lit(0) if out is F else out.otherwise(len(nodes) - 1)


def _crossing(rows: DataFrame, low: list, width: list, want: list) -> dict:
    """Per node, the histogram bin in which the running bytes reach ``want``: (bin, bytes before it, bytes in it)."""
    span = F.col("_at") - _per_node(low)
    hist = (
        rows.where((span >= 0) & (span < _per_node(width) * BINS))
        .groupBy("_node", F.floor(span / _per_node(width)).alias("_bin"))
        .agg(F.sum("_bytes").alias("_sum"))
    )
    running = Window.partitionBy("_node").orderBy("_bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = (
        hist.withColumn("_end", F.sum("_sum").over(running))
        .where(F.col("_end") >= _per_node(want))
        .groupBy("_node")
        .agg(F.min(F.struct("_bin", "_end", "_sum")).alias("hit"))
        .collect()
    )
    return {r["_node"]: (r["hit"]["_bin"], r["hit"]["_end"] - r["hit"]["_sum"], r["hit"]["_sum"]) for r in found}


def _cuts(rows: DataFrame, low: list, high: list, want: list) -> list:
    """Per node, the rank from which documents go right, so that about ``want`` bytes stay left."""
    width = [max(1, math.ceil((b - a + 1) / BINS)) for a, b in zip(low, high, strict=True)]
    start, need, before = list(low), list(want), [0] * len(low)
    while True:
        hits = _crossing(rows, start, width, need)
        for node, (b, before_bin, inside) in hits.items():
            start[node] += b * width[node]
            need[node] -= before_bin
            before[node] = inside
        if max(width) == 1:
            break
        width = [max(1, math.ceil(w / BINS)) for w in width]
    # The document at the crossing goes to the side that it leaves more even.
    return [s + 1 if need[i] > before[i] / 2 else s for i, s in enumerate(start)]


def kd_shards(df: DataFrame, size: str, dimensions: dict, shards: int | None = None, target_bytes: int | None = None) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless in the shard) to ``df``.

    ``dimensions`` maps a name to the columns that order it; end each with an
    id so that ties can be cut.  Give the number of ``shards``, or
    ``target_bytes`` for a leaf.  NULLs sort first.  An empty table gives none.
    Keep ``df`` narrow: it is sorted once per dimension.
    """
    rows = df.withColumn("_bytes", F.col(size).cast("long"))
    for i, order in enumerate(dimensions.values()):
        rows = with_rank(rows, list(order), f"_rank{i}")
    if shards is None:
        total = rows.agg(F.sum("_bytes")).first()[0] or 0
        shards = max(1, math.ceil(total / target_bytes))
    n = len(dimensions)
    nodes = [(0, shards, {})]  # first shard, number of shards, and the box as {dimension: (from, to)}
    while max(k for _, k, _ in nodes) > 1:
        bounds = [f(f"_rank{i}").alias(f"{name}{i}") for i in range(n) for name, f in (("lo", F.min), ("hi", F.max))]
        placed = rows.withColumn("_node", _inside(nodes))
        seen = {r["_node"]: r for r in placed.groupBy("_node").agg(F.sum("_bytes").alias("bytes"), *bounds).collect()}
        axis, low, high, want = [], [], [], []
        for node, (_, k, _) in enumerate(nodes):
            r = seen.get(node)
            widest = max(range(n), key=lambda i: r[f"hi{i}"] - r[f"lo{i}"]) if r else 0
            axis.append(widest)
            low.append(r[f"lo{widest}"] if r else 0)
            high.append(r[f"hi{widest}"] if r else 0)
            want.append(max(1, round(r["bytes"] * (k // 2) / k)) if r else 1)
        ranks = F.array(*[F.col(f"_rank{i}") for i in range(n)])
        cuts = _cuts(placed.withColumn("_at", F.get(ranks, _per_node(axis).cast("int"))), low, high, want)
        children = []
        for (first, k, box), i, cut in zip(nodes, axis, cuts, strict=True):
            if k == 1:
                children.append((first, k, box))
                continue
            a, b = box.get(i, (None, None))
            children += [(first, k // 2, {**box, i: (a, cut)}), (first + k // 2, k - k // 2, {**box, i: (cut, b)})]
        nodes = children

    placed = rows.withColumn("_node", _inside(nodes)).withColumn("shard", _per_node([first for first, _, _ in nodes]).cast("int"))
    numbered = with_rank(placed, ["shard", *next(iter(dimensions.values()))], "_all")
    counts = {r["shard"]: r["count"] for r in numbered.groupBy("shard").count().collect()}
    starts = [sum(counts.get(j, 0) for j in range(i)) for i in range(shards)]
    return numbered.withColumn("slot", F.col("_all") - _per_node(starts, "shard")).select(*df.columns, "shard", "slot")
