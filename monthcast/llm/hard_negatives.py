"""Hard negatives: rows of another label that an anchor likes almost as much as its positives.

Vectors are stored in blocks, dimension by dimension.  For each anchor a block
is read in the order of the anchor's largest components.  After every few
dimensions the smallest and largest values of those still unread bound each
row's score, and rows that can no longer be among the answers are dropped.
What is left in the end has exact scores.

Blocks of anchors meet blocks of rows, so that no task holds all of either and
only a few best rows per anchor leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthcast.llm.common import checkpointed, shuffle_partitions

BLOCK_ROWS = 4096
BLOCK_ANCHORS = 512
#: Dimensions read between two looks at the bounds.
STEP = 8


class Block:
    """Rows stored by dimension, with the smallest and largest value of each."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, columns: np.ndarray):
        self.ids, self.labels, self.columns = ids, labels, columns
        self.low, self.high = columns.min(axis=1), columns.max(axis=1)
        self.largest = np.maximum(np.abs(self.low.astype(float)), np.abs(self.high.astype(float)))

    def scan(self, anchor: np.ndarray, rows: np.ndarray, keep) -> tuple[np.ndarray, np.ndarray]:
        """(rows, exact scores) of those that ``keep(lowest, highest possible score)`` leaves."""
        # Whole numbers of this size stay exact as doubles, which multiply faster.
        exact = float(np.abs(anchor.astype(float)) @ self.largest) < 2**45
        kind = np.float64 if exact else np.int64
        order = np.argsort(-np.abs(anchor), kind="stable")
        q = anchor[order].astype(kind)
        ends = np.stack([q * self.low[order].astype(kind), q * self.high[order].astype(kind)])
        least, most = (np.concatenate([np.cumsum(e[::-1])[::-1], np.zeros(1, kind)]) for e in (ends.min(axis=0), ends.max(axis=0)))
        scores = np.zeros(len(rows), kind)
        for at in range(0, len(q), STEP):
            if not len(rows):
                break
            scores = scores + q[at : at + STEP] @ self.columns[np.ix_(order[at : at + STEP], rows)].astype(kind)
            now = min(at + STEP, len(q))
            left = keep(scores + least[now], scores + most[now])
            rows, scores = rows[left], scores[left]
        return rows, scores.astype(np.int64)


def _kth(values: np.ndarray, k: int):
    """The k-th largest value; None if there are fewer."""
    return np.partition(values, len(values) - k)[len(values) - k] if len(values) >= k else None


class Best:
    """The best ``k`` (score, id) met so far: higher scores first, ties by smaller id."""

    def __init__(self, k: int):
        self.k, self.rows = k, []

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        if len(scores) > self.k:
            first = np.lexsort((ids, -scores))[: self.k]
            scores, ids = scores[first], ids[first]
        self.rows = sorted([*self.rows, *((-s, i) for s, i in zip(scores.tolist(), ids.tolist(), strict=True))])[: self.k]

    @property
    def bar(self):
        """A score below this one no longer counts."""
        return -self.rows[-1][0] if len(self.rows) == self.k else -np.inf


def _positives(block: Block, anchor: dict, best: dict[int, Best], k: int) -> None:
    """Add the block's best rows of the anchor's label."""
    own = best.setdefault(0, Best(k))

    def keep(low, high):
        bar = _kth(low, k)
        return high >= (own.bar if bar is None else max(bar, own.bar))

    rows = np.flatnonzero((block.labels == anchor["label"]) & (block.ids != anchor["id"]))
    rows, scores = block.scan(anchor["vector"], rows, keep)
    own.add(scores, block.ids[rows])


def _negatives(block: Block, anchor: dict, best: dict[int, Best], k: int, share: tuple[int, int]) -> None:
    """Add, for each score of a positive, the block's best rows of other labels within its window."""
    tops = {p: best.setdefault(p, Best(k)) for p in set(anchor["positives"]) if p >= 0}
    part, whole = share

    def keep(low, high):
        left = np.zeros(len(low), bool)
        for p, own in tops.items():
            inside = (high <= p) & (whole * low >= part * p)
            bar = _kth(low[inside], k)
            left |= (low <= p) & (whole * high >= part * p) & (high >= (own.bar if bar is None else max(bar, own.bar)))
        return left

    rows, scores = block.scan(anchor["vector"], np.flatnonzero(block.labels != anchor["label"]), keep)
    for p, own in tops.items():
        fits = (scores <= p) & (whole * scores >= part * p)
        own.add(scores[fits], block.ids[rows[fits]])


def _stored(rows: DataFrame, dimensions: int) -> DataFrame:
    """The rows of each task, dimension by dimension, in blocks."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number, held, size = TaskContext.get().partitionId(), 0, [], 0
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                piece = batch.slice(at, BLOCK_ROWS)
                if size + len(piece) > BLOCK_ROWS:
                    yield block(held, (task << 32) + number)
                    held, size, number = [], 0, number + 1
                held.append(piece)
                size += len(piece)
        if held:
            yield block(held, (task << 32) + number)

    def block(held: list, number: int) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        ids, labels = (table.column(n).to_numpy().astype(np.int64) for n in ("id", "label"))
        columns = _matrix(table.column("vector").combine_chunks(), dimensions).T
        small = next(k for k in ("<i2", "<i4", "<i8") if k == "<i8" or (len(columns) == 0 or np.abs(columns).max() <= np.iinfo(k).max))
        values = [number, ids.tobytes(), labels.tobytes(), small, np.ascontiguousarray(columns, small).tobytes()]
        return pa.RecordBatch.from_arrays([pa.array([v]) for v in values], ["block", "ids", "labels", "kind", "columns"])

    return rows.mapInArrow(pack, "block long, ids binary, labels binary, kind string, columns binary")


def _matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """One row per vector; shorter ones end in zeros."""
    lengths = vectors.value_lengths().to_numpy()
    out = np.zeros((len(lengths), dimensions), np.int64)
    out[np.arange(dimensions) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


def _best(anchors: DataFrame, blocks: DataFrame, lanes: int, dimensions: int, k: int, add) -> DataFrame:
    """(anchor_id, window, id, score): for each anchor and window, its best ``k`` rows of all blocks."""
    groups = anchors.count() // BLOCK_ANCHORS + 1
    packed = anchors.groupBy(F.pmod(F.xxhash64("id"), F.lit(groups)).alias("group")).agg(
        F.collect_list(F.struct("id", "label", "vector", "positives")).alias("anchors")
    )
    everywhere = packed.withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1)))).hint("merge")
    met = everywhere.join(blocks.withColumn("lane", F.pmod(F.xxhash64("block"), F.lit(lanes)).cast("int")), "lane")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, people, best = None, [], []
        for batch in batches:
            for i in range(len(batch)):
                row = {n: batch.column(n)[i] for n in batch.schema.names}
                own = row["lane"].as_py(), row["group"].as_py()
                if own != now:  # the blocks of a lane follow each other for each group of anchors
                    yield from answers(people, best)
                    values = row["anchors"].values
                    vectors = _matrix(values.field("vector"), dimensions)
                    plain = zip(*(values.field(n).to_pylist() for n in ("id", "label", "positives")), vectors, strict=True)
                    people = [dict(zip(("id", "label", "positives", "vector"), p, strict=True)) for p in plain]
                    now, best = own, [{} for _ in people]
                ids, labels = (np.frombuffer(row[n].as_py(), np.int64) for n in ("ids", "labels"))
                columns = np.frombuffer(row["columns"].as_py(), row["kind"].as_py()).reshape(dimensions, len(ids))
                block = Block(ids, labels, columns)
                for anchor, top in zip(people, best, strict=True):
                    add(block, anchor, top, k)
        yield from answers(people, best)

    def answers(people: list, best: list) -> Iterator[pa.RecordBatch]:
        rows = [(a["id"], w, i, -s) for a, tops in zip(people, best, strict=True) for w, top in tops.items() for s, i in top.rows]
        if rows:
            columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["anchor_id", "window", "id", "score"])

    found = met.mapInArrow(scan, "anchor_id long, window long, id long, score long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, share: tuple[int, int] = (80, 100)) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for rows of (id, label, vector).

    Scores are inner products of whole-number vectors; a hundred times a score must fit 64 bits;
    shorter vectors count as ending in zeros.  An anchor's positives are the
    best other rows of its label.  For each, the negatives are the best rows of
    other labels that score at least ``share`` (a fraction) of the positive and
    no more than it.  Ties go to the smaller id.  Rows with a NULL id, label,
    vector or component take no part.  Ids must be unique.
    """
    whole = F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", F.isnull)
    typed = rows.where(whole).select(
        F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<long>"), is_anchor.alias("is_anchor")
    )
    kept = checkpointed(typed)
    dimensions = kept.agg(F.max(F.size("vector"))).first()[0] or 0
    blocks = checkpointed(_stored(kept.select("id", "label", "vector"), dimensions))
    lanes = max(1, min(shuffle_partitions(rows.sparkSession), blocks.count()))
    anchors = kept.where("is_anchor").withColumn("positives", F.array().cast("array<long>"))
    liked = checkpointed(_best(anchors, blocks, lanes, dimensions, positives, _positives))
    scores = liked.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("score").alias("positives"))
    asked = anchors.drop("positives").join(scores, "id")

    def add(block: Block, anchor: dict, best: dict[int, Best], k: int) -> None:
        _negatives(block, anchor, best, k, share)

    found = _best(asked, blocks, lanes, dimensions, negatives, add)
    pairs = liked.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("window"))
    return pairs.join(found, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), F.col("window").alias("positive_score"), F.col("score").alias("negative_score")
    )
