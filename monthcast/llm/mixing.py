"""Mixing sources to target weights by capped water-filling.

Each source gets a share of the budget in proportion to its weight, but never
more than a number of whole passes over it.  What a clamped source cannot use
goes to the others by weight, until every target is feasible.  A target is met
by whole repetitions of every document plus a seeded sample for the fractional
one; the sample ends inside one document, so each source meets its target to
the word.

The decision about a document needs only its own hash and its source's row of
the plan, so texts are never shuffled, and a source that holds a third of all
rows is summed up in 4,096 hash buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthcast.llm.common import checkpointed, word_count

BUCKET_BITS = 12
BROADCAST_SOURCES = 10_000
SEED = 20240229


def draw(doc_id: Column, seed: int = SEED) -> Column:
    """A document's fixed place in its source's sample order, from 0 to 2^63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 1)


def rotating_weights(sources: DataFrame, weights=(5, 2, 1)) -> DataFrame:
    """Give the sources, by code point and NULL last, the weights in turn.  One row per source."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    table = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.get(table, (place % len(weights)).cast("int")))


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to rows of (source, source_size, weight).

    Sources are clamped in the order of cap over weight: with the caps of those
    before it spent, a source is clamped if its weight's part of the rest
    reaches its cap.  The first that is not sets the level for all that remain.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    order = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.lit(float(budget)) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / F.sum("weight").over(after)
    everything = Window.partitionBy()
    return (
        sources.withColumn("_level", level)
        .withColumn("_clamped", cap <= F.col("_level") * F.col("weight"))
        .withColumn("_level", F.max(F.when(~F.col("_clamped"), F.col("_level"))).over(everything))
        .withColumn("target", F.when(F.col("_clamped"), cap).otherwise(F.col("_level") * F.col("weight")))
        .drop("_level", "_clamped")
    )


def plan_mix(sized: DataFrame, weigh, budget_share: float, max_epochs: float, seed: int = SEED) -> DataFrame:
    """One row per source of ``sized`` (doc_id, source, size): how to reach its target.

    ``weigh`` turns the (source, source_size) table into one with ``weight``.
    The plan has ``source_size``, ``target``, ``repeats`` (whole passes),
    ``cut`` (documents drawn before it are taken once more; NULL: none) and
    ``cut_words`` (what the document drawn at the cut gives).  NULL is a source
    like any other.  An empty table gives an empty plan.
    """
    rows = sized.select("source", "size", draw(F.col("doc_id"), seed).alias("_draw")).withColumn(
        "_bucket", F.shiftright("_draw", 63 - BUCKET_BITS)
    )
    buckets = rows.groupBy("source", "_bucket").agg(F.sum("size").alias("_words"))
    sizes = buckets.groupBy("source").agg(F.sum("_words").alias("source_size"))
    total = sizes.agg(F.sum("source_size")).first()[0] or 0
    filled = water_fill(weigh(sizes), total * budget_share, max_epochs)
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    filled = filled.withColumn("repeats", repeats).withColumn(
        "_rest", F.round("target").cast("long") - F.col("repeats") * F.col("source_size")
    )
    running = Window.partitionBy("source").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = (
        buckets.withColumn("_end", F.sum("_words").over(running.orderBy("_bucket")))
        .alias("b")
        .join(filled.alias("f"), F.expr("b.source <=> f.source"))
        .where("_rest > 0 and _end >= _rest and _end - _words < _rest")
        .select("b.source", "_bucket", (F.col("_rest") - F.col("_end") + F.col("_words")).alias("_need"))
    )
    edge = (
        rows.alias("r")
        .join(first.alias("e"), F.expr("r._bucket = e._bucket and r.source <=> e.source"))
        .groupBy("r.source", "_draw", "_need")
        .agg(F.sum("size").alias("_words"), F.count(F.lit(1)).alias("_rows"))
        .withColumn("_end", F.sum("_words").over(running.orderBy("_draw")))
        .where("_end >= _need and _end - _words < _need")
        .select(
            "source",
            F.col("_draw").alias("cut"),
            F.floor((F.col("_need") - F.col("_end") + F.col("_words")) / F.col("_rows")).alias("cut_words"),
        )
    )
    return filled.alias("f").join(edge.alias("g"), F.expr("f.source <=> g.source"), "left").select(
        "f.source", "source_size", "target", "repeats", "cut", "cut_words"
    )


def small(plan: DataFrame) -> DataFrame:
    """Mark a plan of few sources for broadcast, so that texts stay where they are; a larger one is joined by shuffle."""
    return F.broadcast(plan) if plan.count() <= BROADCAST_SOURCES else plan


def take(docs: DataFrame, plan: DataFrame, seed: int = SEED) -> DataFrame:
    """Add the plan's columns and ``extra`` to rows with doc_id, source and size.

    ``extra`` is how many words the fractional pass takes from the document:
    all, none, or at the cut its leading ``cut_words``.
    """
    at = draw(F.col("d.doc_id"), seed)
    joined = docs.alias("d").join(plan.alias("p"), F.expr("d.source <=> p.source"))
    extra = (
        F.when(F.col("cut").isNull(), F.lit(0))
        .when(at < F.col("cut"), F.col("size"))
        .when(at == F.col("cut"), F.least("size", "cut_words"))
        .otherwise(F.lit(0))
        .cast("long")
    )
    return joined.select("d.*", "source_size", "target", "repeats", extra.alias("extra"))


def mix(docs: DataFrame, weigh=rotating_weights, budget_share=1.5, max_epochs=2, seed: int = SEED) -> DataFrame:
    """The mixed corpus: ``docs`` with each row as often as its source's target asks.

    Keeps the columns of ``docs``.  One document per source may come cut to its
    leading words, to end the fractional pass.  Documents without words go
    with the whole passes only.
    """
    words = word_count(F.col("text"))
    plan = plan_mix(checkpointed(docs.select("doc_id", "source", words.alias("size"))), weigh, budget_share, max_epochs, seed)
    rows = docs.select("doc_id", "source", words.alias("size"), F.struct(*docs.columns).alias("doc"))
    text = F.col("doc.text")
    # Splitting where a word ends keeps the spaces, so joined pieces are a true prefix.
    pieces = F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    head = F.array_join(F.slice(pieces, F.lit(1), F.col("extra").cast("int")), "")
    part = F.when(F.col("extra") >= F.col("size"), text).otherwise(head)
    copies = F.concat(
        F.array_repeat(text, F.col("repeats").cast("int")),
        F.when(F.col("extra") > 0, F.array(part)).otherwise(F.array().cast("array<string>")),
    )
    taken = take(rows, small(checkpointed(plan)), seed).withColumn("_copy", F.explode(copies))
    return taken.select(*[(F.col("_copy") if c == "text" else F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])
