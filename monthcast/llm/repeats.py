"""Removing long passages that occur elsewhere, byte for byte.

A byte goes if some string of ``length`` bytes around it also starts anywhere
else in the corpus.  Sorting every suffix would decide this, but would move
hundreds of bytes per byte of text.  So equal strings are brought together by
marks that they must share:

1. Each string of ``length`` bytes is filed under the smallest hash of its
   shorter pieces.  Neighbouring strings mostly share it, so a text becomes a
   few *stretches*, each a range of starts filed under one piece.  Pieces that
   occur once in the corpus end the matter for all of their strings.
2. Stretches that are equal as a whole repeat as a whole.
3. What is left are stretches where a repeat begins or ends, and one of each
   group of equal stretches that such a one may match.  They go through the same
   steps with a longer piece, which leaves few strings to count one by one.

Hashes have 64 bits.  Copies are counted in map tasks first, and joins split the
places of very common strings, so a passage that a third of all documents share
costs no task more than any other.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType

from monthcast.llm.common import checkpointed

LENGTH = 400
#: The first is short, for few stretches per text; the second tells nearly all unequal strings apart.
PIECES = (128, 320)
_CHUNK_BITS = 20
_BASE = 0x9E3779B97F4A7C15 | 1


def _powers(base: int) -> np.ndarray:
    out = np.full(1 << _CHUNK_BITS, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Hasher:
    """Hashes of all substrings of one length, in a few passes over the bytes."""

    def __init__(self):
        self.up, self.down = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))
        self.values = np.random.default_rng(1).integers(1, 2**63, 256).astype(np.uint64)

    def sums(self, raw: np.ndarray) -> np.ndarray:
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.values[raw] * self.up[: len(raw)])])

    def between(self, sums: np.ndarray, start, end) -> np.ndarray:
        h = (sums[end] - sums[start]) * self.down[start]
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(29))


_hasher: list[Hasher] = []


def hasher() -> Hasher:
    if not _hasher:
        _hasher.append(Hasher())
    return _hasher[0]


def _parts(text: str | None, length: int, ranges=None):
    """(offset, bytes) of parts in each of which whole strings of ``length`` bytes start; no string starts in two."""
    raw = np.frombuffer((text or "").encode(), np.uint8)
    step = (1 << _CHUNK_BITS) - length
    for first, last in ranges or [(0, len(raw) - length)]:
        for at in range(first, last + 1, step):
            yield at, raw[at : min(at + step, last + 1) + length - 1]


def stretches(text: str | None, length: int = LENGTH, piece: int = PIECES[0], ranges=None) -> list[tuple[int, int, int, int]]:
    """(first start, last start, piece hash, hash of the whole stretch) for all starts, or those in ``ranges``."""
    own, out = hasher(), []
    place = np.uint64((1 << _CHUNK_BITS) - 1)
    for offset, raw in _parts(text, length, ranges):
        sums = own.sums(raw)
        at = np.arange(len(raw) - piece + 1)
        pieces = own.between(sums, at, at + piece)
        least, width, span = (pieces & ~place) | at.astype(np.uint64), 1, length - piece + 1
        while 2 * width <= span:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < span:
            least = np.minimum(least[: len(least) - (span - width)], least[span - width :])
        mark = (least & place).astype(np.int64)
        first = np.concatenate([[0], np.nonzero(np.diff(mark))[0] + 1])
        last = np.append(first[1:], len(mark)) - 1
        whole = own.between(sums, first, last + length) + (last - first).astype(np.uint64)
        rows = first + offset, last + offset, pieces[mark[first]].view(np.int64), whole.view(np.int64)
        out += zip(*(r.tolist() for r in rows), strict=True)
    return out


def strings(text: str | None, ranges, length: int = LENGTH) -> list[tuple[int, int]]:
    """(start, hash) of every string of ``length`` bytes that starts in one of the ranges."""
    own, out = hasher(), []
    for offset, raw in _parts(text, length, ranges):
        at = np.arange(len(raw) - length + 1)
        hashes = own.between(own.sums(raw), at, at + length)
        out += zip((at + offset).tolist(), hashes.view(np.int64).tolist(), strict=True)
    return out


def without(text: str | None, ranges, length: int = LENGTH) -> dict:
    """Remove all strings of ``length`` bytes that start in ``ranges``."""
    raw = np.frombuffer((text or "").encode(), np.uint8)
    edge = np.zeros(len(raw) + 1, np.int64)
    for a, b in ranges:
        edge[a] += 1
        edge[b + length] -= 1
    gone = np.cumsum(edge)[:-1] > 0
    spans = int(gone[:1].sum() + (np.diff(gone.astype(np.int8)) == 1).sum())
    return {"kept": raw[~gone].tobytes(), "n_bytes": len(raw), "n_removed": int(gone.sum()), "n_spans": spans}


@arrow_udf(BinaryType())
def packed(texts: pa.Array) -> pa.Array:
    """Texts as they travel: they meet their ranges three times, so their size decides the disk this needs."""
    tool = zstandard.ZstdCompressor(level=3)
    return pa.array([tool.compress((t.as_py() or "").encode()) for t in texts], pa.binary())


def unpacked(texts: pa.Array) -> list[str]:
    tool = zstandard.ZstdDecompressor()
    return [tool.decompress(t.as_py()).decode() for t in texts]


def remove_repeats(docs: DataFrame, length: int = LENGTH, pieces: tuple = PIECES) -> DataFrame:
    """(doc_id, own) for rows of (doc_id, text); ``own`` has n_bytes, n_removed, n_spans and kept_sha256.

    ``doc_id`` must be unique.  NULL text counts as empty, and texts shorter
    than ``length`` bytes stay whole.  All places of a repeated string go, the
    first one included.
    """

    def rows(values: list, names: list[str], kinds: list) -> pa.Array:
        fields = pa.struct(list(zip(names, kinds, strict=True)))
        return pa.array([[dict(zip(names, v, strict=True)) for v in row] for row in values], pa.list_(fields))

    def pairs(ranges: pa.Array) -> list:
        return [[(r["a"], r["b"]) for r in own.as_py() or ()] for own in ranges]

    def stretches_by(piece: int):
        @arrow_udf("array<struct<a: int, b: int, piece: long, whole: long>>")
        def find(texts: pa.Array, ranges: pa.Array) -> pa.Array:
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64()]
            plain = unpacked(texts) if pa.types.is_binary(texts.type) else texts.to_pylist()
            found = [stretches(t, length, piece, own) for t, own in zip(plain, pairs(ranges), strict=True)]
            return rows(found, ["a", "b", "piece", "whole"], kinds)

        return find

    @arrow_udf("array<struct<a: int, string: long>>")
    def singly(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        found = [strings(t, own, length) for t, own in zip(unpacked(texts), pairs(ranges), strict=True)]
        return rows(found, ["a", "string"], [pa.int32(), pa.int64()])

    @arrow_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        out = []
        for t, own in zip(unpacked(texts), pairs(ranges), strict=True):
            r = without(t, own, length)
            out.append({"kept_sha256": hashlib.sha256(r.pop("kept")).hexdigest(), **r})
        return pa.array(out, pa.struct([*((n, pa.int64()) for n in ("n_bytes", "n_removed", "n_spans")), ("kept_sha256", pa.string())]))

    ranges = F.collect_list(F.struct("a", "b")).alias("ranges")
    texts = docs.select("doc_id", packed("text").alias("text"))
    left = docs.select("doc_id", "text", F.lit(None).cast("array<struct<a: int, b: int>>").alias("ranges"))
    # No byte starts two strings, so fewer than 100,000 strings have more places than this: their list can be broadcast.
    many = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // 100_000 + 1
    gone = []
    for piece in pieces:
        marked = _settle(left.select("doc_id", F.explode(stretches_by(piece)("text", "ranges")).alias("s")).select("doc_id", "s.*"), many)
        gone.append(marked.where("repeats").select("doc_id", "a", "b"))
        left = texts.join(marked.where("open").groupBy("doc_id").agg(ranges), "doc_id")
    alone = left.select("doc_id", F.explode(singly("text", "ranges")).alias("s")).select("doc_id", "s.*")
    twice = alone.groupBy("string").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    gone.append(_join_split(alone, twice, ["string"], many).select("doc_id", "a", F.col("a").alias("b")))
    removed = reduce(DataFrame.union, gone).groupBy("doc_id").agg(ranges)
    return texts.join(removed, "doc_id", "left").select("doc_id", cut("text", "ranges").alias("own"))


def _settle(every: DataFrame, many: int) -> DataFrame:
    """Which stretches repeat as a whole, and which are open: they may hold strings of another kind of stretch.

    Of equal stretches only the first stays open.  Stretches of which neither
    holds are left out.
    """
    mixed = (F.min("whole") != F.max("whole")).alias("mixed")
    shared = every.groupBy("piece").agg(F.count(F.lit(1)).alias("rows"), mixed).where("rows > 1")
    likely = checkpointed(_join_split(every, shared, ["piece"], many).drop("rows"))
    equal = likely.where("not mixed").select("doc_id", "a", "b", F.lit(True).alias("repeats"), F.lit(False).alias("open"))
    unequal = likely.where("mixed").drop("mixed")
    classes = unequal.groupBy("piece", "whole").agg(F.count(F.lit(1)).alias("rows"), F.min(F.struct("doc_id", "a")).alias("first"))
    is_open = F.struct("doc_id", "a") == F.col("first")
    known = _join_split(unequal, classes, ["piece", "whole"], many)
    marked = known.select("doc_id", "a", "b", (F.col("rows") > 1).alias("repeats"), is_open.alias("open")).where("repeats or open")
    return checkpointed(equal.union(marked))


def _join_split(places: DataFrame, keyed: DataFrame, keys: list[str], many: int) -> DataFrame:
    """Join places with ``keyed``: one row for each key, with the number of its places as ``rows``.

    A key with more than ``many`` places is split into parts that different tasks join.
    """
    parts = F.ceil(F.col("rows") / many).cast("int")
    # dropna looks at every column, so both uses of ``keyed`` have the same plan and share its shuffles.
    often = keyed.dropna().select(*keys, parts.alias("parts")).where("parts > 1")
    part = F.pmod(F.xxhash64("doc_id", "a"), F.coalesce("parts", F.lit(1))).cast("int")
    dealt = places.join(F.broadcast(often), keys, "left").withColumn("part", part).drop("parts")
    return dealt.join(keyed.withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))), [*keys, "part"]).drop("part")
