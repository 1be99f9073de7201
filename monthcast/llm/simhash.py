"""SimHash near-dedup: fingerprints of 64 bits, linked where few bits differ.

Two fingerprints that differ in at most two bits share at least six of their
eight bytes, each at its own position.  An inverted index on positional bytes
brings them together, and count filtering picks the pairs:

1. A posting of a single byte would hold a 256th of the corpus.  So the index is
   keyed by four bytes at once: two of the four pairs of neighbouring bytes.  At
   most two of these pairs differ, so linked fingerprints meet in a posting.
2. Within a posting, the positional bytes that each two fingerprints share are
   tallied.  Only pairs that reach six have their bits compared.
3. A posting of more than ``CROWD`` fingerprints is not tallied, as its pairs would
   grow with the square.  Its fingerprints are filed again under every six of
   their bytes.  All that meet there have reached the tally, and a posting holds
   at most 65,536, as only two bytes are free in it.  Partners are then looked up.

Copies share a fingerprint and are counted once.
"""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType

from monthcast.llm.common import WORD, checkpointed
from monthcast.llm.components import connected

SHINGLE_WORDS = 3
MAX_BITS = 2
CROWD = 1024
SEED = 42
_UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def fingerprint_of(text: str, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint; 0 for a text without words."""
    words = re.findall(WORD, text.translate(_UPPER) if not text.isascii() else text.lower())
    if not words:
        return 0
    n = max(1, len(words) - words_per_shingle + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, 1 << 16):
        some = words[start : min(n, start + (1 << 16)) + words_per_shingle - 1]
        shingles = map(" ".join, zip(*(some[i:] for i in range(words_per_shingle)), strict=False)) if len(words) >= words_per_shingle else [" ".join(words)]
        hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes())


@arrow_udf(LongType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """The fingerprint as a signed 64-bit number; NULL text counts as empty."""
    return pa.array(np.array([fingerprint_of(t.as_py() or "") for t in texts], np.uint64).view(np.int64))


def _postings(fp: Column, frees: list[tuple[int, ...]]) -> Column:
    """One key per choice of free byte positions: the bytes at all others."""
    keys = []
    for number, free in enumerate(frees):
        shared = ((1 << 64) - 1) & ~sum(0xFF << (8 * i) for i in free)
        signed = shared - (1 << 64) if shared >> 63 else shared
        keys.append(F.struct(F.lit(number).alias("free"), fp.bitwiseAND(F.lit(signed)).alias("bytes")))
    return F.array(*keys)


def _within(max_bits: int) -> list[int]:
    return [sum(1 << b for b in bits) for n in range(1, max_bits + 1) for bits in combinations(range(64), n)]


def tallied(fps: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (a, b) of linked fingerprints: those that share enough positional bytes, then compared by bits."""
    places = fps.view(np.uint8).reshape(-1, 8)
    shared = np.zeros((len(fps), len(fps)), np.uint8)
    for position in places.T:
        shared += position[:, None] == position[None, :]
    a, b = np.nonzero(np.triu(shared >= 8 - max_bits, 1))
    near = np.bitwise_count(fps[a] ^ fps[b]) <= max_bits
    return a[near], b[near]


def looked_up(fps: np.ndarray, masks: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The same for sorted fingerprints, by looking up every value that differs by one of ``masks``."""
    free = int(np.bitwise_or.reduce(fps ^ fps[0]))
    found = [np.zeros((2, 0), np.int64)]
    for mask in (m for m in masks if not m & ~free):
        other = fps ^ np.uint64(mask)
        at = np.searchsorted(fps, other).clip(max=len(fps) - 1)
        ok = (fps[at] == other) & (fps < other)
        found.append(np.stack([np.nonzero(ok)[0], at[ok]]))
    a, b = np.concatenate(found, axis=1)
    return a, b


def _stars(fps: np.ndarray, a: np.ndarray, b: np.ndarray) -> list[dict]:
    """Link each fingerprint once to the smallest that it reaches, not to each of its partners."""
    group = np.arange(len(fps))
    while True:
        low = group.copy()
        np.minimum.at(low, a, group[b])
        np.minimum.at(low, b, group[a])
        low = low[low]
        if (low == group).all():
            break
        group = low
    i = np.nonzero(group != np.arange(len(fps)))[0]
    pairs = zip(fps[group[i]].view(np.int64).tolist(), fps[i].view(np.int64).tolist(), strict=True)
    return [{"a": x, "b": y} for x, y in pairs]


def links(fingerprints: DataFrame, max_bits: int = MAX_BITS, crowd: int = CROWD) -> DataFrame:
    """Links (a, b) that join distinct fingerprints as differing bits of at most ``max_bits`` do."""
    masks = _within(max_bits)

    def linked_by(find):
        @arrow_udf("array<struct<a: long, b: long>>")
        def linked(postings: pa.Array) -> pa.Array:
            sets = (np.unique(p.values.to_numpy().view(np.uint64)) for p in postings)
            return pa.array([_stars(fps, *find(fps)) for fps in sets], pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

        return linked

    def found(index: DataFrame, find) -> DataFrame:
        postings = index.groupBy("key").agg(F.collect_list("fp").alias("fps")).where(F.size("fps") > 1)
        return postings.select(F.explode(linked_by(find)("fps")).alias("link")).select("link.*")

    every = list(combinations(range(8), max_bits))
    pairs = [(2 * i, 2 * i + 1) for i in range(4)]
    coarse = [sum(c, ()) for c in combinations(pairs, max_bits)] if max_bits <= 2 else every
    index = fingerprints.select("fp", F.explode(_postings(F.col("fp"), coarse)).alias("key"))
    crowded = checkpointed(index.groupBy("key").count().where(F.col("count") > crowd).select("key"))
    small = found(index.join(crowded, "key", "left_anti"), lambda fps: tallied(fps, max_bits))
    rest = index.join(crowded, "key", "left_semi").select("fp").distinct()
    large = found(rest.select("fp", F.explode(_postings(F.col("fp"), every)).alias("key")), lambda fps: looked_up(fps, masks))
    return small.union(large).distinct()


def group(docs: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Rows of (doc_id, fp, component_id) for rows of (doc_id, text).

    ``component_id`` is the smallest doc_id that links reach.  Texts without
    words have fingerprint 0 and are linked like any other.
    """
    marked = checkpointed(docs.select("doc_id", fingerprint("text").alias("fp")))
    firsts = checkpointed(marked.groupBy("fp").agg(F.min("doc_id").alias("first")))
    roots = connected(links(firsts.select("fp"), max_bits))
    joined = firsts.join(roots, firsts["fp"] == roots["node"], "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    least = joined.groupBy("root").agg(F.min("first").alias("component_id"))
    named = joined.join(least, "root").select("fp", "component_id")
    return marked.join(named, "fp").select("doc_id", "fp", "component_id")
