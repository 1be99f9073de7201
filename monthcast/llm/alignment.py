"""Which tokens of one tokenizer stand for which of another, over a whole corpus.

Both tokenizers encode a text, and the bytes of their tokens must agree.  Where
tokens of both end, a group ends: its tokens of one side stand for those of the
other.  Before a word's space both end, which cuts a text into short windows of
token ids.  Few words and windows are new, so each worker keeps the window of
each word it has met, and the alignment of each window.

Counts over the corpus go by batches of documents: a pair of ids is counted once
per batch, joined with its total once per batch, and returned to the batch's
documents.  No pair, however common, meets more rows than there are batches.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from monthcast.llm.byte_bpe import PATTERN, Codec, byte_characters
from monthcast.llm.common import checkpointed

#: Texts of one batch, in bytes.
BATCH_BYTES = 2 << 20
#: A worker forgets its words and windows when the words have this many characters, counting 8 more for each.
KNOWN_CHARS = 1 << 22
_COUNTS = ("n_a", "n_b", "n_groups", "n_links")


class ByteLevel(Codec):
    """A byte-level BPE tokenizer from its JSON file; strings of special tokens are plain text."""

    def __init__(self, file: bytes):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        self.model = Tokenizer.from_buffer(file)
        self.model.encode_special_tokens = True
        self.model.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        back = {c: b for b, c in enumerate(byte_characters())}
        vocabulary = self.model.get_vocab()
        self.tokens = [b""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            self.tokens[number] = bytes(back[c] for c in token)
        self.split = regex.compile(PATTERN)
        self.cut = regex.compile(r"(?<=\S) (?=\S)")
        self.known = {}


class Pieces:
    """A SentencePiece tokenizer, which puts a space before the text."""

    def __init__(self, file: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=file)
        self.tokens = [self.raw(i) for i in range(self.model.get_piece_size())]
        #: No piece goes on past the space before a word, so words can be encoded one by one.
        self.by_word = not any(b" " in t.lstrip(b" ") for t in self.tokens)

    def raw(self, number: int) -> bytes:
        piece = self.model.id_to_piece(number)
        return bytes([int(piece[1:-1], 16)]) if self.model.is_byte(number) else piece.replace("▁", " ").encode()


class Aligner:
    def __init__(self, a: bytes, b: bytes):
        self.a, self.b = ByteLevel(a), Pieces(b)
        self.lengths = [np.array([len(t) for t in own.tokens]) for own in (self.a, self.b)]
        # Each id as text, twice: within its group's list, and at the end of it.
        self.shown = [f"{i}{c}" for i in range(len(self.a.tokens)) for c in ",|"]
        self.shown += [f"{i}{c}" for i in range(len(self.b.tokens)) for c in ",;"]
        self.first_b = len(self.a.tokens)
        #: The token ids of a window (those of a, then those of b plus ``first_b``), with its groups as text and its links.
        self.known: dict[bytes, tuple[str, bytes]] = {}
        #: Each word's alignment with its numbers of tokens and groups, which are 0 if its bytes don't come back.
        self.words: dict[str, tuple[str, bytes, int, int, int]] = {}
        self.chars = 0

    def windows(self, words: list[str]) -> list[tuple[bytes, int, int]]:
        """Each word's token ids, with a space before it, and how many are of either side.

        Only a single word may hold spaces itself.  Words whose bytes don't come back have no tokens.
        """
        text = " ".join(words)
        whole = (" " + text).encode()
        ids = self.a.encode(" " + text), np.array(self.b.model.encode(text, num_threads=1), np.int32)
        ends = [np.cumsum(lengths[i]) for lengths, i in zip(self.lengths, ids, strict=True)]
        # Bytes always come back from byte-level tokens, so there their number is enough.
        if ends[0][-1] != len(whole) or b"".join(map(self.b.tokens.__getitem__, ids[1].tolist())) != whole:
            return [w for word in words for w in self.windows([word])] if len(words) > 1 else [(b"", 0, 0)]
        starts = np.flatnonzero(np.frombuffer(whole, np.uint8) == 0x20) if len(words) > 1 else [0]
        cuts = [np.append(np.searchsorted(end, starts, "right"), len(end)) for end in ends]
        sizes = [np.diff(c) for c in cuts]
        # Word after word, its tokens of a and then those of b.
        merged = np.empty(len(ids[0]) + len(ids[1]), np.int32)
        merged[np.arange(len(ids[0])) + np.repeat(cuts[1][:-1], sizes[0])] = ids[0]
        merged[np.arange(len(ids[1])) + np.repeat(cuts[0][1:], sizes[1])] = ids[1] + self.first_b
        raw, places = merged.tobytes(), (4 * (cuts[0] + cuts[1])).tolist()
        return list(zip([raw[i:k] for i, k in zip(places, places[1:], strict=False)], *(n.tolist() for n in sizes), strict=True))

    def meet(self, words: dict[str, None]) -> None:
        """Encode new words, and align those whose token ids are new."""
        plain = [w for w in words if " " not in w and w[-1:].strip()]
        found = dict(zip(plain, self.windows(plain), strict=True)) if plain else {}
        found |= {w: self.windows([w])[0] for w in words if w not in found}
        if new := dict.fromkeys(ids for ids, _, _ in found.values() if ids and ids not in self.known):
            self.learn(new)
        for word, (ids, n_a, n_b) in found.items():
            groups, links = self.known[ids] if ids else ("", b"")
            self.words[word] = groups, links, n_a, n_b, groups.count("|")
        self.chars += sum(map(len, found)) + 8 * len(found)

    def learn(self, new: dict[bytes, None]) -> None:
        """Align all new windows at once."""
        ids = np.frombuffer(b"".join(new), np.int32).astype(np.int64)
        of_a = ids < self.first_b
        a, b = ids[of_a], ids[~of_a] - self.first_b
        ends_a, ends_b = np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b])
        shared = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b = np.searchsorted(shared, ends_a), np.searchsorted(shared, ends_b)
        upto_a, upto_b = (np.cumsum(np.bincount(g, minlength=len(shared))) for g in (group_a, group_b))
        n_b = np.diff(upto_b, prepend=0)
        before_b = (upto_b - n_b)[group_a]
        # Every token of a is linked to all tokens of b in its group.
        links = n_b[group_a]
        upto = np.cumsum(links)
        partner = np.arange(links.sum()) + np.repeat(before_b - upto + links, links)
        pairs = (np.repeat(a << 32, links) | b[partner]).tobytes()
        # As text, a group's tokens of a come first.
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + before_b] = 2 * a + (ends_a == shared[group_a])
        order[np.arange(len(b)) + upto_a[group_b]] = 2 * (self.first_b + b) + (ends_b == shared[group_b])
        texts = list(map(self.shown.__getitem__, order.tolist()))
        # Links up to each token of either side, in the order of the keys.
        upto = [0, *(8 * np.concatenate([[0], upto]))[np.cumsum(of_a)].tolist()]
        start = 0
        for key in new:
            end = start + len(key) // 4
            self.known[key] = "".join(texts[start:end]), pairs[upto[start] : upto[end]]
            start = end

    def align(self, text: str | None) -> dict:
        words = (self.a.cut.split(text) if self.b.by_word else [text]) if text else []
        if self.chars > KNOWN_CHARS:
            self.words.clear()
            self.known.clear()
            self.chars = 0
        found = list(map(self.words.get, words))
        if None in found:
            self.meet(dict.fromkeys(w for w, f in zip(words, found, strict=True) if f is None))
            found = list(map(self.words.__getitem__, words))
        groups, links, n_a, n_b, n_groups = zip(*found, strict=True) if found else [()] * 5
        if not found or not all(n_groups):
            none = np.array([], np.int64)
            return {**dict.fromkeys(_COUNTS, 0), "groups_sha256": "", "pairs": none, "links": none}
        pairs, times = np.unique(np.frombuffer(b"".join(links), np.int64), return_counts=True)
        return {
            "n_a": sum(n_a),
            "n_b": sum(n_b),
            "n_groups": sum(n_groups),
            "n_links": int(times.sum()),
            "groups_sha256": hashlib.sha256("".join(groups)[:-1].encode()).hexdigest(),
            "pairs": pairs,
            "links": times,
        }


@lru_cache(maxsize=1)
def aligner(a: bytes, b: bytes) -> Aligner:
    return Aligner(a, b)


def load_tokenizers(spark: SparkSession, json_path: str, pieces_path: str) -> Broadcast:
    """Read a byte-level BPE file and a SentencePiece file (a few megabytes) and hand them to the executors."""
    files = []
    for path in (json_path, pieces_path):
        with open(path, "rb") as f:
            files.append(f.read())
    return spark.sparkContext.broadcast(tuple(files))


_DOCUMENT = pa.struct(
    [("doc_id", pa.int64()), *((n, pa.int64()) for n in _COUNTS), ("groups_sha256", pa.string())]
    + [("places", pa.list_(pa.int32())), ("links", pa.list_(pa.int32()))]
)


def _batches(docs: DataFrame, files: Broadcast) -> DataFrame:
    """Batches of aligned documents, each with its id pairs in order and the documents that hold them."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, task, number, held, size = aligner(*files.value), TaskContext.get().partitionId(), 0, [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
                text = text.as_py()
                held.append({"doc_id": doc_id.as_py(), **own.align(text)})
                size += len(text or "") + 100
                if size >= BATCH_BYTES:
                    yield packed(held, (task << 32) + number)
                    held, size, number = [], 0, number + 1
        if held:
            yield packed(held, (task << 32) + number)

    def packed(held: list, number: int) -> pa.RecordBatch:
        pairs, where, n = np.unique(np.concatenate([d.pop("pairs") for d in held]), return_inverse=True, return_counts=True)
        ends = np.cumsum([0, *(len(d["links"]) for d in held)])
        for d, start, end in zip(held, ends, ends[1:], strict=False):
            d["places"] = where[start:end].astype(np.int32)
        rows = pa.array(held, _DOCUMENT)
        lists = [pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) for v in (rows, pa.array(pairs), pa.array(n, pa.int32()))]
        return pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), *lists], ["batch", "docs", "pairs", "holders"])

    document = f"doc_id: long, {', '.join(f'{n}: long' for n in _COUNTS)}, groups_sha256: string, places: array<int>, links: array<int>"
    schema = f"batch long, docs array<struct<{document}>>, pairs array<long>, holders array<int>"
    return docs.select("doc_id", "text").mapInArrow(align, schema)


def id_pairs(batches: DataFrame) -> DataFrame:
    """(pair, count, best): how many documents link each pair of ids, and whether no other pair of its first id has more."""
    single = batches.select(F.explode(F.arrays_zip("pairs", "holders")).alias("p")).select("p.*")
    totals = single.groupBy(F.col("pairs").alias("pair")).agg(F.sum("holders").alias("count"))
    first = F.shiftright("pair", 32)
    most = totals.groupBy(first.alias("a")).agg(F.max("count").alias("most"))
    return totals.join(most, first == F.col("a")).select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


_SUMS = ("doc_id", *_COUNTS, "n_best", "count_sum")
_RATED = ArrayType(StructType([*(StructField(n, LongType()) for n in _SUMS), StructField("groups_sha256", StringType())]))


@arrow_udf(_RATED)
def _rate(docs: pa.Array, totals: pa.Array) -> pa.Array:
    """Add up the totals of each document's links."""
    out = []
    for own, known in zip(docs, totals, strict=True):
        count, best = np.array([], np.int64), np.array([], bool)
        if known.is_valid:
            values = known.values
            order = np.argsort(values.field("pair").to_numpy())
            count = values.field("count").to_numpy()[order]
            best = values.field("best").to_numpy(zero_copy_only=False)[order]
        rows = own.values
        ends = np.cumsum([0, *rows.field("places").value_lengths().to_pylist()])
        places, links = (rows.field(n).flatten().to_numpy().astype(np.int64) for n in ("places", "links"))
        sums = [np.concatenate([[0], np.cumsum(v)]) for v in (links * best[places], links * count[places])]
        n_best, count_sum = (pa.array(s[ends[1:]] - s[ends[:-1]], pa.int64()) for s in sums)
        plain = [rows.field(n) for n in ("doc_id", *_COUNTS)]
        out.append(pa.StructArray.from_arrays([*plain, n_best, count_sum, rows.field("groups_sha256")], [*_SUMS, "groups_sha256"]))
    ends = pa.array(np.cumsum([0, *map(len, out)]), pa.int32())
    return pa.ListArray.from_arrays(ends, pa.concat_arrays(out))


def align_tokenizers(docs: DataFrame, files: Broadcast) -> DataFrame:
    """One row per row of (doc_id, text): its tokens, groups and links, and how common the links are.

    n_best counts the links whose pair of ids is linked in as many documents as
    any pair of the same first id.  count_sum adds up, over the links, the
    documents that hold their pair.  Texts that are NULL, empty or do not come
    back from both tokenizers have no tokens: their numbers are 0 and their
    digest is empty.
    """
    batches = checkpointed(_batches(docs, files))
    single = batches.select("batch", F.explode("pairs").alias("pair"))
    totals = single.join(id_pairs(batches), "pair").groupBy("batch").agg(F.collect_list(F.struct("pair", "count", "best")).alias("totals"))
    rated = batches.select("batch", "docs").join(totals, "batch", "left")
    return rated.select(F.explode(_rate("docs", "totals")).alias("own")).select("own.*")
