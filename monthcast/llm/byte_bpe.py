"""Byte-level BPE: texts to token ids and back, over Arrow batches.

The vocabulary is a rank file: one token per line, its bytes in base64 and its
rank, which is also its id.  The ``tokenizers`` library merges the bytes; it
works on text, so each byte is shown to it as one printable character.  A
split pattern cuts a text into pieces that are encoded on their own, and since
most pieces repeat, each worker keeps the ids of those it has met.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A worker forgets its pieces when it holds this many.
KNOWN_PIECES = 1 << 18
#: Longer texts are cut for the split, at a place where a piece begins in any case.
PART_CHARS = 1 << 20


def byte_characters() -> list[str]:
    """A printable character for each byte: itself where it is printable, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class Codec:
    def __init__(self, ranks: bytes):
        self.ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, ranks.splitlines())}
        chars = byte_characters()
        self.shown = {t: "".join(chars[b] for b in t) for t in self.ranks}
        back = {c: b for b, c in enumerate(chars)}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for t, r in self.ranks.items():
            self.tokens[r] = bytes(back[c] for c in self.shown[t])
        self.lengths = np.array([len(t) for t in self.tokens])
        self.split = regex.compile(PATTERN)
        self.cut = regex.compile(r"(?<=\S) (?=\S)")
        self.known: dict[str, bytes] = {}

    @cached_property
    def model(self):
        """The merges, built by the first text to encode; decoding does without."""
        from tokenizers import Tokenizer, models, pre_tokenizers

        tokens, shown = self.ranks, self.shown
        # Any two neighbours that form a token may merge; the lowest rank goes first.
        merges = [
            (shown[t[:i]], shown[t[i:]])
            for t in sorted(tokens, key=tokens.get)
            for i in range(1, len(t))
            if t[:i] in tokens and t[i:] in tokens
        ]
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        model = Tokenizer(models.BPE(vocab={shown[t]: r for t, r in tokens.items()}, merges=merges))
        model.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        return model

    def parts(self, text: str) -> Iterator[str]:
        start = 0
        while len(text) - start > PART_CHARS and (m := self.cut.search(text, start + PART_CHARS)):
            yield text[start : m.start()]
            start = m.start()
        yield text[start:]

    def learn(self, pieces: set[str]) -> None:
        new = [p for p in pieces if p not in self.known]
        if len(self.known) + len(new) > KNOWN_PIECES:
            self.known.clear()
            new = list(pieces)
        if not new:
            return
        found = self.model.encode(new, is_pretokenized=True, add_special_tokens=False)
        ids = np.array(found.ids, np.int32).tobytes()
        ends = (4 * np.cumsum(np.bincount(found.word_ids, minlength=len(new)))).tolist()
        self.known.update(zip(new, (ids[a:b] for a, b in zip([0, *ends], ends)), strict=True))

    def encode(self, text: str) -> np.ndarray:
        out = []
        for part in self.parts(text):
            pieces = self.split.findall(part)
            self.learn(set(pieces))
            out += map(self.known.__getitem__, pieces)
        return np.frombuffer(b"".join(out), np.int32)

    def starts(self, text: str, ids: np.ndarray) -> np.ndarray:
        """For each token, the character that holds its first byte."""
        raw = np.frombuffer(text.encode(), np.uint8)
        character = np.cumsum((raw & 0xC0) != 0x80) - 1
        ends = np.cumsum(self.lengths[ids])
        return character[ends - self.lengths[ids]].astype(np.int32)

    def decode(self, ids) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def codec(ranks: bytes) -> Codec:
    return Codec(ranks)


def load_ranks(spark: SparkSession, path: str) -> Broadcast:
    """Read a rank file on the driver and hand it to the executors (a megabyte at most for 50,000 tokens)."""
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def _lists(arrays: list, kind) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)])
    values = np.concatenate(arrays) if arrays else np.array([], np.int32)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, kind))


def encode(text: Column, ranks: Broadcast) -> Column:
    """The text's token ids.  NULL counts as empty; an empty text has no tokens."""

    @arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        c = codec(ranks.value)
        for batch in batches:
            yield _lists([c.encode(t.as_py() or "") for t in batch], pa.int32())

    return ids(text)


def round_trip(text: Column, ranks: Broadcast) -> Column:
    """A struct of ``ids``, ``starts`` and ``intact``.

    ``starts`` has, for each token, the position of the character it begins in;
    a character that is split over tokens gives each of them the same start.
    ``intact`` says that decoding the ids gives the text back.
    """

    @arrow_udf("ids array<int>, starts array<int>, intact boolean")
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        c = codec(ranks.value)
        for batch in batches:
            ids, starts, intact = [], [], []
            for t in batch:
                text = t.as_py() or ""
                ids.append(c.encode(text))
                starts.append(c.starts(text, ids[-1]))
                intact.append(c.decode(ids[-1]) == text.encode())
            columns = [_lists(ids, pa.int32()), _lists(starts, pa.int32()), pa.array(intact, pa.bool_())]
            yield pa.StructArray.from_arrays(columns, ["ids", "starts", "intact"])

    return tokens(text)


def decode(ids: Column, ranks: Broadcast) -> Column:
    """The UTF-8 bytes of token ids.

    They are joined before anyone reads them as text, so a character that is
    split over tokens comes back whole.  NULL ids give no bytes.
    """

    @arrow_udf("binary")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        c = codec(ranks.value)
        for batch in batches:
            yield pa.array([c.decode(row.values.to_numpy() if row.is_valid else ()) for row in batch], pa.binary())

    return text(ids)
