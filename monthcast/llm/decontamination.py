"""Benchmark decontamination: find and remove passages of test items in training text.

All test items form one suffix automaton over words.  A document's words are
streamed through it; at every word the automaton tells the longest run of words
up to here that some item also holds.  Where that run reaches ``window`` words,
the words are test text.  Items shorter than a window must occur whole.

Words are letters and digits: A-Z count as a-z, every character outside ASCII
is a letter, and all else separates words.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

from monthcast.llm.common import checkpointed

WINDOW = 10
#: Words of test items in one automaton.  More items are searched for part by part.
PART_WORDS = 200_000

_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_LETTERS).split()


class Automaton:
    """A generalised suffix automaton: every run of words in any item leads from state 0 to a state."""

    def __init__(self, items: Iterable[tuple[str | None, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.longest = [-1], [0]
        self.names: list[str | None] = []
        coded = []
        for name, words in items:
            if words:
                self.names.append(name)
                coded.append([self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words])
        whole = [self._add(item) for item in coded]
        self.shortest = min([window, *map(len, coded)])
        by_length = sorted(range(1, len(self.next)), key=self.longest.__getitem__)
        # The state that holds exactly the last ``window`` words of a longer run.
        self.last_window = [-1] * len(self.next)
        for s in by_length:
            if self.longest[s] >= window:
                up = self.link[s]
                self.last_window[s] = s if self.longest[up] < window else self.last_window[up]
        self.holders: dict[int, set[int]] = {}
        own: dict[int, list[int]] = {}
        for number, (item, end) in enumerate(zip(coded, whole, strict=True)):
            if len(item) < window:
                own.setdefault(end, []).append(number)
                continue
            state = 0
            for place, word in enumerate(item, 1):
                state = self.next[state][word]
                if place >= window:
                    self.holders.setdefault(self.last_window[state], set()).add(number)
        # Short items that end where a run of words ends.
        self.short: list[tuple] = [()] * len(self.next)
        for s in by_length:
            self.short[s] = self.short[self.link[s]] + (((self.longest[s], own[s]),) if s in own else ())

    def _state(self, longest: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.longest.append(longest)
        return len(self.next) - 1

    def _split(self, before: int, word: int, state: int) -> int:
        """A copy of ``state`` for the runs that are no longer than those of ``before`` and the word."""
        copy = self._state(self.longest[before] + 1, self.link[state], dict(self.next[state]))
        self.link[state] = copy
        while before >= 0 and self.next[before].get(word) == state:
            self.next[before][word] = copy
            before = self.link[before]
        return copy

    def _add(self, item: list[int]) -> int:
        last = 0
        for word in item:
            known = self.next[last].get(word)
            if known is not None:
                fits = self.longest[known] == self.longest[last] + 1
                last = known if fits else self._split(last, word, known)
                continue
            new, before = self._state(self.longest[last] + 1, 0, {}), last
            while before >= 0 and word not in self.next[before]:
                self.next[before][word] = new
                before = self.link[before]
            if before >= 0:
                known = self.next[before][word]
                fits = self.longest[known] == self.longest[before] + 1
                self.link[new] = known if fits else self._split(before, word, known)
            last = new
        return last

    def search(self, words: list[bytes]) -> tuple[np.ndarray, set[int]]:
        """Which words are test text, and the numbers of the items they come from."""
        hit, found = np.zeros(len(words) + 1, np.int32), set()
        get = self.vocabulary.get
        ids = np.fromiter((get(w, -1) for w in words), np.int32, len(words))
        edges = np.flatnonzero(np.diff(np.concatenate([[False], ids >= 0, [False]])))
        for first, end in edges.reshape(-1, 2):
            if end - first >= self.shortest:
                self._stream(ids[first:end].tolist(), int(first), hit, found)
        return np.cumsum(hit[:-1]) > 0, found

    def _stream(self, ids: list[int], offset: int, hit: np.ndarray, found: set[int]) -> None:
        state = run = 0
        for end, word in enumerate(ids, offset + 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                run = self.longest[state]
            state = self.next[state].get(word, 0)
            run = run + 1 if state else 0
            if run >= self.window:
                found |= self.holders[self.last_window[state]]
                hit[end - self.window] += 1
                hit[end] -= 1
            for length, items in self.short[state]:
                if length <= run:
                    found.update(items)
                    hit[end - length] += 1
                    hit[end] -= 1


@lru_cache(maxsize=1)
def automaton(part: bytes) -> Automaton:
    return Automaton(*pickle.loads(part))


def load_items(items: DataFrame, window: int = WINDOW) -> Iterator[Broadcast]:
    """Hand the test items (item_id, text) to the executors, at most ``PART_WORDS`` words at a time."""
    context = items.sparkSession.sparkContext
    part, size = [], 0
    for name, text in items.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        words = words_of(text)
        if part and size + len(words) > PART_WORDS:
            yield context.broadcast(pickle.dumps((part, window)))
            part, size = [], 0
        part.append((name, words))
        size += len(words)
    yield context.broadcast(pickle.dumps((part, window)))


_FOUND = "struct<n_words: long, spans: array<struct<start: int, end: int>>, items: array<string>>"


def _search(text: Column, before: Column, part: Broadcast) -> Column:
    """Add what one part of the items finds to what earlier parts found."""

    @arrow_udf(_FOUND)
    def search(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        known, out = automaton(part.value), []
        for text, old in zip(texts, earlier, strict=True):
            words = words_of(text.as_py())
            hit, found = known.search(words)
            names = {known.names[i] for i in found} - {None}
            if old.is_valid:
                names.update(old["items"].as_py())
                for span in old["spans"].as_py():
                    hit[span["start"] : span["end"]] = True
            edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]))).reshape(-1, 2).tolist()
            out.append({"n_words": len(words), "spans": [{"start": a, "end": b} for a, b in edges], "items": sorted(names)})
        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        return pa.array(out, pa.struct([("n_words", pa.int64()), ("spans", pa.list_(span)), ("items", pa.list_(pa.string()))]))

    return search(text, before)


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add ``found`` to ``docs``: n_words, spans of test text and the items it comes from.

    Spans count words, from the first to before the last.  NULL and empty texts
    have no words.  Items without words are never found; items without an id
    are found but not named.  Repeated rows are each answered.
    """
    parts = load_items(items, window)
    found = docs.withColumn("found", F.lit(None).cast(_FOUND))
    part = next(parts)
    while part:
        found = found.withColumn("found", _search(F.col("text"), F.col("found"), part))
        part = next(parts, None)
        if part:  # so that no worker holds two automata
            found = checkpointed(found)
    return found


@arrow_udf(StringType())
def without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The text without the words of each span and what stands between them."""
    out = []
    for text, own in zip(texts, spans, strict=True):
        if not own.is_valid or not len(own.values):
            out.append(text.as_py())
            continue
        raw = text.as_py().encode()
        places = [m.span() for m in _WORD.finditer(raw)]
        kept, at = [], 0
        for span in own.as_py():
            kept.append(raw[at : places[span["start"]][0]])
            at = places[span["end"] - 1][1]
        out.append(b"".join([*kept, raw[at:]]).decode())
    return pa.array(out, pa.string())


def decontaminate(docs: DataFrame, items: DataFrame, window: int = WINDOW, max_share: float = 0.5) -> DataFrame:
    """``docs`` without test text; documents go if more than ``max_share`` of their words are test text."""
    found = find_passages(docs, items, window)
    n_hit = F.aggregate("found.spans", F.lit(0), lambda n, s: n + s["end"] - s["start"])
    kept = found.where(n_hit <= max_share * F.col("found.n_words"))
    return kept.withColumn("text", without_spans("text", "found.spans")).drop("found")
