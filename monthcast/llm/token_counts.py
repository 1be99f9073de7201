"""Token counts by greedy longest match, in time linear in the text.

Each word is cut into the longest vocabulary entries from left to right, as
word-piece tokenizers do.  Only the number of pieces is wanted, so none is
built: an automaton reads each byte once.  Its states are the prefixes of the
vocabulary.  Where no entry continues a state, its failure link leads to the
state that remains after the pieces certain by then are popped, and their
number is known in advance.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from monthcast.llm.common import WORD

#: A worker forgets its words when it holds this many.
KNOWN_WORDS = 1 << 20


class Automaton:
    """``vocabulary`` must hold every single byte, so that each word can be cut."""

    def __init__(self, vocabulary: list[bytes]):
        self.edges: dict[int, int] = {}  # state * 256 + byte -> state
        ends, parents, nodes = {0: False}, [(0, 0)], 1
        for token in vocabulary:
            state = 0
            for byte in token:
                key = state << 8 | byte
                if key not in self.edges:
                    self.edges[key] = nodes
                    parents.append((state, byte))
                    nodes += 1
                state = self.edges[key]
            ends[state] = True
        depth = [0] * nodes
        for state in range(1, nodes):
            depth[state] = depth[parents[state][0]] + 1
        self.fail, self.popped = [0] * nodes, [0] * nodes
        for state in sorted(range(1, nodes), key=depth.__getitem__):
            if ends.get(state):
                self.popped[state] = 1
                continue
            parent, byte = parents[state]
            count, rest = self.popped[parent], self.fail[parent]
            while (rest << 8 | byte) not in self.edges:
                count += self.popped[rest]
                rest = self.fail[rest]
            self.popped[state], self.fail[state] = count, self.edges[rest << 8 | byte]
        self.known: dict[str, int] = {}

    def pieces(self, word: bytes) -> int:
        edges, fail, popped = self.edges, self.fail, self.popped
        state = count = 0
        for byte in word:
            while (after := edges.get(state << 8 | byte)) is None:
                count += popped[state]
                state = fail[state]
            state = after
        while state:
            count += popped[state]
            state = fail[state]
        return count

    def count(self, words: list[str]) -> int:
        """Pieces of all words; each is read with the space before it."""
        known = self.known
        if len(known) > KNOWN_WORDS:
            known.clear()
        for word in set(words):
            if word not in known:
                known[word] = self.pieces(b" " + word.encode())
        return sum(map(known.__getitem__, words))


@lru_cache(maxsize=2)
def automaton(ranks: bytes) -> Automaton:
    return Automaton([base64.b64decode(line.split()[0]) for line in ranks.splitlines()])


def count_tokens(text: Column, ranks: Broadcast) -> Column:
    """A struct of ``n_words`` and ``n_tokens``.  NULL and blank texts have none."""

    @arrow_udf("n_words long, n_tokens long")
    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own, split = automaton(ranks.value), re.compile(WORD)
        for batch in batches:
            rows = np.zeros((2, len(batch)), np.int64)
            for i, t in enumerate(batch):
                words = split.findall(t.as_py() or "")
                rows[:, i] = len(words), own.count(words)
            yield pa.StructArray.from_arrays([pa.array(rows[0]), pa.array(rows[1])], ["n_words", "n_tokens"])

    return counts(text)
