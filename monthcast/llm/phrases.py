"""Phrase fingerprints: documents that compress alike have alike fingerprints.

A text is parsed into Lempel-Ziv phrases: each is the shortest run of
characters that the text has not had as a phrase before.  Texts that share
passages share phrases.  The phrase set is hashed into a signature of minimum
hashes, and the part of places in which two signatures agree estimates how much
of their phrases two texts share.
"""

from __future__ import annotations

import numpy as np
import xxhash

#: Places of a signature; each keeps one byte of its smallest hash.
PLACES = 128
_NONE = np.uint64(2**64 - 1)


def parse(text: str, known: set[str], run: str = "") -> str:
    """Add the phrases of ``text`` to ``known``; ``run`` is what was left of the text before.  Returns what is left."""
    add = known.add
    for character in text:
        run += character
        if run not in known:
            add(run)
            run = ""
    return run


def least_hashes(phrases) -> np.ndarray:
    """The smallest hash that falls in each place."""
    out = np.full(PLACES, _NONE)
    if phrases:
        hashes = np.fromiter((xxhash.xxh3_64_intdigest(p) for p in phrases), np.uint64, len(phrases))
        np.minimum.at(out, hashes % np.uint64(PLACES), hashes // np.uint64(PLACES))
    return out


def as_text(least: np.ndarray) -> str:
    """The signature in hexadecimal.  An empty place borrows from the next one in use; without phrases all are 0."""
    used = np.nonzero(least != _NONE)[0]
    if not len(used):
        return "00" * PLACES
    source = used[np.searchsorted(used, np.arange(PLACES)) % len(used)]
    borrowed = (np.arange(PLACES) - source) % PLACES  # differs by distance, so that borrowing does not look like agreement
    return ((least[source] + borrowed.astype(np.uint64)) & np.uint64(0xFF)).astype(np.uint8).tobytes().hex()


def fingerprints(head: str, tails: list[str]) -> list[str]:
    """The fingerprint of ``head`` followed by each of ``tails``; the head is parsed once."""
    known: set[str] = set()
    left = parse(head, known)
    least = least_hashes(known)
    out = []
    for tail in tails:
        grown = set(known)
        parse(tail, grown, left)
        out.append(as_text(np.minimum(least, least_hashes(grown - known))))
    return out


def likeness(a: str, b: str) -> float:
    """0 for unrelated fingerprints to 1 for equal ones; agreement by chance is taken out."""
    if a == b:
        return 1.0
    same = (np.frombuffer(bytes.fromhex(a), np.uint8) == np.frombuffer(bytes.fromhex(b), np.uint8)).mean()
    return float(max(0.0, (same - 1 / 256) / (1 - 1 / 256)))
