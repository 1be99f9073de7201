"""Secret scans: fixed patterns, and a character network over everything else that looks like a key.

The patterns find assignments to names such as ``password``, access key ids
and long hex strings.  Any other long run of key characters is a candidate.  A
small convolutional network reads it with the text around it and says whether
it is a secret too.  The network is trained on labelled findings; its scores
are calibrated on findings it has not seen, and its threshold is the highest
that still recalls nearly all of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

KINDS = ("assign", "access", "hex", "model")
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {"assign": (re.compile(ASSIGN, re.A), 2, 6), "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20), "hex": (re.compile(r"[0-9a-f]+"), 0, 24)}
#: A candidate is a run of these with both a letter and a digit.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
#: What a text must contain for any of them to match; Spark checks it before a text goes to Python.
HINT = (
    r"(?i:password|passwd|secret|token|api_?key)|AKIA[A-Z0-9]{16}|[0-9a-f]{24}"
    r"|[0-9][A-Za-z0-9+/_=-]{8}|[A-Za-z0-9+/_=-]{8}[0-9]"
)

CONTEXT = 24
#: The network reads a candidate in pieces of this length, so that none is too long for it.
PIECE = 48
WIDTH = CONTEXT + PIECE + CONTEXT
#: Labelled findings from the corpus to train on.
FIT_FINDINGS = 3000
MIN_RECALL = 0.98


def patterned(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind) of what the patterns find, each kind without overlaps, in order."""
    found = []
    for kind, (pattern, group, least) in enumerate(PATTERNS.values()):
        found += [(m.start(), m.end(), kind) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return sorted(found, key=lambda s: (s[0], s[2], s[1]))


def candidates(text: str, known: list) -> list[tuple[int, int]]:
    """Runs that may be a key and touch no known span."""
    out, k = [], 0
    for m in CANDIDATE.finditer(text):
        a, b = m.span()
        while k < len(known) and known[k][1] <= a:
            k += 1
        run = m[0]
        if any(s < b and e > a for s, e, _ in known[k : k + 8]) or run.isdigit() or run.isalpha():
            continue
        if any(c.isdigit() for c in run) and any(c.isalpha() for c in run):
            out.append((a, b))
    return out


def pieces(text: str, start: int, end: int) -> list[str]:
    """The candidate and its surroundings, in windows of WIDTH characters."""
    return [" " * (CONTEXT - at) + text[max(0, at - CONTEXT) : at + PIECE + CONTEXT] for at in range(start, end, PIECE)]


def _codes(windows: list[str]) -> np.ndarray:
    """Printable ASCII as 1 to 95, the rest as 96, and 0 beyond the end."""
    raw = np.frombuffer("".join(w[:WIDTH].ljust(WIDTH, "\0") for w in windows).encode("utf-32-le", "surrogatepass"), np.uint32)
    out = np.where((raw >= 32) & (raw < 127), raw - 31, 96)
    return np.where(raw == 0, 0, out).reshape(-1, WIDTH).astype(np.int64)


@dataclass
class Network:
    """One convolution over characters, the maximum over positions, and a logistic output."""

    taps: np.ndarray  # (tap, character, filter)
    bias: np.ndarray
    out: np.ndarray
    offset: float
    threshold: float = 0.5

    def convolve(self, codes: np.ndarray) -> np.ndarray:
        n = WIDTH - len(self.taps) + 1
        return sum(tap[codes[:, i : i + n]] for i, tap in enumerate(self.taps)) + self.bias

    def score(self, codes: np.ndarray) -> np.ndarray:
        """Calibrated probabilities."""
        if not len(codes):
            return np.zeros(0)
        best = np.concatenate([np.maximum(self.convolve(codes[i : i + 2048]), 0).max(axis=1) for i in range(0, len(codes), 2048)])
        return 1 / (1 + np.exp(-np.clip(best @ self.out + self.offset, -30, 30)))


def train(windows: list[str], labels, filters: int = 16, taps: int = 5, passes: int = 12, seed: int = 7) -> Network:
    """Fit on three quarters of the findings, calibrate and set the threshold on the rest."""
    rng = np.random.default_rng(seed)
    codes, y = _codes(windows), np.asarray(labels, np.float32)
    order = rng.permutation(len(y))
    held, used = order[: len(y) // 4], order[len(y) // 4 :]
    net = Network(rng.normal(0, 0.3, (taps, 97, filters)).astype(np.float32), np.zeros(filters, np.float32), rng.normal(0, 0.3, filters).astype(np.float32), 0.0)
    for p in range(passes):
        rate = 0.3 / (1 + p / 4)
        for batch in np.array_split(rng.permutation(used), max(1, len(used) // 32)):
            x = codes[batch]
            hidden = net.convolve(x)
            at = hidden.argmax(axis=1)
            top = np.take_along_axis(hidden, at[:, None], 1)[:, 0]
            live = np.maximum(top, 0)
            error = (1 / (1 + np.exp(-np.clip(live @ net.out + net.offset, -30, 30))) - y[batch]) / len(batch)
            back = error[:, None] * net.out * (top > 0)
            net.out -= rate * (error @ live)
            net.offset -= rate * float(error.sum())
            net.bias -= rate * back.sum(axis=0)
            for i in range(taps):
                np.subtract.at(net.taps, (i, np.take_along_axis(x, at + i, 1), np.arange(filters)[None]), rate * back)
    # Platt scaling: a slope and an offset for the output, fitted on the held-out findings.
    p = np.clip(net.score(codes[held]), 1e-6, 1 - 1e-6)
    logit, slope, shift = np.log(p / (1 - p)), 1.0, 0.0
    for _ in range(200):
        error = 1 / (1 + np.exp(-np.clip(slope * logit + shift, -30, 30))) - y[held]
        slope -= 0.02 * float((error * logit).mean())
        shift -= 0.02 * float(error.mean())
    net.out, net.offset = net.out * np.float32(slope), net.offset * slope + shift
    secrets = np.sort(net.score(codes[held])[y[held] > 0.5])
    if len(secrets):
        net.threshold = float(secrets[int((1 - MIN_RECALL) * len(secrets))])
    return net


def made_findings(surroundings: list[str], n: int = 4000, seed: int = 11) -> tuple[list[str], list[int]]:
    """Labelled findings made up for training: random keys, and names, paths and numbers that are none."""
    rng = np.random.default_rng(seed)
    alphabets = ["0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"]
    words = [w for s in surroundings for w in re.findall(r"\b[A-Za-z]{2,12}\b", s)]
    # Any language's words: consonants and vowels in turn, so that the network does not depend on the few at hand.
    for _ in range(max(500, len(words))):
        sounds = [(("bcdfghklmnprstvw", "aeiou")[j % 2], rng.random() < 0.2) for j in range(rng.integers(2, 10))]
        word = "".join(letters[rng.integers(len(letters))] * (1 + twice) for letters, twice in sounds)
        words.append(word.title() if rng.random() < 0.2 else word)
    texts, labels = [], []
    for i in range(n):
        if i % 2:
            letters = alphabets[rng.integers(len(alphabets))]
            run = "".join(letters[j] for j in rng.integers(len(letters), size=rng.integers(20, 64)))
        else:
            joint = ["-", "_", "/", ""][rng.integers(4)]
            parts = [words[j] for j in rng.integers(len(words), size=rng.integers(2, 6))]
            parts.insert(int(rng.integers(len(parts) + 1)), str(rng.integers(10 ** int(rng.integers(1, 9)))))
            run = joint.join(parts).ljust(16, "0")
        around = " ".join(words[j] for j in rng.integers(len(words), size=CONTEXT))
        if surroundings and rng.random() < 0.5:
            around = CANDIDATE.sub(" ", surroundings[rng.integers(len(surroundings))])
        before, after = around[:CONTEXT].rjust(CONTEXT), around[-CONTEXT:]
        texts.append((before[:-1] + " " + run[:PIECE] + " " + after)[:WIDTH])
        labels.append(i % 2)
    return texts, labels


def fit(docs: DataFrame, findings: int = FIT_FINDINGS) -> Network:
    """Train on at most ``findings`` spans of the corpus and on as many made-up ones at most.

    What the patterns find is a secret.  Its surroundings are swapped for
    those of plain text half of the time, so that the network learns to know a
    key without a name before it.
    """

    @arrow_udf("array<struct<window: string, around: string>>")
    def examples(texts: pa.Array) -> pa.Array:
        out = []
        for t in texts:
            text = t.as_py()
            spans = [s for s in patterned(text) if s[2]]
            out.append([{"window": pieces(text, a, b)[0], "around": text[: 2 * CONTEXT]} for a, b, _ in spans])
        return pa.array(out, pa.list_(pa.struct([("window", pa.string()), ("around", pa.string())])))

    hinted = docs.where(F.col("text").rlike(r"AKIA[A-Z0-9]{16}|[0-9a-f]{24}")).select(F.explode(examples("text")).alias("x"))
    rows = hinted.select("x.*").distinct().orderBy(F.xxhash64("window", "around"), "window", "around").limit(findings).collect()
    windows, labels, around = [], [], [r["around"] for r in rows]
    for i, r in enumerate(rows):
        plain = around[i - 1]
        windows.append(r["window"] if i % 2 else plain[:CONTEXT].rjust(CONTEXT) + r["window"][CONTEXT:])
        labels.append(1)
    made, made_labels = made_findings(around)
    return train(windows + made, labels + made_labels)


def find_secrets(text: Column, network: Network | None) -> Column:
    """All spans of the text by start, as structs of ``kind``, ``start`` and ``end`` in characters, and ``confirmed``.

    The network reads what the patterns find as well.  Those spans stay in any
    case; ``confirmed`` says whether it takes them for secrets too.  NULL and
    empty texts have none.  Without a network only the patterns count, and
    nothing is confirmed.
    """

    @arrow_udf("array<struct<kind: string, start: int, end: int, confirmed: boolean>>")
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found, read = [], []
            for i, t in enumerate(batch):
                text = t.as_py() or ""
                known = patterned(text)
                found.append(known)
                if network and text:
                    more = [(a, b, len(KINDS) - 1) for a, b in candidates(text, known)]
                    read += [((i, *span), w) for span in known + more for w in pieces(text, *span[:2])]
            hits = network.score(_codes([w for _, w in read])) >= network.threshold if read else ()
            confirmed = dict.fromkeys(span for (span, _), hit in zip(read, hits, strict=True) if hit)
            for i, *span in confirmed:
                if KINDS[span[2]] == "model":
                    found[i] = [*found[i], tuple(span)]
            rows = [
                [
                    {"kind": KINDS[k], "start": a, "end": b, "confirmed": (i, a, b, k) in confirmed}
                    for a, b, k in sorted(f, key=lambda s: (s[0], s[2], s[1]))
                ]
                for i, f in enumerate(found)
            ]
            kinds = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("confirmed", pa.bool_())]
            yield pa.array(rows, pa.list_(pa.struct(kinds)))

    hinted = F.when(text.rlike(HINT), text)
    return spans(hinted)


def redact(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """The text with each run of overlapping spans replaced by ``mask``; NULL stays NULL."""
    step = F.aggregate(
        spans,
        F.struct(F.lit("").alias("out"), F.lit(0).alias("at")),
        lambda acc, s: F.struct(
            F.when(s["start"] < acc["at"], acc["out"])
            .otherwise(F.concat(acc["out"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit(mask)))
            .alias("out"),
            F.greatest(acc["at"], s["end"]).alias("at"),
        ),
        lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text))),
    )
    return F.when(F.size(spans) > 0, step).otherwise(text)
