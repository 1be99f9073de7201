"""Language identification by the nearest centroid.

A text is a vector of hashed letter n-grams, weighted by TF-IDF and scaled to
length one.  Each language has several centroids, found by clustering its
labelled texts, and a text gets the language of the centroid with the largest
cosine.  A text too far from every centroid, for one of its length, is
rejected: another language, or no language at all.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

SIZE = 4096
#: Labelled documents to fit on, per language.
FIT_DOCUMENTS = 300
CENTROIDS = 4
#: Letters of the extracts that show how near short texts of a known language come.
EXTRACTS = (16, 64, 256)
#: Texts that are compared with the centroids at a time.
COMPARED = 512
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def letter_codes(text: str) -> np.ndarray:
    """The text in lower case as code points, with 0 for each gap between letters."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(_letters()[codes], codes, 0).astype(np.uint32)
    return codes[(codes > 0) | np.append(False, codes[:-1] > 0)]


def count_ngrams(codes: np.ndarray) -> np.ndarray:
    """Counts of single letters, pairs and triples, hashed to SIZE places."""
    c = np.concatenate([[0], codes, [0]]).astype(np.uint32) * np.uint32(2654435761)
    pairs = (c[:-1] ^ (c[1:] >> np.uint32(7))) * np.uint32(2246822519)
    triples = (pairs[:-1] ^ (c[2:] >> np.uint32(13))) * np.uint32(3266489917)
    places = np.concatenate([c, pairs, triples]) >> np.uint32(20)
    return np.bincount(places, minlength=SIZE).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-9)


@dataclass
class Model:
    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    owner: np.ndarray  # each centroid's language
    nearest_allowed: np.ndarray  # by the logarithm of the number of letters

    def compare(self, counts: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        cosine = _unit(np.log1p(counts) * self.idf) @ self.centroids.T
        best = cosine.argmax(axis=1)
        score = np.clip(cosine.max(axis=1), 0, 1)
        return self.owner[best], score, score < self.nearest_allowed[_length_class(letters)]


def _length_class(letters) -> np.ndarray:
    return np.log2(np.maximum(letters, 1)).astype(int).clip(0, 20)


def _cluster(rows: np.ndarray, k: int) -> np.ndarray:
    """Spherical k-means, started from the rows that are farthest apart."""
    centres = _unit(rows.mean(axis=0, keepdims=True))
    while len(centres) < min(k, len(rows)):
        centres = np.vstack([centres, rows[(rows @ centres.T).max(axis=1).argmin()]])
    for _ in range(10):
        nearest = (rows @ centres.T).argmax(axis=1)
        centres = _unit(np.vstack([rows[nearest == i].mean(axis=0) if (nearest == i).any() else c for i, c in enumerate(centres)]))
    return centres


def fit(labelled: DataFrame, per_language: int = FIT_DOCUMENTS, centroids: int = CENTROIDS) -> Model | None:
    """Learn from rows of (doc_id, text, lang).

    Takes at most about ``per_language`` documents of each language, picked by
    a hash of the id; their n-grams are counted on the executors.  Returns None
    if no row has both a text with letters and a language.
    """
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return None
    languages = sorted(counts)
    share = F.element_at(F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, per_language / counts[k]))]), F.col("lang"))
    picked = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))

    @arrow_udf("array<struct<letters: int, counts: binary>>")
    def vectors(texts: pa.Array) -> pa.Array:
        def of(codes):
            # Mostly zeros: compressed, all vectors together take the driver a few megabytes.
            return {"letters": int((codes > 0).sum()), "counts": zlib.compress(count_ngrams(codes).astype(np.uint32).tobytes(), 1)}

        out = []
        for t in texts:
            codes = letter_codes(t.as_py())
            out.append([of(codes), *(of(codes[:n]) for n in EXTRACTS if n < len(codes))])
        return pa.array(out, pa.list_(pa.struct([("letters", pa.int32()), ("counts", pa.binary())])))

    # Ordered by id, so that reruns agree.
    found = picked.select("doc_id", "lang", vectors("text").alias("v")).orderBy("doc_id", "lang").collect()
    if not found:
        return None
    unpack = lambda v: np.frombuffer(zlib.decompress(v["counts"]), np.uint32).astype(np.float32)
    whole = np.array([unpack(r["v"][0]) for r in found])
    lang = np.array([languages.index(r["lang"]) for r in found])
    idf = np.log((1 + len(whole)) / (1 + (whole > 0).sum(axis=0))).astype(np.float32) + 1
    rows_ = _unit(np.log1p(whole) * idf)
    centres = [_cluster(rows_[lang == i], centroids) for i in range(len(languages)) if (lang == i).any()]
    owner = np.concatenate([[i] * len(c) for i, c in zip(sorted({*lang.tolist()}), centres, strict=True)])
    model = Model(languages, idf, np.vstack(centres).astype(np.float32), owner, np.zeros(21))

    parts = [x for r in found for x in r["v"]]
    letters = np.array([x["letters"] for x in parts])
    starts = range(0, len(parts), COMPARED)
    score = np.concatenate([model.compare(np.array([*map(unpack, parts[i : i + COMPARED])]), letters[i : i + COMPARED])[1] for i in starts])
    limit = 0.0
    for i in range(_length_class(min(EXTRACTS)), 21):
        own = score[_length_class(letters) == i]
        if len(own) >= 20:
            limit = 0.4 * float(np.quantile(own, 0.01))
        model.nearest_allowed[i] = limit
    return model


def identify(text: Column, model: Model | None) -> Column:
    """A struct of ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected``.

    NULL and texts without a letter are ``und`` with score 0, and rejected.
    Without a model every text is.  A tie goes to the language that sorts first.
    """

    @arrow_udf("lang_pred string, score double, rejected boolean")
    def nearest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            lang, score, rejected = [UNKNOWN] * len(batch), np.zeros(len(batch)), np.ones(len(batch), bool)
            for start in range(0, len(batch), COMPARED):
                codes = [(i, letter_codes(batch[i].as_py() or "")) for i in range(start, min(start + COMPARED, len(batch)))]
                codes = [(i, c) for i, c in codes if len(c)]
                if not codes or model is None:
                    continue
                at = np.array([i for i, _ in codes])
                letters = np.array([(c > 0).sum() for _, c in codes])
                own, score[at], rejected[at] = model.compare(np.array([count_ngrams(c) for _, c in codes]), letters)
                for i, k in zip(at, own, strict=True):
                    lang[i] = model.languages[k]
            yield pa.StructArray.from_arrays([pa.array(lang), pa.array(score), pa.array(rejected)], ["lang_pred", "score", "rejected"])

    return nearest(text)
