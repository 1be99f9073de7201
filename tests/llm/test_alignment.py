"""Links between the tokens of two tokenizers, against a plain count over made-up texts."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from monthcast.llm import alignment, jobs
from monthcast.llm.byte_bpe import byte_characters

random.seed(8)
WORDS = ["the", "river", "walks", "unbelievably", "straße", "naïve", "日本語", "x1234", "don't", "🙂", "<|endoftext|>", "<s>", "\n", "  ", "...", "<0x41>"]
TEXTS = [None, "", " ", "a", "   spaces   ", "tab\tand\r\nline", "▁ is a mark", "ﬁ ligature", " ", "the the", "the the"]
TEXTS += [" ".join(random.choice(WORDS) for _ in range(n)) for n in (3, 30, 300, 3000)] + ["x" * 5000, " " * 300, "é" * 999]


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))


def groups_of(text, a, b):
    back = {c: i for i, c in enumerate(byte_characters())}
    ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    raw = [bytes(back[c] for c in a.id_to_token(i)) for i in ids[0]]
    other = [bytes([int(p[1:-1], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i in ids[1] for p in [b.id_to_piece(i)]]
    if not text or {b"".join(raw), b"".join(other)} != {(" " + text).encode()}:
        return [], [], []
    groups, i, j, left, right = [([], [])], 0, 0, 0, 0
    while i < len(raw) or j < len(other):
        if left <= right and i < len(raw):
            left += len(raw[i])
            groups[-1][0].append(ids[0][i])
            i += 1
        else:
            right += len(other[j])
            groups[-1][1].append(ids[1][j])
            j += 1
        if left == right:
            groups.append(([], []))
    return *ids, groups[:-1]


@pytest.mark.parametrize("batch_bytes", [500, 2 << 20])
def test_equals_a_plain_count(spark, tmp_path, tokenizers, monkeypatch, batch_bytes):
    monkeypatch.setattr(alignment, "BATCH_BYTES", batch_bytes)
    rows = [(i, t, "clash", 1) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, batch string, pair int").write.parquet(str(tmp_path / "documents.parquet"))
    aligned = {i: groups_of(t or "", *tokenizers) for i, t in enumerate(TEXTS)}
    links = {i: Counter((x, y) for a, b in g for x in a for y in b) for i, (_, _, g) in aligned.items()}
    held = Counter(pair for own in links.values() for pair in own)
    most = defaultdict(int)
    for (x, _), n in held.items():
        most[x] = max(most[x], n)
    got = {r["doc_id"]: r.asDict() for r in jobs.align_tokenizers(spark, str(tmp_path)).collect()}
    assert len(got) == len(TEXTS) and sum(r["n_a"] > 0 for r in got.values()) >= 10
    for i, (a, b, groups) in aligned.items():
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        assert got[i] == {
            "doc_id": i,
            "n_a": len(a),
            "n_b": len(b),
            "n_groups": len(groups),
            "n_links": links[i].total(),
            "n_best": sum(n for p, n in links[i].items() if held[p] == most[p[0]]),
            "count_sum": sum(n * held[p] for p, n in links[i].items()),
            "groups_sha256": hashlib.sha256(text.encode()).hexdigest() if groups else "",
        }, TEXTS[i][:50]


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert jobs.align_tokenizers(spark, str(tmp_path)).count() == 0


def test_words_met_before_are_not_encoded_again(monkeypatch):
    files = [open(os.path.join(os.environ["TOKENIZER_DIR"], f), "rb").read() for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    own = alignment.Aligner(*files)
    first = own.align("the river walks unbelievably")
    monkeypatch.setattr(own, "a", type("Cut", (), {"cut": own.a.cut}))  # can't encode any more
    again = own.align("unbelievably the river walks")
    assert again["groups_sha256"] != first["groups_sha256"]
    assert (again["pairs"] == first["pairs"]).all() and again["n_links"] == first["n_links"] > 0
