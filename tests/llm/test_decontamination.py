"""Test passages in made-up documents, against a search for every window."""

import hashlib
import random
import re

from monthcast.llm import decontamination as dec
from monthcast.llm import jobs

random.seed(3)
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
FEW = ["to", "be", "or", "not", "Über", "a1"]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def some(n, words=FEW):
    return " ".join(random.choice(words) for _ in range(n))


LONG = " ".join(f"word{i}" for i in range(40))
ITEMS = [
    (1, LONG),
    (2, "short item here"),
    (10, "short item here"),
    (3, None),
    (4, " .,; "),
    (5, " ".join(LONG.split()[20:]) + " and more"),
    (6, some(30)),
    (7, some(12)),
    (8, "one"),
    (9, some(30)),
]
DOCS = [None, "", "...", LONG, LONG.upper() + "!", " ".join(LONG.split()[:9]), "x " + " - ".join(LONG.split()[5:15]) + " y", "a Short, item\nhere."]
DOCS += ["short item", "日本語 one 日本語", LONG + " " + LONG, "one one one"]
DOCS += [some(n, FEW + ["else"] * k) for k in (0, 1) for n in (5, 50, 300, 300)]


def folder(spark, tmp_path, docs=DOCS, items=ITEMS):
    rows = [(i, t, "extra", 1) for i, t in enumerate(docs)]
    spark.createDataFrame(rows, "doc_id long, text string, found string, item_id long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def by_hand(text, items, n=10):
    words, hit, found = re.findall(WORD, lower(text)), set(), set()
    for name, item in items:
        own = re.findall(WORD, lower(item))
        for window in {tuple(own[i : i + n]) for i in range(max(1, len(own) - n + 1))} if own else ():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found.add(str(name))
    return len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


def check(spark, path, docs=DOCS, items=ITEMS):
    rows = {r["doc_id"]: tuple(r)[1:] for r in jobs.find_test_passages(spark, path).collect()}
    assert rows == {i: by_hand(t, items) for i, t in enumerate(docs)}


def test_equals_a_search_for_every_window(spark, tmp_path):
    check(spark, folder(spark, tmp_path))


def test_items_searched_part_by_part(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(dec, "PART_WORDS", 45)
    check(spark, folder(spark, tmp_path))


def test_no_items_and_no_documents(spark, tmp_path):
    check(spark, folder(spark, tmp_path / "a", items=[]), items=[])
    assert jobs.find_test_passages(spark, folder(spark, tmp_path / "b", docs=[])).count() == 0


def test_passages_are_cut_and_mostly_copied_documents_dropped(spark, tmp_path):
    own = " ".join(f"own{i}" for i in range(60))
    docs = spark.createDataFrame([(1, f"{own} ({LONG}) end."), (2, LONG + " end"), (3, own), (4, None)], "doc_id long, text string")
    items = spark.createDataFrame(ITEMS[:1], "item_id long, text string")
    kept = {r["doc_id"]: r["text"] for r in dec.decontaminate(docs, items).collect()}
    assert kept == {1: f"{own} () end.", 3: own, 4: None}
