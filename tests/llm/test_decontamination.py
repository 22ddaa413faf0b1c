from __future__ import annotations

import hashlib
import os
import re
from collections import Counter

from cohortlake.llm import decontamination

UPPER = {c: c + 32 for c in range(65, 91)}


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(UPPER))


def brute_force(docs, items, n=13):
    """Every document window against every benchmark window."""
    windows = {}
    for item, text in items:
        w = _words(text)
        for i in range(max(1, len(w) - n + 1) if w else 0):
            windows.setdefault(tuple(w[i : i + n]), set()).add(str(item))
    out = []
    for doc, text in docs:
        w, hit, found = _words(text), set(), set()
        for size in {len(k) for k in windows}:
            for i in range(len(w) - size + 1):
                if tuple(w[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found |= windows[tuple(w[i : i + size])]
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out.append((doc, len(w), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(w)))
    return Counter(out)


ITEM = " ".join(f"word{i}" for i in range(20))
ITEMS = [(1, ITEM), (2, "Short item"), (3, "one"), (10, ITEM), (4, None), (5, "...")]
DOCS = [
    (1, "before " + ITEM.upper() + " after"),
    (2, "x " * 500 + "SHORT, item! " + "y " * 3),
    (3, None),
    (None, ""),
    (4, "nothing to see, word1 word2"),
    (5, "one"),
    (5, "one"),
    (6, (ITEM + " -- ") * 30 + "É é"),
]


def test_small_rows_match_brute_force(spark, make_docs, scratch):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = decontamination.find_benchmark_text(make_docs(DOCS), items, scratch)
    got = Counter(
        (r["doc_id"], r["n_words"], r["n_hit"], len(r["items"]), hashlib.sha256(",".join(r["items"]).encode()).hexdigest(),
         r["n_hit"] > 0 and 20 * r["n_hit"] >= r["n_words"])
        for r in found.collect()
    )
    assert got == brute_force(DOCS, ITEMS)


def test_a_full_hash_set_only_lets_more_windows_pass(spark, make_docs, scratch, monkeypatch):
    monkeypatch.setattr(decontamination, "SLOTS", 2)
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = decontamination.find_benchmark_text(make_docs(DOCS), items, scratch).collect()
    expected = brute_force(DOCS, ITEMS)
    assert sorted(r["n_hit"] for r in found) == sorted(k[2] for k in expected.elements())
    assert dict(spark.read.parquet(f"{scratch}/scanned").dtypes)["found"] == "array<struct<start:int,past:int,hash:bigint>>"


def test_removal(spark, make_docs, scratch):
    items = spark.createDataFrame([(1, "alpha beta gamma")], "item_id long, text string")
    docs = make_docs([(1, "Alpha, beta gamma! rest"), (2, "clean text"), (3, None), (4, "w " * 100 + "alpha beta gamma tail")])
    kept = decontamination.drop_contaminated(docs, items, scratch + "/a")
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {2, 3, 4}
    cut = {r["doc_id"]: r["text"] for r in decontamination.remove_spans(docs, items, scratch + "/b").collect()}
    assert cut == {1: "rest", 2: "clean text", 3: None, 4: "w " * 100 + "tail"}


def test_empty_tables(spark, make_docs, scratch):
    none = spark.createDataFrame([], "item_id long, text string")
    found = decontamination.find_benchmark_text(make_docs(DOCS), none, scratch + "/a").collect()
    assert len(found) == len(DOCS) and not any(r["n_hit"] for r in found)
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert decontamination.find_benchmark_text(make_docs([]), items, scratch + "/b").count() == 0


def test_whole_table(spark, corpus_dir):
    read = lambda t, i: [tuple(r) for r in spark.read.parquet(os.path.join(corpus_dir, t)).select(i, "text").collect()]
    got = Counter(tuple(r) for r in decontamination.benchmark_overlap(spark, corpus_dir).collect())
    assert got == brute_force(read("documents.parquet", "doc_id"), read("benchmark.parquet", "item_id"))
