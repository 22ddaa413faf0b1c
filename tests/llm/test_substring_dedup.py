from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np

from cohortlake.llm import substring_dedup


def brute_force(docs, n=35):
    """Count every window of every document."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in docs]
    seen = Counter(tuple(w[i : i + n]) for w in words for i in range(len(w) - n + 1))
    out = Counter()
    for (doc, _), w in zip(docs, words):
        gone = {j for i in range(len(w) - n + 1) if seen[tuple(w[i : i + n])] > 1 for j in range(i, i + n)}
        kept = " ".join(x for j, x in enumerate(w) if j not in gone)
        out[doc, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()] += 1
    return out


def _results(docs, scratch):
    found = {bytes(r["text_key"]): r for r in substring_dedup.repeated_passages(docs, scratch).collect()}
    out = Counter()
    for r in docs.select("doc_id", "text").collect():
        f = found[hashlib.md5((r["text"] or "").encode()).digest()]
        out[r["doc_id"], f["n_words"], f["n_removed"], hashlib.sha256(f["kept"].encode()).hexdigest()] += 1
    return out


def test_cover_holds_every_difference():
    differences = {(a - b) % substring_dedup.PERIOD for a in substring_dedup.COVER for b in substring_dedup.COVER}
    assert differences == set(range(substring_dedup.PERIOD))


def test_window_hashes_depend_on_the_words_alone():
    words = np.arange(1, 200, dtype=np.uint64)
    twice = np.concatenate([words[:7], words])
    assert (substring_dedup.window_hashes(words, np.arange(50), 35) == substring_dedup.window_hashes(twice, np.arange(7, 57), 35)).all()


def test_passages_at_all_offsets(make_docs, scratch):
    rng = random.Random(3)
    text = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    passages = [text(n) for n in (34, 35, 36, 60, 120)]
    docs = [(i, f"{text(rng.randrange(40))}\n{rng.choice(passages)} {text(rng.randrange(30))}\t{rng.choice(passages)}") for i in range(150)]
    docs += [(200, passages[3]), (200, passages[3]), (201, None), (None, ""), (202, "a " * 30_000), (203, "é " * 36), (204, text(34)), (205, text(35))]
    assert _results(make_docs(docs), scratch) == brute_force(docs)


def test_other_texts_stay_as_they_are(make_docs, scratch):
    twice = " ".join(map(str, range(40)))
    docs = make_docs([(1, f"a  b\n{twice}"), (2, f"{twice} end"), (3, "not\ttouched"), (4, None)])
    cut = substring_dedup.remove_repeated_passages(docs, scratch)
    assert cut.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in cut.collect()} == {1: "a b", 2: "end", 3: "not\ttouched", 4: None}


def test_empty_table(make_docs, scratch):
    assert substring_dedup.repeated_passages(make_docs([]), scratch).count() == 0


def test_whole_table(spark, corpus_dir):
    docs = [tuple(r) for r in spark.read.parquet(f"{corpus_dir}/documents.parquet").select("doc_id", "text").collect()]
    assert Counter(tuple(r) for r in substring_dedup.document_passages(spark, corpus_dir).collect()) == brute_force(docs)


def test_answers_do_not_multiply_with_the_number_of_partitions(spark, make_docs, scratch, monkeypatch):
    monkeypatch.setattr(substring_dedup, "MIN_PORTION_CHARS", 20_000)
    monkeypatch.setattr(substring_dedup, "BUCKET_CHARS", 100_000)
    rows = []
    real = substring_dedup._repeated

    def counted(*args):
        found = real(*args)
        rows[-1] += found.count()
        return found

    monkeypatch.setattr(substring_dedup, "_repeated", counted)
    rng = random.Random(1)
    words = [f"w{rng.randrange(3_000)}" for _ in range(2_000)]
    places = [rng.randrange(1_800) for _ in range(400)]
    docs = make_docs([(i, " ".join([str(i), *words[k : k + 150]])) for i, k in enumerate(places)])
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in (8, 40):
            rows.append(0)
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            substring_dedup.repeated_passages(docs, f"{scratch}/{partitions}").count()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    assert 0 < rows[1] <= rows[0] * 1.2
