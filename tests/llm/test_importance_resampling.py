from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np

from cohortlake.llm import importance_resampling as resampling

UPPER = {c: c + 32 for c in range(65, 91)}


def _features(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(UPPER))


def brute_force(docs, target, percent=10, min_words=20, buckets=10_000):
    """Weights summed feature by feature, and one sort of all documents."""
    bucket = lambda word: zlib.crc32(word.encode()) % buckets
    corpus = Counter(bucket(w) for _, t in docs for w in _features(t))
    wanted = Counter(bucket(w) for t in target for w in _features(t))
    s, t = sum(corpus.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s + buckets) / ((corpus[b] + 1) * (t + buckets))))
    rows = []
    for doc, text in docs:
        words = _features(text)
        weight = sum(gain(bucket(w)) for w in words)
        h = int(hashlib.sha256(f"2024:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        rows.append([doc, len(words), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    eligible = sorted((r for r in rows if r[1] >= min_words), key=lambda r: (-r[3], r[0] is not None, r[0]))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], 1):
        row[4] = rank
    return Counter(map(tuple, rows))


def test_planes_sum_gains_exactly():
    rng = np.random.default_rng(1)
    gains = rng.integers(-9_000, 9_000, 1_003)
    planes = resampling.GainPlanes(gains)
    for size in (1, 10, 5_000):
        features = rng.integers(0, rng.integers(1, 1_003), size)
        assert planes.weight(features) == gains[features].sum()
    assert resampling.GainPlanes(np.zeros(7, np.int64)).weight(np.array([1, 1])) == 0


def test_runs_of_words_are_features():
    n_words, buckets = resampling.feature_buckets("A b-C", 997, max_run=3)
    assert n_words == 3
    assert buckets.tolist() == [zlib.crc32(f) % 997 for f in (b"a", b"b", b"c", b"a b", b"b c", b"a b c")]


ODD = [(1, None), (2, ""), (3, "--"), (None, "target words " * 30), (4, "word " * 100_000), (5, "É x1 " * 15), (5, "É x1 " * 15)]


def test_small_rows(make_docs, scratch):
    docs = ODD + [(i, " ".join(f"w{i * k % 97}" for k in range(15 + i % 10))) for i in range(10, 200)]
    target = ["w1 w2 w3 w4", None, "Target words"]
    found = resampling.resampling_scores(make_docs(docs), make_docs(list(enumerate(target))), scratch)
    assert Counter(tuple(r) for r in found.collect()) == brute_force(docs, target)


def test_drawn_documents_keep_all_columns(make_docs, scratch):
    docs = make_docs(ODD).selectExpr("*", "1 as position", "2 as drawn_id", "3 as score")
    drawn = resampling.resample(docs, make_docs([(1, "target words")]), scratch, percent=50)
    assert drawn.columns == docs.columns
    assert {r["doc_id"] for r in drawn.collect()} == {None, 5}


def test_empty_tables(make_docs, scratch):
    assert resampling.resampling_scores(make_docs([]), make_docs([]), scratch).count() == 0


def test_whole_table(spark, corpus_dir):
    read = lambda name, *columns: [tuple(r) for r in spark.read.parquet(f"{corpus_dir}/{name}.parquet").select(*columns).collect()]
    expected = brute_force(read("documents", "doc_id", "text"), [t for t, in read("benchmark", "text")])
    assert Counter(tuple(r) for r in resampling.document_resampling(spark, corpus_dir).collect()) == expected
