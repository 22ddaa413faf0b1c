from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest

from cohortlake.llm import binary_fuse, exact_dedup

UPPER = {c: c + 32 for c in range(65, 91)}


@pytest.mark.parametrize("n", [0, 1, 2, 3, 10, 1_000, 200_000])
def test_filter_holds_its_keys_and_few_others(n):
    rng = np.random.default_rng(n)
    keys, others = rng.integers(0, 2**63, n, dtype=np.uint64), rng.integers(2**63, 2**64, 50_000, dtype=np.uint64)
    packed = binary_fuse.build(keys)
    assert binary_fuse.contains(packed, keys).all()
    assert binary_fuse.contains(packed, others).mean() < 0.01
    assert n < 1_000 or len(packed) < 1.6 * n


def brute_force(docs):
    groups = {}
    for i, t in docs:
        groups.setdefault((t or "").translate(UPPER), []).append(i)
    out = Counter()
    for i, t in docs:
        body = (t or "").translate(UPPER)
        keep = max((x for x in groups[body] if x is not None), default=None)
        out[i, keep, len(groups[body]), i == keep, hashlib.sha256(body.encode()).hexdigest()] += 1
    return out


DOCS = [(i, f"Text {i % 7}") for i in range(60)] + [(61, None), (62, ""), (None, "text 3"), (5, "Text 5"), (63, "É"), (64, "é"), (65, "x" * 200_000)]


def test_small_rows(make_docs, scratch):
    assert Counter(tuple(r) for r in exact_dedup.find_copies(make_docs(DOCS), scratch).collect()) == brute_force(DOCS)


def test_one_row_of_each_text_stays(make_docs, scratch):
    docs = make_docs([*DOCS, *DOCS])
    kept = exact_dedup.drop_copies(docs, scratch)
    assert kept.columns == docs.columns
    assert Counter(r["doc_id"] for r in kept.collect()) == Counter({k[0] for k in brute_force(DOCS) if k[3]})


def test_empty_table(make_docs, scratch):
    assert exact_dedup.find_copies(make_docs([]), scratch).count() == 0


def test_whole_table(spark, corpus_dir):
    docs = [tuple(r) for r in spark.read.parquet(f"{corpus_dir}/documents.parquet").select("doc_id", "text").collect()]
    assert Counter(tuple(r) for r in exact_dedup.document_copies(spark, corpus_dir).collect()) == brute_force(docs)
