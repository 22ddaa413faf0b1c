from __future__ import annotations

import zlib
from collections import Counter

from cohortlake.llm import sharding


def _check(rows, docs, shards=16):
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in rows) == Counter(
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in docs
    )
    slots = {s: sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(shards)}
    assert all(v == list(range(len(v))) for v in slots.values())
    return [len(v) for v in slots.values()]


def test_counts_differ_by_at_most_one_with_odd_and_repeated_rows(spark, make_docs, scratch):
    docs = [(i, f"text {i}") for i in range(500)] + [(7, "same")] * 300 + [(None, None), (None, ""), (3, "é" * 50_000)]
    rows = sharding.shard_documents(make_docs(docs), scratch).collect()
    counts = _check(rows, docs)
    assert max(counts) - min(counts) <= 1


def test_empty_table(make_docs, scratch):
    assert sharding.shard_documents(make_docs([]), scratch).count() == 0


def test_overflow_moves_clockwise_and_few_rows_move():
    counts = {c: 3 for c in range(0, sharding.RING_CELLS, 4)}

    def homes(shards, slack):
        return {(p[0], r): p[3] for p in sharding.place_cells(counts, shards, slack) for r in range(p[1], p[2])}

    before, after = homes(16, 0.25), homes(17, 0.25)
    assert before.keys() == after.keys() and len(before) == sum(counts.values())
    assert max(Counter(before.values()).values()) <= -(-1.25 * len(before) // 16)
    moved = sum(before[k] != after[k] for k in before)
    assert moved < 0.25 * len(before)


def test_whole_table(spark, corpus_dir):
    docs = [tuple(r) for r in spark.read.parquet(f"{corpus_dir}/documents.parquet").select("doc_id", "text").collect()]
    df = sharding.document_shards(spark, corpus_dir)
    assert df.columns[:7] == ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]
    counts = _check(df.collect(), docs)
    assert max(counts) - min(counts) <= 1
