from __future__ import annotations

import hashlib
import os

import corpus_pipeline
from cohortlake.llm import byte_bpe


def _stages(spark, source, docs, folder):
    counts = [docs.count()]
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        columns = docs.columns
        stage(spark, docs, source).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
        counts.append(docs.count())
        assert docs.columns == columns or i == len(corpus_pipeline.STAGES) - 1
    return counts, docs


def test_every_stage_takes_effect_and_keeps_clean_documents(spark, corpus_dir, make_docs, scratch):
    clean = " ".join(f"clean{i}" for i in range(50))
    item = spark.read.parquet(os.path.join(corpus_dir, "benchmark.parquet")).filter("length(text) > 150").orderBy("item_id").first()["text"]
    near = [f"near{i}" for i in range(2_000)]
    docs = [(1, clean), (2, clean.upper()), (3, item), (4, " ".join(near)), (5, " ".join([*near[:-1], "changed"])), (None, None), (6, "")]
    own = spark.read.parquet(os.path.join(corpus_dir, "documents.parquet"))
    everything = own.unionByName(make_docs([(None if i is None else 10**6 + i, t) for i, t in docs]))
    counts, tokens = _stages(spark, corpus_dir, everything, scratch)
    assert counts[0] > counts[1] > counts[2] > counts[3] > counts[4] == counts[5]
    kept = byte_bpe.decode_documents(tokens, os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)).filter(f"doc_id > {10**6}")
    assert all(hashlib.sha256(r["text"].encode()).hexdigest() == r["decoded_sha256"] for r in kept.collect())
    digests = {r["doc_id"]: r["decoded_sha256"] for r in tokens.filter(f"doc_id = {10**6 + 2}").collect()}
    assert digests == {10**6 + 2: hashlib.sha256(clean.upper().encode()).hexdigest()}
    assert {r["doc_id"] - 10**6 for r in kept.select("doc_id").collect()} <= {2, 4, 6}
    assert {2, 4} <= {r["doc_id"] - 10**6 for r in kept.select("doc_id").collect()}


def test_empty_table(spark, corpus_dir, make_docs, scratch):
    counts, _ = _stages(spark, corpus_dir, make_docs([]), scratch)
    assert counts == [0] * 6
