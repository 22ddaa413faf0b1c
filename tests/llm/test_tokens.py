from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
import tiktoken

from cohortlake.llm import byte_bpe, token_counts

TEXTS = ["", None, "It's 12  words,\n\n don't\t split　here \x00\x01", "漢字 🙂 é ▁ <unk>", "a" * 30_000, " \r\n ", "same", "same"]


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)


@pytest.fixture(scope="module")
def reference(rank_file):
    ranks = {t: i for i, t in enumerate(byte_bpe.read_ranks(rank_file))}
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_and_round_trip(make_docs, rank_file, reference):
    docs = make_docs(enumerate(TEXTS))
    encoded = byte_bpe.encode_documents(docs, rank_file)
    ids = {r["doc_id"]: r["token_ids"] for r in encoded.collect()}
    assert ids == {i: reference.encode_ordinary(t or "") for i, t in enumerate(TEXTS)}
    back = {r["doc_id"]: r["text"] for r in byte_bpe.decode_documents(encoded, rank_file).collect()}
    assert back == {i: t or "" for i, t in enumerate(TEXTS)}
    assert set(encoded.columns) == {"doc_id", "lang", "source", "n_chars", "token_ids"}


def test_digests_of_the_whole_table(spark, corpus_dir, reference):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet").select("doc_id", "text").collect()
    expected = Counter()
    for doc, text in docs:
        ids = reference.encode_ordinary(text or "")
        expected[doc, len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()] += 1
    assert Counter(tuple(r) for r in byte_bpe.encoded_documents(spark, corpus_dir).collect()) == expected


def test_empty_table(make_docs, rank_file):
    assert byte_bpe.encode_documents(make_docs([]), rank_file).count() == 0
    assert token_counts.length_histogram(make_docs([]), rank_file).count() == 0


def test_limit_totals_match_brute_force(spark, corpus_dir, reference):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet").select("text").collect()
    lengths = [len(reference.encode_ordinary(r[0] or "")) for r in docs]
    totals = token_counts.context_limit_totals(spark, corpus_dir).cache()
    rows = totals.collect()
    assert {r["n_tokens"]: r["n_docs"] for r in rows} == Counter(lengths)
    for r in rows:
        longer = [n for n in lengths if n > r["n_tokens"]]
        assert (r["docs_over"], r["tokens_over"]) == (len(longer), sum(longer))
        assert r["truncated_tokens"] == sum(min(n, r["n_tokens"]) for n in lengths)
    for limit in (0, 1, 100, 1_000, 10**7):
        assert token_counts.truncated_total(totals, limit) == sum(min(n, limit) for n in lengths)
    assert token_counts.length_at_quantile(totals, 0.5) == sorted(lengths)[(len(lengths) - 1) // 2]
