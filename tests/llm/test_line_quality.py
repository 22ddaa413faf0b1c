from __future__ import annotations

import itertools

import numpy as np

from cohortlake.llm import line_quality


def test_marginals_match_the_sum_over_all_labellings():
    rng = np.random.default_rng(0)
    lengths, bond = [3, 1, 6, 2], 0.7
    scores = rng.normal(size=sum(lengths))
    ahead, behind, alike = line_quality.Chains(lengths).marginals(scores, bond)
    good = line_quality.sigmoid(ahead + behind)
    for start, n in zip(np.cumsum([0, *lengths]), lengths):
        own, total, chance, same = scores[start : start + n], 0.0, np.zeros(n), np.zeros(n - 1)
        for labels in itertools.product((0, 1), repeat=n):
            y = np.array(labels)
            weight = np.exp((own * y).sum() + bond * (y[1:] == y[:-1]).sum())
            total, chance, same = total + weight, chance + weight * y, same + weight * (y[1:] == y[:-1])
        np.testing.assert_allclose(good[start : start + n], chance / total)
        np.testing.assert_allclose(alike[start : start + n - 1], same / total)


def test_odd_texts_get_a_score(make_docs):
    texts = [None, "", "\n\n\n", "word", "é" * 100_000, "a b.\n" * 5_000, "same", "same"]
    weights = np.linspace(-1, 1, line_quality.N_FEATURES + 2)
    docs = make_docs(enumerate(texts))
    rows = line_quality.score_documents(docs.withColumnRenamed("lang", "score"), weights).collect()
    assert len(rows) == len(texts) and all(0 <= r["score"] <= 1 for r in rows)
    assert line_quality.score_documents(docs.limit(0), weights).count() == 0


def test_without_labels(spark, make_docs, scratch):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert not line_quality.train(make_docs([(1, "text")]), none, scratch).any()


def test_held_out_accuracy(spark, data_dir):
    source = f"{data_dir}/sf0.1"
    scored = line_quality.document_quality(spark, source)
    assert scored.count() == spark.read.parquet(f"{source}/documents.parquet").count()
    rows = scored.filter("held_out").join(spark.read.parquet(f"{source}/labels.parquet"), "doc_id").select("predicted", "quality").collect()
    assert np.mean([r["predicted"] == r["quality"] for r in rows]) > 0.97
