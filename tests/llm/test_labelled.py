from __future__ import annotations

from cohortlake.llm.labelled import labelled_sample


def test_a_repeated_id_gives_one_row(spark, make_docs, scratch):
    docs = make_docs([(1, f"text {i:03}") for i in range(500)] + [(1, None), (2, "other"), (3, None)])
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, 0), (3, 0)], "doc_id long, toxic int")
    sample = labelled_sample(docs, labels, "toxic", 4, -1, scratch + "/sample")
    assert sorted(map(tuple, sample.collect())) == [("", 0), ("other", 0), ("text 499", 1)]
