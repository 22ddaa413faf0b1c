"""Columns of the user's own that are called like the operators' helper columns."""

from __future__ import annotations

import pytest

from cohortlake.llm import decontamination, exact_dedup, simhash, substring_dedup, toxicity

NAMES = ["digest", "text_key", "spans", "kept", "toxicity", "kept_id", "position"]


@pytest.fixture()
def docs(make_docs):
    rows = [(1, "same words here"), (2, "same words here"), (3, "other words " * 20), (4, None)]
    return make_docs(rows).selectExpr("*", *[f"concat('{name} of ', doc_id) as {name}" for name in NAMES])


def test_dropping_operators_keep_their_values(spark, docs, scratch):
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    items = spark.createDataFrame([(1, "same words")], "item_id long, text string")
    results = {
        "copies": exact_dedup.drop_copies(docs, f"{scratch}/1"),
        "near copies": simhash.drop_near_duplicates(docs, f"{scratch}/2"),
        "toxic": toxicity.drop_toxic(docs, labels, f"{scratch}/3"),
        "benchmark": decontamination.drop_contaminated(docs, items, f"{scratch}/4"),
        "benchmark words": decontamination.remove_spans(docs, items, f"{scratch}/5"),
        "passages": substring_dedup.remove_repeated_passages(docs, f"{scratch}/6"),
    }
    for name, result in results.items():
        assert result.columns == docs.columns, name
        rows = result.collect()
        assert rows and all(r[c] == f"{c} of {r['doc_id']}" for r in rows for c in NAMES), name
