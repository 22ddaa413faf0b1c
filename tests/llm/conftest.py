"""Helpers for the corpus operators' tests."""

from __future__ import annotations

import os

import pytest

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def corpus_dir(data_dir) -> str:
    return os.path.join(data_dir, "odd")


@pytest.fixture()
def make_docs(spark):
    """Documents from (doc_id, text) pairs; the other columns hold filler."""

    def make(rows):
        return spark.createDataFrame([(i, t, "en", None, None if t is None else len(t)) for i, t in rows], DOC_SCHEMA)

    return make
