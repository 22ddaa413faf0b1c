"""Personal data in texts.  All addresses and numbers here are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from cohortlake.llm import personal_data
from cohortlake.llm.personal_data import KINDS, Graph, SkipChainField, find_spans, pattern_spans

PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]


def _luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (2 if i % 2 else 1)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def brute_force(text):
    """The plain patterns, each followed by its test."""
    digits = lambda t: re.sub("[^0-9]", "", t)
    tests = [
        lambda t: True,
        lambda t: all(int(p) <= 255 for p in t.split(".")),
        lambda t: 12 <= len(digits(t)) <= 19 and _luhn(digits(t)),
        lambda t: 9 <= len(digits(t)) <= 15,
    ]
    found = [(m.start(), k, m.end()) for k, (p, ok) in enumerate(zip(PATTERNS, tests), 1) for m in re.finditer(p, text or "") if ok(m[0])]
    return sorted(found)


CARD = "4465758382889437"
SAMPLE = [f"call +1 ({a}) 555-{b} or write to m{a}.x@mail{a}.example.com from 10.0.{a % 256}.7, card {CARD}" for a in range(200, 260) for b in (1234, 4321)]


@pytest.fixture(scope="module")
def field(spark):
    rows = [(t + extra,) for t in SAMPLE for extra in ("", " in 2020, page 17, +1 (299) 555-0000 and again +1 (299) 555-0000")]
    return personal_data.learn_field(spark.createDataFrame(rows, "text string"))


def test_patterns_on_random_text():
    rng = random.Random(2)
    pieces = ["@", ".", "+", "-", " ", "(", ")", "1", "23", "255", "256", "007", "a", "b.c", "é", "1.2.3.4", "x@y.z", CARD, "+1 555 123 4567", "_", "%"]
    for _ in range(20_000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(1, 14)))
        assert pattern_spans(text) == brute_force(text), text


def test_long_runs_are_read_once():
    for text in ("1" * 300_000, "a" * 300_000 + "@", "1." * 150_000, "+1" + " " * 300_000, "@" * 100_000, "1-" * 100_000 + "@a"):
        assert len(pattern_spans(text)) in (0, len(text) // 8, 1)


def test_messages_give_exact_beliefs_on_a_tree():
    rng = np.random.default_rng(3)
    field = SkipChainField({f: rng.normal(size=5) for f in "abc"}, rng.normal(size=(10, 9)), rng.normal(size=(2, 5)))
    graph = Graph([(0, 1)] * 4, list("abca"), [-1, -1, 5, -1], [(0, 1, 0), (1, 2, 1), (1, 3, 2)])
    scores = {}
    for labels in itertools.product(range(9), repeat=4):
        if labels[2] != 5 or any(labels[i] in (2, 4, 6, 8) for i in (0, 3)):
            continue
        score = sum(field.forms[f][personal_data._KIND[y]] for f, y in zip("aba", (labels[0], labels[1], labels[3])))
        score += sum(field.chain[-1, labels[i]] for i in (0, 3))
        scores[labels] = np.exp(score + sum(field.links[k][labels[a], labels[b]] for a, b, k in graph.links))
    total = sum(scores.values())
    expected = np.array([[sum(s for y, s in scores.items() if y[i] == label) / total for label in range(9)] for i in range(4)])
    assert np.allclose(field.beliefs(graph), expected, atol=1e-3)


def _added(text, field):
    return [(KINDS[k - 1], text[a:b]) for a, k, b in find_spans(text, field)[1]]


def test_numbers_that_run_into_each_other(field):
    assert _added(f"cards {CARD} {CARD} lost", field) == [("card", CARD)] * 2


def test_a_repeated_number_is_found_by_its_first_mention(field):
    assert _added("call +1 (743) 555-3824 now; later (743) 555-3824 again", field) == [("phone", "(743) 555-3824")]
    assert ("phone", "(743) 555-3824") not in _added("later (743) 555-3824 again", field)


def test_ordinary_numbers_are_left_alone(field):
    assert _added("in 2020, 17 of 350 people @ home read pages 3-4 of a1b2 for 4465758382889438", field) == []


def test_odd_rows(make_docs, field):
    docs = make_docs([(1, None), (2, ""), (None, SAMPLE[0]), (3, SAMPLE[0]), (3, SAMPLE[0]), (4, "+1 555 " * 50_000)])
    found = personal_data.span_lists(docs, field).collect()
    assert len(found) == 6
    assert {r["doc_id"]: (r["n_email"], r["n_ip"], r["n_card"], r["n_phone"]) for r in found if r["doc_id"] != 4} == {
        1: (0, 0, 0, 0), 2: (0, 0, 0, 0), None: (1, 1, 1, 1), 3: (1, 1, 1, 1)
    }


def test_masked_texts(make_docs, field):
    docs = make_docs([(1, f"é x@y.org {CARD}!"), (2, "none"), (3, None)]).selectExpr("*", "1 as spans")
    masked = personal_data.mask_personal_data(docs, field)
    assert masked.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in masked.collect()} == {1: "é [email] [card]!", 2: "none", 3: None}


def test_empty_table(make_docs):
    docs = make_docs([])
    assert personal_data.span_lists(docs, personal_data.learn_field(docs)).count() == 0


def test_whole_table(spark, corpus_dir):
    texts = dict(map(tuple, spark.read.parquet(f"{corpus_dir}/documents.parquet").select("doc_id", "text").collect()))
    found = personal_data.document_personal_data(spark, corpus_dir).collect()
    assert {r["doc_id"] for r in found} == set(texts)
    for row in found:
        base = [f"{KINDS[k - 1]}:{a}:{b}" for a, k, b in brute_force(texts[row["doc_id"]])]
        assert row["base_sha256"] == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert set(base) <= set(row["spans"].split(","))
        assert [row[f"n_{kind}"] for kind in KINDS] == [sum(b.startswith(kind) for b in base) for kind in KINDS]
