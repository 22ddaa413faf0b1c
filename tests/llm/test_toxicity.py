from __future__ import annotations

import itertools
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlake.llm import toxicity
from cohortlake.llm.toxicity import Lexicon


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_automaton_accepts_exactly_the_words_within_one_edit():
    terms = ["aabba", "abab", "bbbbbb", "stem*"]
    lexicon = Lexicon(dict.fromkeys(terms, 1.0))
    for size in (4, 5, 6):
        for word in map("".join, itertools.product("ab", repeat=size)):
            near = any(_edits(word, t) == 1 and max(size, len(t)) >= toxicity.FUZZY_LETTERS for t in terms[:3])
            assert lexicon.match(word) == (2 if word in terms else int(near))
    assert [lexicon.match(w) for w in ("stem", "stemming", "ste", "sten")] == [2, 2, 0, 0]


def test_stems_accept_words_that_begin_within_one_edit():
    for stem in ("abbab", "aababb", "bbabaab"):
        lexicon = Lexicon({stem + "*": 1.0})
        for size in range(4, 10):
            for word in map("".join, itertools.product("ab", repeat=size)):
                near = any(_edits(word[:n], stem) <= 1 for n in range(size + 1))
                assert lexicon.match(word) == (2 if word.startswith(stem) else int(near))


def test_misspelled_inflections_and_dropped_letters():
    # Made-up misspellings of an insult.
    for term in ("idiot", "idiot*"):
        assert [Lexicon({term: 1.0}).match(w) for w in ("idiot", "idot", "idiott", "iddiot", "calm")] == [2, 1, 2 if "*" in term else 1, 1, 0]
    assert [Lexicon({"idiot*": 1.0}).match(w) for w in ("idiots", "idotic", "iddiots", "idjots")] == [2, 1, 1, 1]


def test_quotation_counts_apart():
    lexicon = Lexicon({"dreadful": 1.0})
    direct = toxicity.features("you are a dreadful person", lexicon)
    quoted = toxicity.features('the critic wrote "a dreadful film" in the paper', lexicon)
    assert direct[0] > 0 == direct[1] and quoted[1] > 0 == quoted[0] and direct[3] > quoted[3]
    assert toxicity.features("a dreadfull one", lexicon)[2] > 0


@pytest.fixture()
def corpus(spark, make_docs):
    # Made-up texts: label 1 goes with an invented insult.
    rng = np.random.default_rng(1)
    word = lambda: "".join(rng.choice(list("abcdefgh"), 6))
    docs = [(i, " ".join([word() for _ in range(30)] + ["zonkhead"] * 2 * (i % 5 == 0))) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    return make_docs([*docs, (900, None), (901, ""), (902, "zonkhaed zonkhead " * 9), (None, "calm"), (1, "calm")]), labels


def test_toxic_documents_go_and_the_rest_stays_whole(corpus, scratch):
    docs, labels = corpus
    kept = toxicity.drop_toxic(docs.withColumnRenamed("n_chars", "score"), labels, scratch)
    assert kept.columns == ["doc_id", "text", "lang", "source", "score"]
    ids = [r["doc_id"] for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == sorted([i for i in range(400) if i % 5] + [900, 901, 1]) and None in ids


def test_documents_with_only_misspelled_terms_go(corpus, make_docs, scratch):
    # Made-up misspellings of the invented insult and of an inflected form.
    docs, labels = corpus
    more = make_docs([(910, "you zokhead and zonkheadd " * 5), (911, "calm words and nothing else " * 5)])
    ids = {r["doc_id"] for r in toxicity.drop_toxic(docs.unionByName(more), labels, scratch).collect()}
    assert 910 not in ids and 911 in ids


def test_words_of_clean_documents_are_no_misspellings(spark):
    sample = spark.createDataFrame([("you lose a game", 0), ("what a looser", 1)], "text string, label int")
    lexicon = Lexicon({"loser": 1.0}, toxicity.learn_ordinary(sample, {"loser": 1.0}))
    assert [lexicon.match(w) for w in ("loser", "lose", "looser")] == [2, 0, 1]


def test_without_documents_or_labels(spark, make_docs, scratch):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    docs = make_docs([(1, "text")])
    assert toxicity.drop_toxic(docs, none, scratch + "/a").count() == 1
    assert toxicity.drop_toxic(docs.limit(0), none, scratch + "/b").count() == 0


def test_held_out_accuracy_in_each_language(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.1"
    docs, labels = (spark.read.parquet(f"{source}/{name}.parquet") for name in ("documents", "labels"))
    terms, ordinary, weights = toxicity.train(docs, labels, scratch)
    lexicon = Lexicon(terms, ordinary)

    def predicted(text):
        return toxicity.sigmoid(np.array(toxicity.features(text, lexicon)) @ weights[:-1] + weights[-1]) >= toxicity.TOXIC_SCORE

    def misspelled(text):  # the second letter of every term left out
        return re.sub(r"\w+", lambda m: m[0][0] + m[0][2:] if lexicon.match(m[0]) == 2 else m[0], text.lower())

    rows = docs.join(labels, "doc_id").filter((toxicity.fold(toxicity.FOLDS) == toxicity.HELD_OUT) & F.col("text").isNotNull()).collect()
    for lang in {r["lang"] for r in rows if r["toxic"] == 1}:
        toxic = [r["text"] for r in rows if r["lang"] == lang and r["toxic"] == 1]
        assert np.mean([predicted(t) for t in toxic]) > 0.9
        assert np.mean([predicted(misspelled(t)) for t in toxic]) > 0.9
        assert np.mean([predicted(r["text"]) for r in rows if r["lang"] == lang and r["toxic"] == 0]) < 0.01
