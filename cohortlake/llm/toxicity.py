"""Toxicity scores from a learned lexicon that also catches misspelled terms.

The lexicon holds words and word stems that set toxic documents apart in the
labelled sample.  It is kept as a trie.  For each word of a text, a Levenshtein
automaton accepts everything within one edit of that word, or of a beginning of
it for stems; running it over the trie finds the lexicon's terms without
comparing the word with each of them.
The words around a hit then tell abuse from quotation.
"""

from __future__ import annotations

import math
import os
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from cohortlake.llm.labelled import fit_logistic, fold, labelled_sample, sigmoid
from cohortlake.llm.names import free_name
from cohortlake.session import new_run_folder

# A document is rejected from this score on.
TOXIC_SCORE = 0.3
# Fold of the ids whose labels are never learned from, of how many.
HELD_OUT, FOLDS = 2, 4

# How strongly a term must point to toxic documents (logarithm of the ratio of its rates).
# Beyond the upper ratio a term gains little, so a frequent stem beats its rarer forms.
MIN_LOG_RATIO, MAX_LOG_RATIO = 2.0, 3.0
# Ratio from which a hit counts in full; hits of less telling terms count in part.
SURE_LOG_RATIO = 5.0
# Toxic documents that a term must add at least, shared ones counted in part.
MIN_COVER = 3
STEM_LETTERS = range(3, 10)
# Shortest term that may match with an edit; a shorter whole word may still match a word of this length.
FUZZY_LETTERS = 5
# Words that begin with these many letters like a near word in this share of the
# clean documents are words of the language and no misspellings.
COMMON_LETTERS, COMMON_SHARE = 4, 0.01

# Words on each side of a hit that decide on its context.
CONTEXT_WORDS = 8
QUOTE_MARKS = frozenset('"“”„«»')
# Words that announce a quotation or talk about a word, in four languages.
QUOTE_WORDS = frozenset(
    "said says wrote quote quoted called word term dit écrit mot terme cité sagte schrieb zitat wort begriff dijo escribió palabra término cita".split()
)

_TOKEN = re.compile(r'\w+|["“”„«»]')
_REMEMBERED = 200_000


class Lexicon:
    """Terms in a trie, each with the weight of its hits: whole words, and stems
    written with a final '*'.

    The words in ``ordinary``, and those that begin like one of its entries with
    a final '*', are never taken for misspelled terms.
    """

    def __init__(self, terms: dict[str, float], ordinary: frozenset[str] = frozenset()):
        self.ordinary = ordinary
        self.trie: dict = {}
        for term, weight in terms.items():
            node = self.trie
            for letter in term.rstrip("*"):
                node = node.setdefault(letter, {})
            node["stem" if term.endswith("*") else "word"] = len(term.rstrip("*")), weight
        # One edit leaves the first or the second half of a term whole, so most
        # words are settled by looking up their beginnings and ends.  The second half
        # of a stem lies inside the word, at most one letter from its place.
        halves = [(t[: len(t) // 2], t[len(t) // 2 :]) for t in (term.rstrip("*") for term in terms)]
        self._heads, self._tails = ({h[k] for h in halves} for k in (0, 1))
        self._head_sizes, self._tail_sizes = ({len(h) for h in part} for part in (self._heads, self._tails))
        stems = [t[:-1] for t in terms if t.endswith("*") and len(t) > FUZZY_LETTERS]
        self._inner = {t[len(t) // 2 :] for t in stems}
        self._inner_places = {(at, at + len(t) - len(t) // 2) for t in stems for at in range(len(t) // 2 - 1, len(t) // 2 + 2)}
        self._known: dict[str, tuple[int, float]] = {}

    def _possible(self, word: str) -> bool:
        return (
            any(word[:n] in self._heads for n in self._head_sizes)
            or any(word[-n:] in self._tails for n in self._tail_sizes)
            or any(word[a:b] in self._inner for a, b in self._inner_places)
        )

    def match(self, word: str) -> int:
        """2 for a term of the lexicon, 1 for a word one edit away from one, else 0."""
        return self.hit(word)[0]

    def hit(self, word: str) -> tuple[int, float]:
        """How the word matches (see ``match``) and the weight of the term, 0 for none."""
        found = self._known.get(word)
        if found is None:
            if len(self._known) >= _REMEMBERED:
                self._known.clear()
            found = self._walk(word) if self._possible(word) else (0, 0.0)
            if found[0] == 1 and (word in self.ordinary or word[:COMMON_LETTERS] + "*" in self.ordinary):
                found = 0, 0.0
            self._known[word] = found
        return found

    def _walk(self, word: str) -> tuple[int, float]:
        """Run the word's automaton over the trie and return the best match.

        Bit i of ``exact`` (``edited``) is set if the letters so far equal the
        first i letters of the word with no (at most one) edit.
        """
        places: dict[str, int] = {}
        for i, letter in enumerate(word):
            places[letter] = places.get(letter, 0) | 1 << i
        end, full = 1 << len(word), (2 << len(word)) - 1
        fuzzy = len(word) >= FUZZY_LETTERS - 1
        best, waiting = (0, 0.0), [(self.trie, 1, 3 if fuzzy else 0)]
        while waiting:
            node, exact, edited = waiting.pop()
            if "stem" in node:
                size, weight = node["stem"]
                if exact or edited and size >= FUZZY_LETTERS:
                    best = max(best, (2 if exact else 1, weight))
            if "word" in node:
                size, weight = node["word"]
                if exact & end or edited & end and max(size, len(word)) >= FUZZY_LETTERS:
                    best = max(best, (2 if exact & end else 1, weight))
            for letter, below in node.items():
                if len(letter) == 1:
                    at = places.get(letter, 0)
                    after = (exact & at) << 1
                    changed = ((edited & at) << 1 | exact | exact << 1 | after << 1) & full if fuzzy else 0
                    if after or changed:
                        waiting.append((below, after, changed))
        return best


def _units(text: str) -> set[str]:
    """The words of a text and their stems."""
    words = {w for w in _TOKEN.findall(text.lower()) if len(w) >= 3}
    return words | {w[:n] + "*" for w in words for n in STEM_LETTERS if n <= len(w)}


def learn_terms(sample: DataFrame) -> dict[str, float]:
    """Terms that together cover the toxic documents of a (text, label) sample, with weights.

    Tasks count words and stems; those that point to toxic documents are taken
    greedily by the documents they add, where a document counts less with every
    term it already has.  Many copies of one document therefore add few terms,
    not all of their words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {0: Counter(), 1: Counter()}
        for batch in batches:
            for row in batch.to_pylist():
                seen[int(row["label"] == 1)].update(_units(row["text"]))
        units = list(seen[0].keys() | seen[1].keys())
        columns = [pa.array(units, pa.string())] + [pa.array([seen[k][u] for u in units], pa.int64()) for k in (1, 0)]
        yield pa.RecordBatch.from_arrays(columns, ["unit", "toxic", "clean"])

    totals = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = totals.get(1, 0), sum(n for k, n in totals.items() if k != 1)
    ratio = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    counted = sample.mapInArrow(count, "unit string, toxic long, clean long").groupBy("unit").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    chosen = counted.filter((F.col("toxic") >= max(3, toxic / 100)) & (ratio >= MIN_LOG_RATIO)).withColumn("ratio", ratio)
    ratios = {r["unit"]: r["ratio"] for r in chosen.select("unit", "ratio").collect()}
    gains = {unit: min(MAX_LOG_RATIO, ratio) + ratio / 10 for unit, ratio in ratios.items()}

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(_units(text.as_py()) & gains.keys()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.string()))], ["units"])

    holders: dict[str, set[int]] = {}
    for i, row in enumerate(sample.filter("label = 1").select("text").mapInArrow(find, "units array<string>").collect()):
        for unit in row["units"]:
            holders.setdefault(unit, set()).add(i)
    terms: dict[str, float] = {}
    covers: Counter = Counter()  # terms found so far in each toxic document
    while holders:
        adds = {unit: sum(1 / (1 + covers[i]) for i in docs) for unit, docs in holders.items()}
        best = max(adds, key=lambda u: (adds[u] * gains[u], not u.endswith("*"), len(u), u))
        if adds[best] < MIN_COVER:
            break
        terms[best] = min(1.0, ratios[best] / SURE_LOG_RATIO)
        covered, stem = holders.pop(best), best.rstrip("*")
        covers.update(covered)
        for unit, docs in holders.items():  # shorter and longer forms of the same term
            if unit.startswith(stem) or stem.startswith(unit.rstrip("*")):
                holders[unit] = docs - covered
    return terms


def learn_ordinary(sample: DataFrame, terms: dict[str, float]) -> frozenset[str]:
    """Words that are one edit from a term but that clean documents of a (text,
    label) sample use, and the beginnings that are common among them, with a '*'."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(terms)
        for batch in batches:
            seen: Counter = Counter()
            for text in batch["text"]:
                near = {w for w in _TOKEN.findall(text.as_py().lower()) if lexicon.match(w) == 1}
                seen.update(near | {w[:COMMON_LETTERS] + "*" for w in near})
            yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])

    clean = sample.filter("label != 1").select("text")
    common = max(MIN_COVER, COMMON_SHARE * clean.count())
    found = clean.mapInArrow(find, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return frozenset(r["word"] for r in found.filter(~F.col("word").endswith("*") | (F.col("n") >= common)).collect())


def features(text: str, lexicon: Lexicon) -> list[float]:
    """What the score depends on: direct, quoted and misspelled hits, their share
    of the words, and the most that one context window holds."""
    tokens = _TOKEN.findall(text.lower())
    hit = lexicon.hit
    hits = [(i, *found) for i, token in enumerate(tokens) if (found := hit(token))[0]]
    if not hits:
        return [0.0] * 5
    direct = quoted = misspelled = 0.0
    for i, kind, weight in hits:
        before, after = tokens[max(0, i - CONTEXT_WORDS) : i], tokens[i + 1 : i + 1 + CONTEXT_WORDS]
        if not QUOTE_MARKS.isdisjoint(before) and not QUOTE_MARKS.isdisjoint(after) or not QUOTE_WORDS.isdisjoint(before):
            quoted += weight
        elif kind == 2:
            direct += weight
        else:
            misspelled += weight
    places, sums = np.array([i for i, *_ in hits]), np.cumsum([0.0, *(weight for *_, weight in hits)])
    crowd = (sums[np.searchsorted(places, places + 2 * CONTEXT_WORDS, "right")] - sums[:-1]).max()
    share = 100 * (direct + misspelled + quoted / 4) / len(tokens)
    return [math.log1p(direct), math.log1p(quoted), math.log1p(misspelled), math.log1p(share), math.log1p(crowd)]


def misspell(text: str, lexicon: Lexicon) -> str:
    """The text with the third letter left out of every term of the lexicon."""
    return re.sub(r"\w+", lambda m: m[0][:2] + m[0][3:] if lexicon.match(m[0]) == 2 else m[0], text.lower())


def _feature_rows(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Features of each text as it is and with its terms misspelled, so that the
    weight of misspellings does not depend on how many the sample has."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            rows = [features(form, lexicon) for text in texts for form in (text, misspell(text, lexicon))]
            labels = [label for label in batch["label"].to_pylist() for _ in range(2)]
            yield pa.RecordBatch.from_arrays([pa.array(labels, pa.int32()), pa.array(rows, pa.list_(pa.float64()))], ["label", "x"])

    return texts.mapInArrow(compute, "label int, x array<double>")


def train(docs: DataFrame, labels: DataFrame, folder: str) -> tuple[dict[str, float], frozenset[str], np.ndarray]:
    """The lexicon's terms and ordinary words and the weights of the features, from ``labels`` (doc_id, toxic).

    Without toxic examples nothing is toxic."""
    sample = labelled_sample(docs, labels, "toxic", FOLDS, HELD_OUT, os.path.join(folder, "toxic_sample"))
    terms = learn_terms(sample.select("text", "label"))
    ordinary = learn_ordinary(sample, terms)
    rows = _feature_rows(sample.select("text", "label"), Lexicon(terms, ordinary)).collect()
    x, y = np.array([r["x"] for r in rows], float).reshape(-1, 5), np.array([r["label"] == 1 for r in rows], float)
    return terms, ordinary, fit_logistic(x, y) if y.any() else np.array([0.0] * 5 + [-10.0])


def score_documents(docs: DataFrame, model: tuple[dict[str, float], frozenset[str], np.ndarray], name: str = "score") -> DataFrame:
    """``docs`` with a toxicity score from 0 to 1 in the column ``name``; null and empty texts get the score of a text without hits."""
    terms, ordinary, weights = model
    kept = docs.drop(name)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(terms, ordinary)
        for batch in batches:
            x = np.array([features(text.as_py() or "", lexicon) for text in batch["text"]]).reshape(-1, 5)
            values = sigmoid(x @ weights[:-1] + weights[-1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values)], [*batch.schema.names, name])

    return kept.mapInArrow(score, StructType([*kept.schema.fields, StructField(name, DoubleType())]))


def drop_toxic(docs: DataFrame, labels: DataFrame, folder: str) -> DataFrame:
    """The rows of ``docs`` below the toxic score, all columns unchanged.  Repeated
    rows are judged alike; an empty table stays empty."""
    score = free_name(docs, "toxicity")
    return score_documents(docs, train(docs, labels, folder), score).filter(F.col(score) < TOXIC_SCORE).select(*docs.columns)


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    docs = spark.read.parquet(os.path.join(source_dir, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(source_dir, "labels.parquet"))
    scored = score_documents(docs.select("doc_id", "text"), train(docs, labels, new_run_folder(spark, "toxicity")))
    return scored.select(
        "doc_id", (fold(FOLDS) == HELD_OUT).alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    )
