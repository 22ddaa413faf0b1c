"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  Its own features and those of its neighbours give
a score, and a weight favours equal labels of adjacent lines.  With two labels
the chain's messages are single log ratios, so forward-backward marginals take
one pass in each direction, for many documents at once.  A document's quality
is the mean marginal of its lines, weighted by their lengths.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from cohortlake.llm.labelled import fold, labelled_sample, sigmoid
from cohortlake.session import new_run_folder

# A document is good from this score on.
GOOD_SCORE = 0.5
# Fold of the ids whose labels are never learned from, of how many.
HELD_OUT, FOLDS = 1, 3

# Gradient steps, their size, and the penalty on large weights.
STEPS, RATE, PENALTY = 300, 0.1, 1e-3

_MARKS = re.compile(r"[^\w\s]{2,}")
_LONE = re.compile(r"(?<!\S)[^\w\s]+(?!\S)")
N_OWN = 10
N_FEATURES = 3 * N_OWN


def line_features(line: str) -> list[float]:
    """Shape of one line: length, case, digits, marks, repetition, sentence end."""
    words = line.split()
    n, chars = len(words), len(line) or 1
    if not n:
        return [1.0] + [0.0] * (N_OWN - 1)
    upper = sum(map(str.isupper, words))
    return [
        0.0,
        math.log1p(n) / 5,
        upper / n,
        sum(map(str.isdigit, line)) / chars if not line.isalpha() else 0.0,
        min(1.0, len(_MARKS.findall(line)) / n),
        min(1.0, len(_LONE.findall(line)) / n),
        1 - len(set(words)) / n,
        min(2.0, chars / n / 10),
        float(line.rstrip()[-1] in ".!?"),
        min(1.0, (line.count(".") + line.count("!")) / n),
    ]


def document_lines(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Features of a text's lines beside those of both neighbours, and the lines' lengths."""
    lines = text.split("\n")
    own = np.array([line_features(line) for line in lines])
    edge = np.zeros((1, N_OWN))
    return np.hstack([own, np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge])]), np.array([len(line) + 1.0 for line in lines])


def _message(ratio: np.ndarray, bond: float) -> np.ndarray:
    """The log ratio that a line with log ratio ``ratio`` passes to its neighbour."""
    return np.logaddexp(ratio + bond, 0) - np.logaddexp(ratio, bond)


class Chains:
    """Many documents' lines side by side: longest first, line by line."""

    def __init__(self, lengths: list[int]):
        self.order = np.argsort([-n for n in lengths], kind="stable")
        counts = np.array(lengths)[self.order]
        first = np.concatenate([[0], np.cumsum(lengths)])[:-1][self.order]
        active = np.searchsorted(-counts, -np.arange(counts[0]), "left") if len(counts) else []
        self.steps = [first[:n] + t for t, n in enumerate(active)]

    def marginals(self, scores: np.ndarray, bond: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log ratios of good to bad for each line, from before it and from behind it,
        and the chance that a line and the next are alike (1 for last lines)."""
        ahead, behind, alike = scores.copy(), np.zeros_like(scores), np.ones_like(scores)
        for before, now in zip(self.steps, self.steps[1:]):
            ahead[now] += _message(ahead[before[: len(now)]], bond)
        for now, after in zip(self.steps[-2::-1], self.steps[:0:-1]):
            now = now[: len(after)]
            right = scores[after] + behind[after]
            behind[now] = _message(right, bond)
            same = bond + np.logaddexp(ahead[now] + right, 0)
            alike[now] = np.exp(same - np.logaddexp(same, np.logaddexp(ahead[now], right)))
        return ahead, behind, alike


def fit(documents: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Weights of the features, the constant and the bond between neighbours.

    All lines of a document carry its label.  Maximises the mean likelihood
    per document by gradient steps with momentum.
    """
    lengths = [len(d) for d in documents]
    x = np.column_stack([np.vstack(documents), np.ones(sum(lengths))])
    chains, y = Chains(lengths), np.repeat(labels, lengths)
    share = np.repeat(1 / np.array(lengths), lengths) / len(documents)
    weights = np.zeros(x.shape[1] + 1)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        ahead, behind, alike = chains.marginals(x @ weights[:-1], weights[-1])
        slope = np.append(x.T @ ((sigmoid(ahead + behind) - y) * share), ((alike - 1) * share).sum()) + PENALTY * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


def quality(texts: list[str], weights: np.ndarray) -> np.ndarray:
    """Length-weighted share of good lines of each text."""
    if not texts:
        return np.zeros(0)
    documents, sizes = zip(*map(document_lines, texts))
    lengths = [len(d) for d in documents]
    scores = np.vstack(documents) @ weights[:-2] + weights[-2]
    ahead, behind, _ = Chains(lengths).marginals(scores, weights[-1])
    size, starts = np.concatenate(sizes), np.cumsum([0, *lengths[:-1]])
    return np.add.reduceat(sigmoid(ahead + behind) * size, starts) / np.add.reduceat(size, starts)


def train(docs: DataFrame, labels: DataFrame, folder: str) -> np.ndarray:
    """The field's weights, from ``labels`` (doc_id, quality)."""
    sample = labelled_sample(docs, labels, "quality", FOLDS, HELD_OUT, os.path.join(folder, "quality_sample"))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [document_lines(text.as_py())[0].astype("<f4").tobytes() for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(found, pa.binary())], ["label", "lines"])

    rows = sample.select("text", "label").mapInArrow(compute, "label int, lines binary").collect()
    if not rows:
        return np.zeros(N_FEATURES + 2)
    return fit([np.frombuffer(r["lines"], "<f4").reshape(-1, N_FEATURES) for r in rows], np.array([r["label"] == 1 for r in rows], float))


def score_documents(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` with a quality ``score`` from 0 to 1; a null or empty text is one empty line."""
    kept = docs.drop("score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                values = quality([text or "" for text in part["text"].to_pylist()], weights)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(values)], [*part.schema.names, "score"])

    return kept.mapInArrow(score, StructType([*kept.schema.fields, StructField("score", DoubleType())]))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score and verdict of every document."""
    docs = spark.read.parquet(os.path.join(source_dir, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(source_dir, "labels.parquet"))
    scored = score_documents(docs.select("doc_id", "text"), train(docs, labels, new_run_folder(spark, "line_quality")))
    return scored.select(
        "doc_id", (fold(FOLDS) == HELD_OUT).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    )
