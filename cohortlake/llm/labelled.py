"""Bounded samples of labelled documents, and the logistic fit on them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Labelled documents that a classifier is fitted on, at most.
MAX_LABELLED = 8_000


def fold(folds: int):
    """Fold of a document: CRC-32 of its id's decimal form modulo ``folds``; a null id counts as ''."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, column: str, folds: int, held_out: int, path: str) -> DataFrame:
    """(text, label) of up to MAX_LABELLED documents outside the held-out fold.

    The sample goes by a hash of the id, so it is the same on every run.  Of rows
    that share an id, the one with the greatest text is taken.  The sample is
    written to ``path`` (a new folder shared by all executors) and read back.
    """
    known = labels.filter(F.col(column).isNotNull() & F.col("doc_id").isNotNull() & (fold(folds) != held_out))
    chosen = known.groupBy("doc_id").agg(F.max(column).alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED)
    docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(
        F.max("text").alias("text"), F.max("label").cast("int").alias("label")
    ).drop("doc_id").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 1.0, turns: int = 25) -> np.ndarray:
    """Weights of a logistic regression by Newton's method; the last one is the constant."""
    x = np.column_stack([features, np.ones(len(features))])
    weights, ridge = np.zeros(x.shape[1]), np.diag([penalty] * features.shape[1] + [1e-3])
    for _ in range(turns):
        p = sigmoid(x @ weights)
        slope = x.T @ (p - labels) + ridge @ weights
        weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, slope)
    return weights
