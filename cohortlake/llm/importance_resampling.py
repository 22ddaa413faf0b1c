"""Draw the documents of a corpus that look most like a target collection.

Words and word runs are hashed to buckets.  A bucket's gain is the logarithm of
how much more often the target uses it than the corpus, as a whole number; a
document's weight is the sum of the gains of its features.  Random noise on the
weights turns the highest scores into a weighted sample without replacement.

The sums are taken bit by bit.  A document's bucket counts become bit planes
(plane i holds bit i of every count), and so do the gains, in two's complement.
The features counted in plane i with a gain bit in plane j are the bits set in
both, and each is worth 2^(i+j), so weights are exact.
"""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlake.llm.names import free_name
from cohortlake.llm.order import with_positions
from cohortlake.session import new_run_folder

BUCKETS = 10_000
MAX_RUN = 1
SEED = 2024
# Of the documents with at least MIN_WORDS words, this percentage is drawn.
MIN_WORDS, PERCENT = 20, 10

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def feature_buckets(text: str | None, buckets: int = BUCKETS, max_run: int = MAX_RUN) -> tuple[int, np.ndarray]:
    """The number of words of a text and the bucket of each of its features,
    which are all runs of 1 to ``max_run`` words joined by one space."""
    words = _WORD.findall((text or "").encode("utf-8").translate(_LOWER))
    features = list(words)
    for size in range(2, max_run + 1):
        features += [b" ".join(words[i : i + size]) for i in range(len(words) - size + 1)]
    return len(words), np.fromiter(map(crc32, features), np.int64, len(features)) % buckets


def bit_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """One row of packed bits for each of the lowest ``planes`` bits of the values."""
    bits = values[None, :] >> np.arange(planes)[:, None] & 1
    packed = np.packbits(bits.astype(np.uint8), axis=1)
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


class GainPlanes:
    """The gains of all buckets as bit planes; the last plane is the sign's."""

    def __init__(self, gains: np.ndarray):
        self.buckets = len(gains)
        size = int(np.abs(gains).max(initial=0)).bit_length() + 1
        self.planes = bit_planes(gains, size)
        self.worth = [1 << j for j in range(size - 1)] + [-(1 << (size - 1))]

    def weight(self, features: np.ndarray) -> int:
        """The sum of the gains of the features, given by their buckets."""
        counts = np.bincount(features, minlength=self.buckets)
        total = 0
        for i, plane in enumerate(bit_planes(counts, int(counts.max()).bit_length())):
            common = np.bitwise_count(self.planes & plane).sum(axis=1, dtype=np.int64)
            total += sum(int(n) * worth for n, worth in zip(common, self.worth)) << i
        return total


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS, max_run: int = MAX_RUN) -> np.ndarray:
    """How many features of all rows' ``text`` fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(feature_buckets(text.as_py(), buckets, max_run)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    found = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for row in found.collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of each bucket's share of the target over its
    share of the corpus, one feature added to every bucket, rounded down."""
    s, t, buckets = float(corpus.sum()), float(target.sum()), len(corpus)
    gains = [math.floor(1000 * math.log((b + 1) * (s + buckets) / ((a + 1) * (t + buckets)))) for a, b in zip(corpus.tolist(), target.tolist())]
    return np.array(gains, np.int64)


def noise(doc_id: object, seed: int) -> int:
    """Gumbel noise of a document, 1000 times as large and rounded down; it depends on id and seed alone."""
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def resampling_scores(
    docs: DataFrame,
    target: DataFrame,
    folder: str,
    percent: int = PERCENT,
    min_words: int = MIN_WORDS,
    buckets: int = BUCKETS,
    max_run: int = MAX_RUN,
    seed: int = SEED,
) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with its weight, score and rank in the draw.

    Returns doc_id, n_features, weight, score and rank: 1, 2, 3, ... by falling
    score, ties by rising doc_id, for the ``percent`` of the documents with at
    least ``min_words`` words that are drawn, else null.  ``target`` needs a
    text column.  A null text has no words and weight 0; a null id counts as ''
    and comes first among ties; repeated rows are ranked like any others; an
    empty table gives no rows and an empty target draws by noise and rarity.
    ``folder`` is a new folder shared by all executors.
    """
    planes = GainPlanes(bucket_gains(bucket_counts(docs, buckets, max_run), bucket_counts(target, buckets, max_run)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                n_words, features = feature_buckets(text.as_py(), buckets, max_run)
                weight = planes.weight(features) if len(features) else 0
                rows.append((len(features), weight, weight + noise(doc_id.as_py(), seed), n_words >= min_words))
            types = [pa.int64()] * 3 + [pa.bool_()]
            columns = [pa.array([r[k] for r in rows], t) for k, t in enumerate(types)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "n_features", "weight", "score", "eligible"])

    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL("n_features long, weight long, score long, eligible boolean").fields])
    scores_path = os.path.join(folder, "scores")
    docs.select("doc_id", "text").mapInArrow(weigh, schema).write.parquet(scores_path)
    scores = docs.sparkSession.read.parquet(scores_path)
    ranked = with_positions(scores, [], [F.desc("eligible"), F.desc("score"), F.asc("doc_id")], os.path.join(folder, "sorted_scores"))
    drawn = scores.filter("eligible").count() * percent // 100
    rank = F.when(F.col("position") < drawn, F.col("position") + 1)
    return ranked.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))


def resample(docs: DataFrame, target: DataFrame, folder: str, **options) -> DataFrame:
    """The rows of ``docs`` that are drawn, all columns unchanged; rows that share
    the id of a drawn one stay with it.  Options are those of ``resampling_scores``."""
    key = free_name(docs, "drawn_id")
    drawn = resampling_scores(docs, target, folder, **options).filter("rank is not null").select(F.col("doc_id").alias(key)).distinct()
    return docs.join(drawn, docs["doc_id"].eqNullSafe(drawn[key]), "left_semi")


def document_resampling(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weight, score and rank of every document, with the benchmark texts as the target."""
    docs = spark.read.parquet(os.path.join(source_dir, "documents.parquet"))
    benchmark = spark.read.parquet(os.path.join(source_dir, "benchmark.parquet"))
    return resampling_scores(docs, benchmark, new_run_folder(spark, "importance_resampling"))
