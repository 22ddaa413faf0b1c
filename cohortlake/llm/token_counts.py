"""Token totals for every context limit from one exact histogram of lengths.

Documents are aggregated by their encoded length.  Suffix sums over that
histogram then answer, for each limit, how many documents and tokens exceed
it, how many tokens remain when texts are cut at it, and which length is at
which quantile, without another pass over the corpus.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlake.llm.byte_bpe import RANK_FILE, SPLIT_PATTERN, ship_rank_file
from cohortlake.session import new_run_folder

# Lengths whose sums one task takes together; sums over these blocks join them.
BLOCK_LENGTHS = 128


@lru_cache(maxsize=2)
def _encoding(name: str) -> tiktoken.Encoding:
    with open(SparkFiles.get(name), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding(name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def length_histogram(docs: DataFrame, rank_file: str) -> DataFrame:
    """Documents by encoded length: (n_tokens, n_docs).

    A null or empty text has length 0; repeated rows count each time; an empty
    table has an empty histogram; columns besides ``text`` are ignored.
    """
    name = ship_rank_file(docs.sparkSession, rank_file)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoding(name).encode_ordinary
        for batch in batches:
            lengths = [len(encode(text.as_py() or "")) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([pa.array(lengths, pa.int64())], ["n_tokens"])

    return docs.select("text").mapInArrow(count, "n_tokens long").groupBy("n_tokens").agg(F.count(F.lit(1)).alias("n_docs"))


def limit_totals(histogram: DataFrame) -> DataFrame:
    """For each length that occurs, taken as a context limit, the corpus totals.

    Returns n_tokens (the limit), n_docs (documents of just that length),
    docs_over, tokens_over (documents longer than the limit and all their
    tokens), truncated_tokens (tokens left when texts are cut at the limit),
    and quantile (share of documents no longer than the limit).  Totals for
    limits between two lengths follow from ``truncated_total``.  Read the
    histogram from a table: it is used twice.
    """
    blocks = histogram.withColumn("block", F.floor(F.col("n_tokens") / BLOCK_LENGTHS)).withColumn("tokens", F.col("n_tokens") * F.col("n_docs"))
    sums = blocks.groupBy("block").agg(F.sum("n_docs").alias("block_docs"), F.sum("tokens").alias("block_tokens"))
    above = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sums = sums.select(
        "block",
        F.coalesce(F.sum("block_docs").over(above), F.lit(0)).alias("docs_above"),
        F.coalesce(F.sum("block_tokens").over(above), F.lit(0)).alias("tokens_above"),
        F.sum("block_docs").over(everything).alias("all_docs"),
        F.sum("block_tokens").over(everything).alias("all_tokens"),
    )
    longer = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    return (
        blocks.join(sums, "block")
        .withColumn("docs_over", F.col("docs_above") + F.coalesce(F.sum("n_docs").over(longer), F.lit(0)))
        .withColumn("tokens_over", F.col("tokens_above") + F.coalesce(F.sum("tokens").over(longer), F.lit(0)))
        .select(
            "n_tokens",
            "n_docs",
            "docs_over",
            "tokens_over",
            (F.col("all_tokens") - F.col("tokens_over") + F.col("docs_over") * F.col("n_tokens")).alias("truncated_tokens"),
            ((F.col("all_docs") - F.col("docs_over")) / F.col("all_docs")).alias("quantile"),
        )
    )


def truncated_total(totals: DataFrame, limit: int) -> int:
    """Tokens left in the corpus when every text is cut at ``limit`` tokens."""
    below = totals.filter(F.col("n_tokens") <= limit).orderBy(F.desc("n_tokens")).limit(1).collect()
    if below:
        return below[0]["truncated_tokens"] + below[0]["docs_over"] * (limit - below[0]["n_tokens"])
    docs = totals.agg(F.sum("n_docs")).collect()[0][0]
    return (docs or 0) * limit


def length_at_quantile(totals: DataFrame, share: float) -> int | None:
    """The smallest length that at least ``share`` of the documents do not exceed."""
    return totals.filter(F.col("quantile") >= share).agg(F.min("n_tokens")).collect()[0][0]


def context_limit_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Corpus totals for every context limit at which they change slope."""
    docs = spark.read.parquet(os.path.join(source_dir, "documents.parquet"))
    path = os.path.join(new_run_folder(spark, "token_counts"), "histogram")
    length_histogram(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)).write.parquet(path)
    return limit_totals(spark.read.parquet(path))
