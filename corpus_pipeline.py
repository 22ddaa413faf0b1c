"""From raw documents to training tokens, stage by stage.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame that
is written as Parquet and read again as the next stage's documents.  Every
stage but the last returns the columns it was given.  Rows with nulls, empty
texts or repeated ids are ordinary rows for all stages, and an empty table
passes through them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cohortlake.llm import byte_bpe, decontamination, exact_dedup, simhash, toxicity
from cohortlake.session import new_run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents below the toxic score, which is learned from the labels."""
    labels = spark.read.parquet(os.path.join(source_dir, "labels.parquet"))
    return toxicity.drop_toxic(docs, labels, new_run_folder(spark, "pipeline"))


def drop_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each distinct text, the one with the largest id."""
    return exact_dedup.drop_copies(docs, new_run_folder(spark, "pipeline"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the least id."""
    return simhash.drop_near_duplicates(docs, new_run_folder(spark, "pipeline"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    benchmark = spark.read.parquet(os.path.join(source_dir, "benchmark.parquet"))
    return decontamination.drop_contaminated(docs, benchmark, new_run_folder(spark, "pipeline"))


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids in place of the text, and a digest of the bytes that they decode to."""
    return byte_bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE), digest=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``source_dir``."""
    docs = spark.read.parquet(os.path.join(source_dir, "documents.parquet"))
    folder = new_run_folder(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, f"stage-{number}")
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
