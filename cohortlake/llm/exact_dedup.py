"""Exact deduplication of new documents against immutable snapshots.

A snapshot is written once: its distinct texts in exact buckets, and a
binary-fuse filter for each shard of their digests.  A new batch is first
grouped by itself.  The filters then screen its distinct digests; only those
that pass are joined with the exact buckets, where the texts are compared
byte by byte.  Texts count as equal when they are identical after A-Z are
lowered; of equal texts the row with the largest id stays.

Repeated texts are combined before every shuffle, so a text that fills a
third of the corpus is one row in all later steps.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.llm import binary_fuse
from cohortlake.llm.names import free_name
from cohortlake.session import new_run_folder

# Digests in one filter, about; a shard's digests are screened in one task.
SHARD_DIGESTS = 1_000_000

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def normalized(text):
    """The text with A-Z lowered; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())


def _groups(docs: DataFrame) -> DataFrame:
    """One row per distinct text: digest, keep_id, copies and the normalised text."""
    keyed = docs.select("doc_id", normalized(F.col("text")).alias("body")).withColumn("digest", F.unhex(F.sha2("body", 256)))
    return keyed.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("copies"), F.first("body").alias("body"))


def _shard(shards: int):
    """Shard of a digest, from its last four bytes."""
    return F.pmod(F.conv(F.hex(F.substring("digest", 29, 4)), 16, 10).cast("long"), F.lit(shards)).cast("int")


def _keys(digests: pa.Array) -> np.ndarray:
    """The first eight bytes of each digest as an unsigned number."""
    return np.frombuffer(b"".join(d[:8] for d in digests.to_pylist()), "<u8")


def _build_filter(shard: pa.Table) -> pa.Table:
    return pa.table({"shard": shard["shard"][:1], "filter": pa.array([binary_fuse.build(_keys(shard["digest"]))], pa.binary())})


def _screen(digests: pa.Table, filters: pa.Table) -> pa.Table:
    """The digests of a shard that its filter may hold."""
    if not digests.num_rows or not filters.num_rows:
        return digests.select(["digest"]).slice(0, 0)
    passed = binary_fuse.contains(filters["filter"][0].as_py(), _keys(digests["digest"]))
    return digests.select(["digest"]).filter(pa.array(passed))


class Snapshot:
    """An immutable set of texts in ``path``: exact buckets and their filters."""

    def __init__(self, spark: SparkSession, path: str):
        self.buckets = spark.read.parquet(os.path.join(path, "buckets"))
        self.filters = spark.read.parquet(os.path.join(path, "filters"))
        self.shards = spark.read.parquet(os.path.join(path, "layout")).collect()[0]["shards"]

    @classmethod
    def write(cls, docs: DataFrame, path: str) -> Snapshot:
        """Write the snapshot of ``docs`` (doc_id, text) to a new folder."""
        spark = docs.sparkSession
        _groups(docs).write.parquet(os.path.join(path, "buckets"))
        digests = spark.read.parquet(os.path.join(path, "buckets")).select("digest")
        shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), digests.count() // SHARD_DIGESTS + 1)
        filters = digests.withColumn("shard", _shard(shards)).groupBy("shard").applyInArrow(_build_filter, "shard int, filter binary")
        filters.write.parquet(os.path.join(path, "filters"))
        spark.range(1).select(F.lit(shards).alias("shards")).write.parquet(os.path.join(path, "layout"))
        return cls(spark, path)

    def matches(self, batch: DataFrame) -> DataFrame:
        """The batch's groups whose texts are in the snapshot: digest, keep_id, copies."""
        digests = batch.select("digest").withColumn("shard", _shard(self.shards))
        passed = digests.groupBy("shard").cogroup(self.filters.groupBy("shard")).applyInArrow(_screen, "digest binary")
        stored = self.buckets.select("digest", F.col("body").alias("stored"))
        return (
            batch.join(passed, "digest").join(stored, "digest").filter(F.col("body") == F.col("stored")).select("digest", "keep_id", "copies")
        )


def text_groups(snapshot_docs: DataFrame, new_docs: DataFrame, folder: str) -> DataFrame:
    """Groups of equal texts over a snapshot and a new batch: digest, keep_id, copies.

    Both inputs need doc_id and text; either may be empty.  ``folder`` is a new
    folder shared by all executors.
    """
    spark = new_docs.sparkSession
    snapshot = Snapshot.write(snapshot_docs, os.path.join(folder, "snapshot"))
    batch_path, matches_path = os.path.join(folder, "batch"), os.path.join(folder, "matches")
    _groups(new_docs).write.parquet(batch_path)
    batch = spark.read.parquet(batch_path)
    snapshot.matches(batch).write.parquet(matches_path)
    matches = spark.read.parquet(matches_path)
    more = matches.select("digest", F.col("keep_id").alias("new_id"), F.col("copies").alias("more"))
    known = snapshot.buckets.select("digest", "keep_id", "copies").join(more, "digest", "left").select(
        "digest", F.greatest("keep_id", "new_id").alias("keep_id"), (F.col("copies") + F.coalesce("more", F.lit(0))).alias("copies")
    )
    return known.unionByName(batch.select("digest", "keep_id", "copies").join(matches.select("digest"), "digest", "left_anti"))


def find_copies(docs: DataFrame, folder: str) -> DataFrame:
    """For every row of ``docs`` (doc_id, text), the id that stays of its equal texts.

    One half of the ids is taken as the snapshot and the other as the new
    batch.  Returns doc_id, keep_id, group_size, kept and text_sha256 (of the
    normalised text).  A null text counts as empty.  Null ids lose against all
    others.  Rows that repeat both id and text are marked alike; ``drop_copies``
    keeps one of them.
    """
    in_snapshot = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    groups = text_groups(docs.filter(in_snapshot), docs.filter(~in_snapshot), folder)
    rows = docs.select("doc_id", F.unhex(F.sha2(normalized(F.col("text")), 256)).alias("digest"))
    return rows.join(groups, "digest").select(
        "doc_id",
        "keep_id",
        F.col("copies").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, folder: str) -> DataFrame:
    """One row of ``docs`` for each distinct text, all columns unchanged."""
    path = os.path.join(folder, "decisions")
    find_copies(docs, folder).filter("kept").select(F.col("doc_id").alias("kept_id"), F.unhex("text_sha256").alias("kept_digest")).distinct().write.parquet(path)
    stays = docs.sparkSession.read.parquet(path)
    digest = free_name(docs, "digest")
    keyed = docs.withColumn(digest, F.unhex(F.sha2(normalized(F.col("text")), 256)))
    kept = keyed.join(stays, (keyed[digest] == stays["kept_digest"]) & keyed["doc_id"].eqNullSafe(stays["kept_id"]), "left_semi")
    return kept.dropDuplicates([digest]).select(*docs.columns)


def document_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the id that stays of its group of equal texts."""
    docs = spark.read.parquet(os.path.join(source_dir, "documents.parquet"))
    return find_copies(docs, new_run_folder(spark, "exact_dedup"))
