"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Each document gets a 64-bit fingerprint of its word shingles.  Distinct
fingerprints are dealt to shards so that any two within the radius meet in at
least one: the bits are cut into blocks, and two fingerprints that differ in
at most r bits agree in all but r blocks.  In a shard a BK-tree, whose
children are keyed by their integer Hamming distance to the parent, finds the
neighbours by following only the edges within the radius.  A shard reports one
link for each fingerprint that has neighbours, not all pairs, and the links
are joined to components over all shards.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cohortlake.llm.components import connected_components
from cohortlake.llm.names import free_name
from cohortlake.session import new_run_folder

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
# Fingerprints in one shard beyond which its members are dealt anew by more, smaller blocks.
SHARD_FINGERPRINTS = 256

_BITS = 64
_SEED = 42
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text: a bit is 1 if over half of its shingles' hashes set it.

    A text of fewer words than a shingle is one shingle; no words give 0.
    """
    words = _WORD.findall((text or "").encode("utf-8").translate(_LOWER))
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(1, len(words) - size + 1)
    spans = zip(starts[:last].tolist(), ends[min(size, len(words)) - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], _SEED) for a, b in spans), "<u8", last)
    votes = np.zeros(_BITS, np.int64)
    for i in range(0, last, 65_536):
        part = hashes[i : i + 65_536].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > last, bitorder="little").view("<u8")[0])


def _text_key():
    return F.md5(F.coalesce("text", F.lit("")))


def with_fingerprints(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, text_key (MD5 of the text) and fingerprint (64 bits as a signed long) of every row."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(text.as_py(), size) for text in batch["text"]], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_key"], pa.array(prints)], ["doc_id", "text_key", "fingerprint"])

    schema = StructType([docs.schema["doc_id"], StructField("text_key", StringType()), StructField("fingerprint", LongType())])
    return docs.select("doc_id", _text_key().alias("text_key"), "text").mapInArrow(compute, schema)


class BkTree:
    """Numbers under a root, each child keyed by its Hamming distance to the parent."""

    def __init__(self, root: int):
        self.root = root
        self.children: dict[int, dict[int, int]] = {root: {}}

    def add(self, value: int) -> None:
        node = self.root
        while value != node:
            below = self.children[node]
            distance = (value ^ node).bit_count()
            if distance not in below:
                below[distance] = value
                self.children[value] = {}
                return
            node = below[distance]

    def near(self, value: int, radius: int) -> Iterator[int]:
        """The members at most ``radius`` bits away."""
        waiting = [self.root]
        while waiting:
            node = waiting.pop()
            distance = (value ^ node).bit_count()
            if distance <= radius:
                yield node
            waiting += [child for d, child in self.children[node].items() if abs(d - distance) <= radius]


def shard_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that join the values of one shard to its components, one for each value at most."""
    tree, parent = BkTree(values[0]), {values[0]: values[0]}

    def top(value: int) -> int:
        while parent[value] != value:
            parent[value] = value = parent[parent[value]]
        return value

    for value in values[1:]:
        parent[value] = value
        for other in tree.near(value, radius):
            parent[top(other)] = top(value)
        tree.add(value)
    return [(value, top(value)) for value in values if top(value) != value]


def _shard_keys(blocks: int, radius: int):
    """An array of the shards that a fingerprint belongs to: one for each way to
    choose the blocks in which a neighbour may differ."""
    edges = [i * _BITS // blocks for i in range(blocks + 1)]
    masks = [sum(((1 << edges[b + 1]) - (1 << edges[b])) for b in kept) for kept in combinations(range(blocks), blocks - radius)]
    signed = [m - (1 << _BITS) if m >> (_BITS - 1) else m for m in masks]
    return F.array(*[F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)])


def _link_shards(shards: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) within each shard of ``shards`` (choice, bits, fingerprint)."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, values = None, []

        def links(values: list[int]) -> pa.RecordBatch:
            found = np.array(shard_links(values, radius), np.uint64).reshape(-1, 2).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

        for batch in batches:
            for choice, bits, value in zip(*(column.to_pylist() for column in batch.columns)):
                if (choice, bits) != shard:
                    if len(values) > 1:
                        yield links(values)
                    shard, values = (choice, bits), []
                values.append(value % 2**_BITS)
        if len(values) > 1:
            yield links(values)

    dealt = shards.repartition("choice", "bits").sortWithinPartitions("choice", "bits")
    return dealt.select("choice", "bits", "fingerprint").mapInArrow(link, "a long, b long")


def _blocks(count: int, radius: int) -> int:
    """The fewest blocks with which chance alone fills no shard of ``count`` fingerprints.

    A fingerprint is sent once for each choice of blocks, so its copies grow in
    small steps with the count.
    """
    blocks = radius + 1
    while blocks < 2 * (radius + 1) and count > SHARD_FINGERPRINTS // 4 << (blocks - radius) * _BITS // blocks:
        blocks += 1
    return blocks


def near_links(prints: DataFrame, folder: str, radius: int = MAX_DISTANCE) -> DataFrame:
    """Links that connect all distinct ``fingerprint`` values at most ``radius`` bits apart.

    Shards come from radius + 1 blocks or, for many fingerprints, a few more.  Members of a crowded shard (many
    variants of one text) are dealt anew among themselves by twice as many
    blocks as the radius needs, which loses no neighbours and splits the crowd.
    """
    spark = prints.sparkSession
    path = os.path.join(folder, "shards")

    def dealt(values: DataFrame, blocks: int) -> DataFrame:
        return values.select("fingerprint", F.explode(_shard_keys(blocks, radius)).alias("shard")).select("shard.*", "fingerprint")

    def sizes(shards: DataFrame) -> DataFrame:
        return shards.groupBy("choice", "bits").agg(F.count(F.lit(1)).alias("members"))

    dealt(prints, _blocks(prints.count(), radius)).write.parquet(path)
    shards = spark.read.parquet(path)
    usual = sizes(shards).filter(F.col("members").between(2, SHARD_FINGERPRINTS))
    crowded = sizes(shards).filter(F.col("members") > SHARD_FINGERPRINTS)
    members = shards.join(crowded, ["choice", "bits"], "left_semi").select("fingerprint").distinct()
    return _link_shards(shards.join(usual, ["choice", "bits"], "left_semi"), radius).unionByName(
        _link_shards(dealt(members, 2 * (radius + 1)), radius)
    )


def near_duplicates(docs: DataFrame, folder: str, size: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with its group of near duplicates.

    Returns doc_id, text_key, fingerprint, component (the least fingerprint that a chain
    of links reaches) and component_id (the least doc_id in the component; null
    if it has none).  Null and empty texts share fingerprint 0, which links
    like any other.  Repeated rows stay; an empty table gives no rows.
    """
    spark = docs.sparkSession
    rows_path, links_path = os.path.join(folder, "fingerprints"), os.path.join(folder, "links")
    with_fingerprints(docs, size).write.parquet(rows_path)
    rows = spark.read.parquet(rows_path)
    prints = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    near_links(prints.select("fingerprint"), folder, radius).write.parquet(links_path)
    components = connected_components(spark.read.parquet(links_path), folder)
    member = prints.join(components, prints["fingerprint"] == components["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    ids = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return rows.join(member.select("fingerprint", "component").join(ids, "component"), "fingerprint").select(
        "doc_id", "text_key", "fingerprint", "component", "component_id"
    )


def drop_near_duplicates(docs: DataFrame, folder: str, size: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, the one with the
    least id (rows without an id come last); all columns unchanged."""
    path = os.path.join(folder, "kept")
    first = F.min(F.struct(F.col("doc_id").isNull(), F.col("doc_id").alias("kept_id"), F.col("text_key").alias("kept_key")))
    near_duplicates(docs, folder, size, radius).groupBy("component").agg(first.alias("kept")).select("kept.kept_id", "kept.kept_key").write.parquet(path)
    stays = docs.sparkSession.read.parquet(path)
    key = free_name(docs, "text_key")
    keyed = docs.withColumn(key, _text_key())
    kept = keyed.join(stays, (keyed[key] == stays["kept_key"]) & keyed["doc_id"].eqNullSafe(stays["kept_id"]), "left_semi")
    return kept.dropDuplicates(["doc_id", key]).select(*docs.columns)


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its fingerprint and the least id of its near-duplicate group."""
    docs = spark.read.parquet(os.path.join(source_dir, "documents.parquet"))
    found = near_duplicates(docs, new_run_folder(spark, "simhash"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
