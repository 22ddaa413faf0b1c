"""Shards of near-equal size from a consistent-hash ring with bounded loads.

Every shard owns many virtual nodes on a ring of fixed cells.  A document
hashes to a cell, and the next virtual node clockwise names its home shard.
A shard has a fixed capacity; documents that overflow it continue clockwise
to the next shard with room.  Balance is therefore guaranteed, while a change
in the number of shards moves few documents besides those that overflow.

Only row counts per cell reach the driver (at most ``RING_CELLS`` rows,
whatever the corpus size); the placement made from them is broadcast back.
"""

from __future__ import annotations

import math
import os
import zlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlake.session import new_run_folder

# Cells of the hash ring: bounds the table of counts and the broadcast placement.
RING_CELLS = 16_384
# Virtual nodes of each shard.
VIRTUAL_NODES = 256

_PLACEMENT = "ring_cell int, first long, past long, shard int, first_slot long, home_shard int"


def ring_nodes(shards: int, nodes: int = VIRTUAL_NODES) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node in ring order; a pure function of its arguments."""
    spots = ((zlib.crc32(f"shard {s} node {k}".encode()) % RING_CELLS, s) for s in range(shards) for k in range(nodes))
    return sorted(spots)


def capacities(rows: int, shards: int, slack: float) -> list[int]:
    """Rows that each shard may hold; with no slack the counts differ by at most one."""
    if slack > 0:
        return [math.ceil((1 + slack) * rows / shards)] * shards
    return [rows // shards + (s < rows % shards) for s in range(shards)]


def place_cells(counts: dict[int, int], shards: int, slack: float = 0.0) -> list[tuple]:
    """Deal the rows of each ring cell to shards within their capacities.

    Returns (cell, first, past, shard, first_slot, home): rows ``first`` to
    ``past`` - 1 of the cell go to ``shard``, in slots from ``first_slot``.
    All cells fill their home shards before any overflow moves on.
    """
    nodes = ring_nodes(shards)
    room = capacities(sum(counts.values()), shards, slack)
    used = [0] * shards
    placed, waiting, at = [], [], 0

    def put(cell: int, first: int, rows: int, shard: int, home: int) -> int:
        taken = min(rows, room[shard] - used[shard])
        if taken > 0:
            placed.append((cell, first, first + taken, shard, used[shard], home))
            used[shard] += taken
        return taken

    for cell in sorted(counts):
        while at < len(nodes) and nodes[at][0] < cell:
            at += 1
        start = at % len(nodes)
        home = nodes[start][1]
        taken = put(cell, 0, counts[cell], home, home)
        if taken < counts[cell]:
            waiting.append((cell, taken, start, home))
    for cell, first, start, home in waiting:
        at = start
        while first < counts[cell]:
            at = (at + 1) % len(nodes)
            first += put(cell, first, counts[cell] - first, nodes[at][1], home)
    return placed


def shard_documents(docs: DataFrame, folder: str, shards: int = 16, slack: float = 0.0) -> DataFrame:
    """Assign every row of ``docs`` (doc_id, text) to a shard and a slot in it.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, shard,
    slot (gapless from 0 in each shard) and home_shard (where the ring alone
    would put the row).  With ``slack`` 0 shard counts differ by at most one;
    otherwise no shard exceeds (1 + slack) times the mean.  A null text counts
    as empty; null and repeated ids are ordinary rows; an empty table gives no
    rows; other columns are ignored.  Repeated rows are counted before the
    shuffle, so one row repeated many times does not load one task.
    ``folder`` is a new folder shared by all executors.
    """
    spark = docs.sparkSession
    path = os.path.join(folder, "ring_keys")
    text = F.coalesce(F.col("text"), F.lit(""))
    keys = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    spot = F.xxhash64("doc_id", "size", "text_crc32")
    (
        keys.groupBy("doc_id", "size", "text_crc32")
        .agg(F.count(F.lit(1)).alias("copies"))
        .withColumn("spot", spot)
        .withColumn("ring_cell", F.pmod("spot", F.lit(RING_CELLS)).cast("int"))
        .write.parquet(path)
    )
    keys = spark.read.parquet(path)
    counts = {r[0]: r[1] for r in keys.groupBy("ring_cell").agg(F.sum("copies")).collect()}
    placement = spark.createDataFrame(place_cells(counts, shards, slack), _PLACEMENT)

    in_order = Window.partitionBy("ring_cell").orderBy("spot", "doc_id", "size", "text_crc32")
    ranked = (
        keys.withColumn("end", F.sum("copies").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("rank", F.explode(F.sequence(F.col("end") - F.col("copies"), F.col("end") - 1)))
    )
    placed = ranked.join(F.broadcast(placement), "ring_cell").filter("rank >= first and rank < past")
    return placed.select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("rank") - F.col("first")).alias("slot"), "home_shard"
    )


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in 16 shards whose row counts differ by at most one."""
    docs = spark.read.parquet(os.path.join(source_dir, "documents.parquet"))
    placed = shard_documents(docs, new_run_folder(spark, "sharding"), shards=16)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "home_shard",
    )
