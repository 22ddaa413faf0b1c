"""Connected components of a graph that is too large for one task.

Alternating large-star and small-star steps hang every node on smaller and
smaller neighbours until each component is one star around its least node.
Every step is a grouped minimum and a join, and each round is written to the
shared folder, so a lost executor costs one round at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _least_neighbours(edges: DataFrame) -> DataFrame:
    """Each edge (a, b) with ``least``, the smallest of a and all its neighbours."""
    least = edges.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return edges.join(least, "a")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    linked = _least_neighbours(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return linked.distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    linked = _least_neighbours(edges)
    moved = linked.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(linked.select("a", F.col("least").alias("b")))
    return moved.filter("a != b").distinct()


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """(node, component) of every node in ``links`` (a, b: long); the component is
    its least node.  Links from a node to itself are ignored.  ``folder`` is a
    new folder shared by all executors."""
    spark = links.sparkSession
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
    before, turn = None, 0
    while True:
        path = os.path.join(folder, f"stars-{turn}")
        edges.write.parquet(path)
        edges = spark.read.parquet(path)
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.col("b").cast("decimal(38,0)"))).collect()[0]
        if now == before or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before, turn = now, turn + 1
        edges = _small_star(_large_star(edges))
