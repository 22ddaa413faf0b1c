"""Gapless positions in sorted groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlake.llm.names import free_name


def with_positions(df: DataFrame, groups: Sequence[str], order: Sequence[Column], path: str, name: str = "position") -> DataFrame:
    """``df`` with each row's place from 0 in its group, sorted by ``order``.

    A window over a group would sort it in one task.  Here Spark sorts all rows
    by ranges, numbers them within each range and writes them to ``path`` (a new
    folder shared by all executors); a row's place is its number in its range
    plus the rows of its group in earlier ranges.  Rows that tie get places in
    any order.  Null is a group of its own.  Finding the ranges reads ``df`` once
    more, so it should be a written table or cheap to compute.
    """
    line, part, first, ahead = (free_name(df, n) for n in ("line", "part", "first", "ahead"))
    keys = [*[F.col(g) for g in groups], *order]
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # monotonically_increasing_id holds the partition above its lower 33 bits.
    df.repartitionByRange(tasks, *keys).sortWithinPartitions(*keys).withColumn(line, F.monotonically_increasing_id()).write.parquet(path)
    rows = df.sparkSession.read.parquet(path).withColumn(part, F.shiftright(line, 33))
    before = Window.partitionBy(*groups).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    cells = rows.groupBy(*groups, part).agg(F.min(line).alias(first), F.count(F.lit(1)).alias("n"))
    offsets = cells.select(*groups, part, first, F.coalesce(F.sum("n").over(before), F.lit(0)).alias(ahead)).alias("offsets")
    same = F.col(f"rows.{part}") == F.col(f"offsets.{part}")
    for group in groups:
        same = same & F.col(f"rows.{group}").eqNullSafe(F.col(f"offsets.{group}"))
    joined = rows.alias("rows").join(offsets, same)
    return joined.select(*[F.col(f"rows.`{c}`") for c in df.columns], (F.col(line) - F.col(first) + F.col(ahead)).alias(name))
