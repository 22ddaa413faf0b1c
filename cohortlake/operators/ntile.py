"""Exact NTILE over a whole table without a single-partition window.

``ntile(t) OVER (ORDER BY v)`` with no PARTITION BY makes Spark move every row
into one task.  Here the order is split into buckets that preserve it: the
ordering value (nulls last) and, inside each value, ranges of a unique
tie-breaking column.  Rows are counted per bucket, running offsets are taken
on that small table, and each row's global rank is its bucket's offset plus
its row number inside the bucket.  The tile follows from the rank: with n
rows, q = n div t and m = n mod t, the first m tiles hold q + 1 rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlake.operators.joins import lookup_join

# Target number of rows in one bucket, i.e. in one window task.
ROWS_PER_BUCKET = 1_000_000


def _div(a, b):
    return F.call_function("div", a, b)


def ntile_from_rank(rank, n, tiles: int):
    """Tile number of a 1-based rank among n rows split into ``tiles`` tiles."""
    q = _div(n, F.lit(tiles))
    m = F.pmod(n, F.lit(tiles))
    cut = m * (q + 1)
    return F.when(rank <= cut, _div(rank - 1, q + 1) + 1).otherwise(m + _div(rank - 1 - cut, q) + 1).cast("int")


def _range_number(value, limits):
    """How many of the sorted ``limits`` lie below ``value``, found in two short steps."""
    if not limits:
        return F.lit(0)
    step = math.isqrt(len(limits)) + 1
    parts = [limits[i : i + step] for i in range(0, len(limits), step)]
    lasts = F.array(*[F.lit(part[-1]) for part in parts])
    part = F.size(F.filter(lasts, lambda limit: limit < value))
    rest = F.get(F.array(*[F.array(*map(F.lit, part)) for part in parts]), part)
    return F.least(part * step, F.lit(len(limits))) + F.coalesce(F.size(F.filter(rest, lambda limit: limit < value)), F.lit(0))


def distributed_ntile(
    df: DataFrame,
    tiles: int,
    order_col: str,
    tie_col: str,
    out_col: str = "tile",
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Add ``out_col``: the tile of each row ordered by ``order_col`` ascending
    with nulls last, then by ``tie_col`` ascending.

    ``tie_col`` must be an integral column, unique per row, so the order is
    total and the result is repeatable.  Equals the built-in ``ntile`` under
    that order.  Runs two small aggregates and one window partitioned by
    bucket.
    """
    n = df.count()
    if n == 0:
        return df.withColumn(out_col, F.lit(None).cast("int"))
    ranges = -(-n // rows_per_bucket) * 4
    shares = [i / ranges for i in range(1, ranges)]
    limits = sorted(set(df.agg(F.percentile_approx(tie_col, shares, 10 * ranges + 1_000)).first()[0] or []))

    tie = F.col(tie_col)
    # Any limits give the exact result; near-equal shares only balance the buckets.
    bucketed = (
        df.withColumn("_null_order", F.col(order_col).isNull().cast("int"))
        .withColumn("_order_value", F.col(order_col))
        .withColumn("_range", F.when(tie.isNull(), F.lit(-1)).otherwise(_range_number(tie, limits)))
    )
    bucket = ["_null_order", "_order_value", "_range"]
    counts = bucketed.groupBy(*bucket).agg(F.count(F.lit(1)).alias("_rows"))
    # The bucket table has one row per (ordering value, range); running sums over it are cheap.
    running = Window.orderBy(
        F.col("_null_order"), F.col("_order_value").asc_nulls_last(), F.col("_range")
    ).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*bucket, F.coalesce(F.sum("_rows").over(running), F.lit(0)).alias("_offset"))

    ranked = lookup_join(bucketed, offsets, bucket, "inner", null_safe=True)
    within = Window.partitionBy(*bucket).orderBy(tie.asc_nulls_first())
    rank = F.col("_offset") + F.row_number().over(within)
    return ranked.withColumn(out_col, ntile_from_rank(rank, F.lit(n), tiles)).drop(*bucket, "_offset")
