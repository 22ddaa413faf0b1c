"""Keep one row per key: the row with the greatest ordering value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], *order_cols: str) -> DataFrame:
    """One row per distinct ``keys``, the greatest by ``order_cols`` in turn, taken whole.

    Rows that tie on the keys and the ordering values must be identical, as
    repeated landings are.  Spark limits each key to its newest row in every
    task before the shuffle, so a key with many repeats costs no more than any
    other.  Column order is kept.
    """
    newest = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order_cols])
    return df.withColumn("_newest", F.row_number().over(newest)).filter("_newest = 1").drop("_newest")
