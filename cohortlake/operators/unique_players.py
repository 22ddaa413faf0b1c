"""Distinct players of any period from small daily summaries.

Daily counts cannot be added up, since a player active on several days counts
once.  HyperLogLog sketches can be merged: one of bounded size is stored per game
date, and every period is answered from those alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlake.functions import month_start

# Logarithm of the registers in a sketch: 16,384 keep the typical error below one percent.
SKETCH_SIZE = 14


def daily_player_sketches(fact: DataFrame) -> DataFrame:
    """One row per game date with a sketch of its players; games without a date are left out."""
    return fact.filter(F.col("game_date").isNotNull()).groupBy("game_date").agg(F.hll_sketch_agg("player_key", SKETCH_SIZE).alias("players"))


def players_between(sketches: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Estimated distinct players with a game from ``first`` to ``last``, both included."""
    days = sketches.filter(F.col("game_date").between(F.lit(first.isoformat()).cast("date"), F.lit(last.isoformat()).cast("date")))
    return days.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("players")), F.lit(0)).alias("distinct_players"))


def players_by_month_span(sketches: DataFrame) -> DataFrame:
    """Estimated distinct players for each pair of months with games, from_month <= to_month.

    Each month's sketch is laid beside every earlier month, and a running union
    extends the span month by month; the tables follow the calendar, not the games.
    """
    months = sketches.groupBy(month_start(F.col("game_date")).alias("to_month")).agg(F.hll_union_agg("players").alias("players"))
    first = sketches.agg(month_start(F.min("game_date"))).first()[0]
    spans = months.withColumn("from_month", F.explode(F.sequence(F.lit(first).cast("date"), "to_month", F.expr("interval 1 month"))))
    used = months.select(F.col("to_month").alias("from_month"))
    so_far = Window.partitionBy("from_month").orderBy("to_month").rowsBetween(Window.unboundedPreceding, 0)
    estimate = F.hll_sketch_estimate(F.hll_union_agg("players").over(so_far))
    return spans.join(used, "from_month", "left_semi").select("from_month", "to_month", estimate.alias("distinct_players"))
