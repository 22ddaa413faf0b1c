"""Growth accounting: new, retained, returning and lost players per month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlake.operators.star import STAR_SQL


def monthly_player_flow(activity: DataFrame) -> DataFrame:
    """One row per calendar month from the first to the last month with activity.

    A player is new in the first month with a game, retained when the month
    before had one too, and returned otherwise.  Lost players were active the
    month before and not in this one: all of that month's players but the
    retained.  ``activity`` has one row per player and month, so a player's
    rows are bounded by the time span, however many games were played.
    """
    by_player = Window.partitionBy("player_key").orderBy("activity_month")
    before = F.lag("activity_month").over(by_player)
    last_month = F.add_months("activity_month", -1)
    totals = (
        activity.select("activity_month", before.alias("before"), last_month.alias("last_month"))
        .groupBy("activity_month")
        .agg(
            F.count(F.lit(1)).alias("active"),
            F.count_if(F.col("before").isNull()).alias("new"),
            F.count_if(F.col("before") == F.col("last_month")).alias("retained"),
            F.count_if(F.col("before") < F.col("last_month")).alias("returned"),
        )
    )
    span = activity.agg(F.min("activity_month").alias("lo"), F.max("activity_month").alias("hi"))
    months = span.filter(F.col("lo").isNotNull()).select(
        F.explode(F.expr("sequence(lo, hi, interval 1 month)")).alias("activity_month")
    )
    flow = months.join(totals, "activity_month", "left").na.fill(0)
    # One row per calendar month is left, few enough for one ordered window.
    previous = F.lag("active", 1, 0).over(Window.orderBy("activity_month"))
    return flow.select(
        "activity_month",
        F.col("active").alias("active_players"),
        F.col("new").alias("new_players"),
        F.col("retained").alias("retained_players"),
        F.col("returned").alias("returned_players"),
        (previous - F.col("retained")).alias("lost_players"),
    )


# Reference SQL (DuckDB) over the landed tables, used by the tests.
MONTHLY_PLAYER_FLOW_SQL = STAR_SQL + """
, months as (
    select unnest(generate_series(min(activity_month)::timestamp, max(activity_month)::timestamp,
                                  interval 1 month))::date as month
    from fact_player_monthly_activity
),
firsts as (select player_key, min(activity_month) as first from fact_player_monthly_activity group by 1),
pairs as (
    select m.month, f.player_key, f.first,
           exists (select 1 from fact_player_monthly_activity a
                   where a.player_key = f.player_key and a.activity_month = m.month) as now,
           exists (select 1 from fact_player_monthly_activity a
                   where a.player_key = f.player_key and a.activity_month = m.month - interval 1 month) as before
    from months m cross join firsts f
)
select month as activity_month, count(*) filter (now) as active_players,
       count(*) filter (now and first = month) as new_players,
       count(*) filter (now and before) as retained_players,
       count(*) filter (now and not before and first < month) as returned_players,
       count(*) filter (before and not now) as lost_players
from pairs group by month
"""
