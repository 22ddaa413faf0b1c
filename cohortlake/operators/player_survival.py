"""Share of players still playing by months since joining (Kaplan-Meier).

Players who joined a short time ago have not been seen for long, and players who
joined before the records begin are only seen from then on.  Each counts just
for the months in which a lapse would have been noticed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlake.functions import month_offset
from cohortlake.operators.star import MONTHLY_ACTIVITY_SQL

# Full months without a game, before the month of the report, after which a player has lapsed.
LAPSED_MONTHS = 3


def player_survival(activity: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per month since joining with players at risk: at_risk, lapsed and survival.

    ``activity`` is the monthly activity fact.  Rows without a join month, from
    before joining or after ``as_of`` are left out.
    """
    as_of_day = F.lit(as_of.isoformat()).cast("date")
    seen = activity.filter((F.col("months_since_join") >= 0) & (F.col("activity_month") <= as_of_day))
    begins = seen.agg(F.min("activity_month")).first()[0]
    quiet_since = F.add_months(F.trunc(as_of_day, "month"), -LAPSED_MONTHS)
    players = seen.groupBy("player_key").agg(
        F.greatest(month_offset(F.lit(begins).cast("date"), F.min("cohort_month")), F.lit(0)).alias("entry"),
        F.max("months_since_join").alias("last"),
        (F.max("activity_month") < quiet_since).cast("long").alias("gone"),
    )
    # From here on the tables have a few rows per calendar month.
    groups = players.groupBy("entry", "last").agg(F.count(F.lit(1)).alias("n"), F.sum("gone").alias("gone"))
    months = groups.select(F.explode(F.sequence("entry", "last")).alias("months_since_join"), "last", "n", "gone")
    table = months.groupBy("months_since_join").agg(
        F.sum("n").alias("at_risk"), F.sum(F.when(F.col("months_since_join") == F.col("last"), F.col("gone")).otherwise(0)).alias("lapsed")
    )
    so_far = Window.orderBy("months_since_join").rowsBetween(Window.unboundedPreceding, 0)
    survival = F.product(1 - F.col("lapsed") / F.col("at_risk")).over(so_far)
    return table.select(F.col("months_since_join").cast("int"), "at_risk", "lapsed", survival.alias("survival"))


# Reference SQL (DuckDB) over the landed tables, used by the tests.
PLAYER_SURVIVAL_SQL = f"""
with activity as (
    select * from ({MONTHLY_ACTIVITY_SQL}) where months_since_join >= 0 and activity_month <= date '2025-01-15'
),
players as (
    select player_key, max(months_since_join) as last, max(activity_month) < date '2024-10-01' as gone,
           greatest(0, date_diff('month', min(cohort_month), (select min(activity_month) from activity))) as entry
    from activity group by player_key
),
months as (select unnest(range(0, (select max(last) + 1 from players)))::int as t),
counts as (
    select t, count(*) as at_risk, count(*) filter (where gone and last = t) as lapsed
    from months join players on t between entry and last group by t
)
select t as months_since_join, at_risk, lapsed,
       product(1 - lapsed / at_risk) over (order by t rows unbounded preceding) as survival
from counts
"""
