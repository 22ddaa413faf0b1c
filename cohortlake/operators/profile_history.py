"""Player dimension with history: what each profile said, and from when to when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlake.functions import normalize_username

# A change of one of these opens a new period; followers and last-online times change all the time.
DESCRIBED = ("username", "name", "title", "country_code", "status", "league", "is_streamer")


def profile_history(landed: DataFrame) -> DataFrame:
    """One row per player and longest run of fetches with equal described values.

    ``valid_from`` is the run's first fetch and ``valid_to`` that of the player's
    next run, null for the current one.  Two nulls are equal; values that return
    after a change form a new row.  Repeated landings of a fetch change nothing.
    """
    fetches = landed.withColumn("username", normalize_username(F.col("username"))).select("player_key", "fetched_at", *DESCRIBED)
    in_order = Window.partitionBy("player_key").orderBy("fetched_at")
    now = F.struct(*DESCRIBED)
    changes = fetches.withColumn("before", F.lag(now).over(in_order)).filter(~now.eqNullSafe(F.col("before")))
    return changes.select(
        "player_key",
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(in_order).alias("valid_to"),
        F.lead("fetched_at").over(in_order).isNull().alias("is_current"),
        *DESCRIBED,
    )


def profiles_at(rows: DataFrame, history: DataFrame, time_col: str) -> DataFrame:
    """``rows`` (with a player_key) and the described values of the player's profile
    at ``time_col``, in a struct ``profile``; null before the first fetch.

    An as-of join without a range condition: periods and rows are sorted together
    by time, and each row takes the last period before it.
    """
    kept = F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row")
    profile = F.struct(*DESCRIBED).alias("profile")
    periods = history.select("player_key", F.col("valid_from").alias("at"), F.lit(0).alias("kind"), profile)
    events = rows.select("player_key", F.col(time_col).cast("timestamp_ntz").alias("at"), F.lit(1).alias("kind"), kept)
    so_far = Window.partitionBy("player_key").orderBy(F.col("at").asc_nulls_first(), "kind").rowsBetween(Window.unboundedPreceding, 0)
    both = periods.unionByName(events, allowMissingColumns=True)
    return both.withColumn("profile", F.last("profile", ignorenulls=True).over(so_far)).filter("kind = 1").select("row.*", "profile")


# Reference SQL (DuckDB) over the landed profiles, used by the tests.
PROFILE_HISTORY_SQL = r"""
with fetches as (
    select distinct player_key, fetched_at,
           lower(trim(username, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) as username,
           name, title, country_code, status, league, is_streamer
    from profiles
),
marked as (
    select *, row_number() over w > 1
              and username is not distinct from lag(username) over w and name is not distinct from lag(name) over w
              and title is not distinct from lag(title) over w and country_code is not distinct from lag(country_code) over w
              and status is not distinct from lag(status) over w and league is not distinct from lag(league) over w
              and is_streamer is not distinct from lag(is_streamer) over w as same
    from fetches window w as (partition by player_key order by fetched_at)
)
select player_key, fetched_at as valid_from, lead(fetched_at) over w as valid_to, lead(fetched_at) over w is null as is_current,
       username, name, title, country_code, status, league, is_streamer
from marked where not same window w as (partition by player_key order by fetched_at)
"""
