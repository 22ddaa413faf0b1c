"""Profile history, survival and distinct players on hand-worked rows and whole tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cohortlake.operators import player_survival, profile_history, unique_players
from cohortlake.plans import jobs
from compare import assert_same_rows

DAY = lambda n: dt.datetime(2024, 1, n)
PROFILE = "player_key long, fetched_at timestamp_ntz, username string, name string, title string, country_code string, status string, league string, is_streamer boolean, followers int"


def _profiles(spark):
    row = lambda key, day, title, followers=1, user="Ann ": (key, DAY(day), user, None, title, "DE", "basic", None, False, followers)
    return spark.createDataFrame([row(1, 1, None), row(1, 3, None, 5, "ann"), row(1, 5, "FM"), row(1, 5, "FM"), row(1, 9, None), row(2, 2, "")], PROFILE)


def test_equal_neighbours_merge_and_returning_values_do_not(spark):
    found = profile_history.profile_history(_profiles(spark)).select("player_key", "valid_from", "valid_to", "is_current", "title")
    assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == [
        (1, DAY(1), DAY(5), False, None), (1, DAY(5), DAY(9), False, "FM"), (1, DAY(9), None, True, None), (2, DAY(2), None, True, "")
    ]


def test_rows_take_the_profile_of_their_time(spark):
    history = profile_history.profile_history(_profiles(spark))
    games = spark.createDataFrame([(1, DAY(d), f"g{d}") for d in (4, 5, 6, 20)] + [(2, DAY(1), "early"), (3, DAY(1), "unknown")], "player_key long, played timestamp_ntz, title string")
    found = profile_history.profiles_at(games, history, "played").collect()
    assert {r["title"]: r["profile"] and r["profile"]["title"] for r in found} == {"g4": None, "g5": "FM", "g6": "FM", "g20": None, "early": None, "unknown": None}


def test_survival_counts_players_only_while_they_are_seen(spark):
    month = lambda y, m: dt.date(y, m, 1)
    rows = [
        (1, month(2024, 1), month(2024, 1), 0), (1, month(2024, 3), month(2024, 1), 2),  # lapsed after two months
        (2, month(2024, 2), month(2023, 12), 2), (2, month(2024, 12), month(2023, 12), 12),  # seen from its first month on, still playing
        (3, month(2024, 5), month(2024, 5), 0),  # lapsed at once
        (4, month(2024, 5), month(2024, 6), -1), (5, month(2024, 5), None, None), (6, month(2025, 2), month(2025, 2), 0),
    ]
    activity = spark.createDataFrame(rows, "player_key long, activity_month date, cohort_month date, months_since_join int")
    found = [tuple(r) for r in player_survival.player_survival(activity, dt.date(2025, 1, 15)).orderBy("months_since_join").collect()]
    assert found[:4] == [(0, 2, 1, 0.5), (1, 2, 0, 0.5), (2, 2, 1, 0.25), (3, 1, 0, 0.25)] and found[-1] == (12, 1, 0, 0.25)


@pytest.mark.parametrize("name, sql", [("profile_history", profile_history.PROFILE_HISTORY_SQL), ("player_survival", player_survival.PLAYER_SURVIVAL_SQL)])
@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_whole_tables_match_reference(spark, data_dir, folder, name, sql):
    source = os.path.join(data_dir, folder)
    assert_same_rows(getattr(jobs, name)(spark, source), source, sql)


def test_every_span_of_months_is_close_to_the_exact_count(spark, data_dir, scratch):
    source = os.path.join(data_dir, "sf0.01")
    fact = jobs.build_fact_games(spark, source).filter("game_date is not null").select("player_key", "game_date").toPandas()
    months = fact["game_date"].map(lambda d: d.replace(day=1))
    found = jobs.unique_players_any_range(spark, source).collect()
    assert len(found) == len(set(months)) * (len(set(months)) + 1) // 2
    for r in found:
        exact = fact["player_key"][(months >= r["from_month"]) & (months <= r["to_month"])].nunique()
        assert r["distinct_players"] >= 1 and abs(r["distinct_players"] - exact) <= 0.05 * exact


def test_any_range_of_days(spark):
    games = spark.range(3_000).select((F.col("id") % 700).alias("player_key"), F.date_add(F.lit(dt.date(2024, 1, 1)), (F.col("id") / 100).cast("int")).alias("game_date"))
    sketches = unique_players.daily_player_sketches(games)
    between = lambda a, b: unique_players.players_between(sketches, dt.date(2024, 1, a), dt.date(2024, 1, b)).first()[0]
    assert between(1, 1) == 100 and abs(between(3, 20) - 700) <= 35 and unique_players.players_between(sketches, dt.date(2023, 1, 1), dt.date(2023, 2, 1)).first()[0] == 0
