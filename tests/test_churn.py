"""The churn forecast: what it may know, what it returns and how good it is."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cohortlake.operators import churn
from cohortlake.plans import jobs

CUT = dt.date(2024, 10, 1)


def _games(spark, rows):
    return spark.createDataFrame([(p, CUT + dt.timedelta(days=d)) for p, d in rows], "player_key long, game_date date")


@pytest.fixture(scope="module")
def fact(spark, data_dir):
    return jobs.build_fact_games(spark, os.path.join(data_dir, "sf0.1"))


def test_players_and_outcomes_at_the_edges_of_the_periods(spark):
    games = _games(spark, [(1, -1), (1, 0), (2, -90), (2, 90), (3, -91), (4, -5), (4, 89), (5, 3)])
    found = {r["player_key"]: r["churned"] for r in churn.churn_forecast(games, CUT).collect()}
    assert found == {1: False, 2: True, 4: False}


def test_later_games_do_not_change_the_forecast(fact):
    probabilities = lambda df: {r["player_key"]: round(r["churn_probability"], 9) for r in churn.churn_forecast(df, CUT).collect()}
    before = fact.filter(F.col("game_date") < F.lit(CUT))
    more = fact.select("player_key", F.lit(CUT).alias("game_date")).distinct()
    assert probabilities(fact) == probabilities(before) == probabilities(before.select("player_key", "game_date").unionByName(more))


def test_quality(spark, fact):
    quality = churn.forecast_quality(churn.churn_forecast(fact, CUT)).first()
    share = quality["churned_share"]
    assert quality["players"] >= 500 and quality["ranked_right"] > 0.65 and quality["squared_error"] < share * (1 - share)


def test_without_games(spark):
    assert churn.churn_forecast(_games(spark, []), CUT).count() == 0
