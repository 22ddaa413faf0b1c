"""Forecast which active players will stop playing.

At a cut date every player with a recent game gets the probability of not
playing in the period after it.  The forecast is a logistic regression on how
recently, how often and for how long a player has played.  It learns from the
same question asked at earlier cuts, whose outcomes were known by the cut.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Days without a game that make a player churned, and in which active players have one.
PERIOD_DAYS = 90
# Earlier cuts to learn from, one period apart.
EARLIER_CUTS = 4
FEATURES = ("days_since_last", "days_since_first", "recent_days", "latest_days", "recent_games")


def players_at(days: DataFrame, cuts: list[dt.date]) -> DataFrame:
    """One row per cut and player active in the period before it: the features, from
    earlier games alone, and churned, whether no game fell into the period after it.

    ``days`` holds games per player and date (player_key, game_date, n).
    """
    dated = days.select("*", F.explode(F.array(*[F.lit(c.isoformat()).cast("date") for c in cuts])).alias("cut"))
    ago = F.date_diff("cut", "game_date")  # 1 for the day before the cut, 0 or less from it on
    recent = (ago > 0) & (ago <= PERIOD_DAYS)
    players = dated.filter(ago > -PERIOD_DAYS).groupBy("cut", "player_key").agg(
        F.min(F.when(ago > 0, ago)).alias("last"),
        F.max(ago).alias("first"),
        F.count_if(recent).alias("recent"),
        F.count_if(recent & (ago <= PERIOD_DAYS // 3)).alias("latest"),
        F.sum(F.when(recent, F.col("n")).otherwise(0)).alias("games"),
        (F.count_if(ago <= 0) == 0).alias("churned"),
    )
    values = [F.log1p(F.col(c).cast("double")).alias(name) for name, c in zip(FEATURES, ("last", "first", "recent", "latest", "games"))]
    return players.filter(F.col("last") <= PERIOD_DAYS).select("cut", "player_key", *values, "churned")


def churn_forecast(fact: DataFrame, cut: dt.date) -> DataFrame:
    """player_key, churn_probability and churned of every player active before ``cut``.

    Games without a date are left out.  If the earlier cuts have players of one
    kind only, or none, all get the share of churned ones there (one half if none).
    """
    days = fact.filter(F.col("game_date").isNotNull()).groupBy("player_key", "game_date").agg(F.count(F.lit(1)).alias("n"))
    earlier = [cut - dt.timedelta(days=PERIOD_DAYS * k) for k in range(1, EARLIER_CUTS + 1)]
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    known = vectors.transform(players_at(days, earlier)).select("features", F.col("churned").cast("double").alias("label"))
    share = known.agg(F.avg("label")).first()[0]
    now = vectors.transform(players_at(days, [cut]))
    if share in (None, 0.0, 1.0):
        probability = F.lit(0.5 if share is None else share)
    else:
        now = LogisticRegression(regParam=0.001).fit(known).transform(now)
        probability = F.get(vector_to_array("probability"), F.lit(1))
    return now.select("player_key", probability.alias("churn_probability"), "churned")


def forecast_quality(forecast: DataFrame) -> DataFrame:
    """How good the forecast was: players, share churned, the chance that a churned
    player got a higher probability than another, and the mean squared error."""
    scored = forecast.select(F.col("churn_probability").alias("score"), F.col("churned").cast("double").alias("label"))
    ranking = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(scored)
    error = F.avg(F.pow(F.col("score") - F.col("label"), F.lit(2)))
    return scored.agg(
        F.count(F.lit(1)).alias("players"), F.avg("label").alias("churned_share"), F.lit(ranking).alias("ranked_right"), error.alias("squared_error")
    )
