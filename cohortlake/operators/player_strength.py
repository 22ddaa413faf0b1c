"""Rank all players on one scale by whom they beat.

A player's strength depends on that of every opponent, so all strengths are
solved for together.  They are those at which each player's expected score
equals the real one; two extra drawn games against a player of 1500 tie
everybody to the scale, also players who won or lost every game.

Each step of the solution is a join of the pairs of opponents to the players
and a grouped sum.  The pairs stay cached where their opponents' values are
sent, so a step shuffles one number per pair and no table passes through the
driver, only a few totals.  The players are written to the shared folder after
each step, so a lost executor costs its share of the cached pairs and one step.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.functions import normalize_username, result_bucket
from cohortlake.operators.dedup import latest_per_key
from cohortlake.operators.joins import lookup_join
from cohortlake.sources.tables import read_table, write_table

START = 1500.0
# Points of difference at which the stronger player is expected to score ten times as much.
SCALE = 400.0
# No strength is further than this from the exact one.
TOLERANCE = 0.1
# Steps after which rounding errors, not distance, must be what keeps the solution from settling.
MAX_STEPS = 100
# Pairs of opponents that one task handles; a player with more opponents is split into parts.
TASK_PAIRS = 500_000


def expected_score(difference: Column) -> Column:
    """Expected score of one game against an opponent weaker by ``difference``."""
    return 1 / (1 + F.pow(F.lit(10.0), -difference / SCALE))


def _slope(expected: Column) -> Column:
    """Change of an expected score for each point of difference."""
    return expected * (1 - expected) * (math.log(10) / SCALE)


def decided_games(games: DataFrame) -> DataFrame:
    """One row per game and side: username, opponent and score (1, 0.5 or 0).

    ``games`` are processed games.  A game in several players' archives counts
    once, as fetched last.  Games without exactly one winner or two drawn
    results, with a missing username or with one player on both sides are left out.
    """
    sides = games.select(
        "game_id",
        "fetched_at",
        (-F.col("player_key")).alias("lowest_key"),
        normalize_username(F.col("white_username")).alias("white"),
        normalize_username(F.col("black_username")).alias("black"),
        result_bucket(F.col("white_result")).alias("white_result"),
        result_bucket(F.col("black_result")).alias("black_result"),
    )
    latest = latest_per_key(sides, ["game_id"], "fetched_at", "lowest_key")
    white_won, black_won = (F.col(c).eqNullSafe("win") for c in ("white_result", "black_result"))
    drawn = (F.col("white_result") == "draw") & (F.col("black_result") == "draw")
    white_score = F.when(white_won & ~black_won, 1.0).when(black_won & ~white_won, 0.0).when(drawn, 0.5)
    scored = latest.withColumn("score", white_score).filter("score is not null and white != black")
    both = F.array(
        F.struct(F.col("white").alias("username"), F.col("black").alias("opponent"), F.col("score")),
        F.struct(F.col("black").alias("username"), F.col("white").alias("opponent"), (1 - F.col("score")).alias("score")),
    )
    return scored.select(F.inline(both))


class _Solution:
    """The players and pairs of one run, and the tables written on the way.

    Players go by number.  Every pair is there from both sides.
    """

    def __init__(self, games: DataFrame, folder: str):
        self.spark, self.folder, self.written = games.sparkSession, folder, 0
        pairs = self.write(games.groupBy("username", "opponent").agg(F.count(F.lit(1)).alias("games"), F.sum("score").alias("score")))
        totals = pairs.groupBy("username").agg(
            F.sum("games").alias("games"), F.sum("score").alias("score"), F.ceil(F.count(F.lit(1)) / TASK_PAIRS).cast("int").alias("parts")
        )
        self.totals = self.write(totals.withColumn("player", F.monotonically_increasing_id()))
        for key, other, number, part in (("username", "opponent", "player", "part"), ("opponent", "username", "rival", "rival_part")):
            numbers = self.totals.select(F.col("username").alias(key), F.col("player").alias(number), "parts")
            pairs = lookup_join(pairs, numbers, [key], salt_by=[other], small=False)
            pairs = pairs.withColumn(part, F.pmod(F.xxhash64(other), "parts").cast("int")).drop("parts")
        self.pairs = self.write(pairs.select("player", "part", "rival", "rival_part", "games"))
        self.tasks = self.pairs.count() // TASK_PAIRS + 1
        self.players = self.totals.select("player", "parts", "score", F.lit(START).alias("strength"))
        self.weighted = None

    def write(self, df: DataFrame) -> DataFrame:
        self.written += 1
        name = f"step-{self.written}"
        write_table(df, self.folder, name)
        return read_table(self.spark, self.folder, name, df.schema)

    def look_up(self, pairs: DataFrame, keys: list[str], value: Column, name: str) -> DataFrame:
        """``pairs`` with a value of the player whose number and part are in columns ``keys``.

        The hint keeps Spark from sending small tables of players through the driver at every step.
        """
        parts = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
        values = self.players.select(F.col("player").alias(keys[0]), parts.alias(keys[1]), value.alias(name))
        return pairs.join(values.hint("merge"), keys)

    def release(self) -> None:
        """Drop the cached pairs, if any."""
        if self.weighted is not None:
            self.weighted.unpersist()
            self.weighted = None

    def compare(self) -> float:
        """Add to each player the score not explained by the strengths (``missing``)
        and its slope; returns a bound on the error of any strength.

        Take the player whose strength is too high by most.  The opponents' errors
        can only make up for a part of it, so the missing score is at least what
        the two games against START alone miss.  The same holds for too low.
        """
        self.release()
        pairs = self.look_up(self.pairs, ["player", "part"], F.col("strength"), "other")
        pairs = pairs.repartition(self.tasks, "rival", "rival_part")
        pairs = self.look_up(pairs, ["rival", "rival_part"], F.col("strength"), "own")
        expected = expected_score(F.col("own") - F.col("other"))
        self.weighted = pairs.select(
            "player", "rival", "rival_part", (F.col("games") * expected).alias("expected"), (F.col("games") * _slope(expected)).alias("weight")
        ).persist()
        sums = self.weighted.groupBy(F.col("rival").alias("player")).agg(F.sum("expected").alias("expected"), F.sum("weight").alias("weight"))
        tie = expected_score(F.col("strength") - START)
        self.players = self.write(
            sums.join(self.players.select("player", "parts", "score", "strength").hint("merge"), "player").select(
                "player", "parts", "score", "strength",
                (F.col("score") + 1 - F.col("expected") - 2 * tie).alias("missing"),
                (F.col("weight") + 2 * _slope(tie)).alias("slope"),
            )
        )
        half = F.abs("missing") / 2
        points = lambda share: F.when((share > 0) & (share < 1), SCALE * F.log10(share / (1 - share)))
        error = F.greatest(points(tie + half) - points(tie), points(tie) - points(tie - half))
        settled = F.when((tie + half < 1) & (tie - half > 0), error).otherwise(math.inf)
        return self.players.agg(F.max(settled)).first()[0] or 0.0

    def improve(self) -> None:
        """One Newton step, its linear equations solved by conjugate gradients.

        The step is shortened by how far it moves players apart, which makes
        every step an improvement, however far off the strengths are.
        """
        guess = F.col("missing") / F.col("slope")
        size = first_size = self.players.agg(F.sum(F.col("missing") * guess)).first()[0]
        self.players = self.players.withColumns({"change": F.lit(0.0), "direction": guess})
        while size > 1e-3 * first_size:
            pulls = self.look_up(self.weighted, ["rival", "rival_part"], F.col("direction"), "other").groupBy("player")
            pulls = pulls.agg(F.sum(F.col("weight") * F.col("other")).alias("pull"))
            effect = F.col("slope") * F.col("direction") - F.col("pull")
            self.players = self.write(pulls.join(self.players.hint("merge"), "player").withColumn("effect", effect).drop("pull"))
            along, overlap, square = self.players.agg(
                F.sum(F.col("direction") * F.col("effect")),
                F.sum(F.col("missing") * F.col("effect") / F.col("slope")),
                F.sum(F.col("effect") * F.col("effect") / F.col("slope")),
            ).first()
            length = size / along
            rest = max(size - 2 * length * overlap + length * length * square, 0.0)
            missing = F.col("missing") - length * F.col("effect")
            self.players = self.players.withColumns({
                "change": F.col("change") + length * F.col("direction"),
                "missing": missing,
                "direction": missing / F.col("slope") + rest / size * F.col("direction"),
            }).drop("effect")
            size = rest
        highest, lowest = self.players.agg(F.max("change"), F.min("change")).first()
        apart = (max(highest, 0.0) - min(lowest, 0.0)) * math.log(10) / SCALE
        part = math.log1p(apart) / apart if apart else 1.0
        self.players = self.players.withColumn("strength", F.col("strength") + part * F.col("change"))


def player_strength(games: DataFrame, folder: str) -> DataFrame:
    """username, games, score (wins and half the draws) and strength of every player
    in ``games`` (processed games, see ``decided_games``), opponents included.

    ``folder`` is a new folder shared by all executors.  Without games there are no rows.
    """
    solution = _Solution(decided_games(games), os.path.join(folder, "player_strength"))
    try:
        for _ in range(MAX_STEPS):
            if solution.compare() <= TOLERANCE:
                strengths = solution.players.select("player", "strength")
                return solution.totals.join(strengths, "player").select("username", "games", "score", "strength")
            solution.improve()
    finally:
        solution.release()
    raise ArithmeticError(f"player strengths did not settle in {MAX_STEPS} steps")
