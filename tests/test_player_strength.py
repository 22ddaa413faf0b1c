"""Player strengths: the equations they solve, and which games count."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cohortlake.operators import joins
from cohortlake.operators import player_strength as strength
from cohortlake.operators.player_strength import decided_games, player_strength
from cohortlake.plans import jobs
from cohortlake.sources.tables import write_table

COLUMNS = (
    "game_id long, player_key long, fetched_at timestamp_ntz, white_username string, white_result string, "
    "black_username string, black_result string"
)


def _expected(difference):
    return 1 / (1 + 10 ** (-difference / 400))


def _exact(sides):
    """Strengths by bisection of one player's equation after the other, until none moves."""
    opponents, scores = defaultdict(list), defaultdict(float)
    for username, opponent, score in sides:
        opponents[username].append(opponent)
        scores[username] += score
    strength = dict.fromkeys(scores, 1500.0)
    moved = 1.0
    while moved > 1e-7:
        moved = 0.0
        for name, score in scores.items():
            low, high = -10_000.0, 13_000.0
            while high - low > 1e-9:
                middle = (low + high) / 2
                total = sum(_expected(middle - strength[o]) for o in opponents[name]) + 2 * _expected(middle - 1500)
                low, high = (middle, high) if total < score + 1 else (low, middle)
            moved = max(moved, abs(low - strength[name]))
            strength[name] = low
    return strength


def _games(spark, results):
    """Processed games from (white, white's result, black, black's result)."""
    rows = [(i, 1, None, *result) for i, result in enumerate(results)]
    return spark.createDataFrame(rows, COLUMNS)


def _strengths(games, folder):
    return {r["username"]: r["strength"] for r in player_strength(games, folder).collect()}


WON, LOST, DRAWN = ("win", "resigned"), ("timeout", "win"), ("agreed", "agreed")


def _played(*games):
    return [(white, result[0], black, result[1]) for white, result, black in games]


# One player who wins everything, a chain of players, and a pair that meets nobody else.
RESULTS = _played(
    *[("ace", WON, f"p{i % 4}") for i in range(40)],
    *[(f"p{i}", WON, f"p{i + 1}") for i in range(7)],
    ("p3", DRAWN, "p6"), ("p7", WON, "p0"), ("x", LOST, "y"), ("y", DRAWN, "x"), ("x", LOST, "y"),
)


@pytest.mark.parametrize("limits", [{}, {"BROADCAST_ROWS": 1, "HOT_KEY_ROWS": 3}], ids=["broadcast", "shuffled"])
def test_strengths_solve_the_equations(spark, scratch, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(joins, name, value)
    games = _games(spark, RESULTS)
    exact = _exact([tuple(r) for r in decided_games(games).collect()])
    found = _strengths(games, scratch)
    assert found.keys() == exact.keys() and all(abs(found[name] - exact[name]) < 0.1 for name in exact)


def test_players_are_shuffled_in_every_step(spark, scratch, monkeypatch):
    plans = []

    def write(df, root, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write_table(df, root, name)

    monkeypatch.setattr(strength, "write_table", write)
    monkeypatch.setattr(strength, "TASK_PAIRS", 2, raising=False)  # most players are split into parts
    games = _games(spark, RESULTS)
    exact = _exact([tuple(r) for r in decided_games(games).collect()])
    found = _strengths(games, scratch)
    assert len(plans) > 5 and not [plan for plan in plans if "Broadcast" in plan]
    assert found.keys() == exact.keys() and all(abs(found[name] - exact[name]) < 0.1 for name in exact)


def test_which_games_count(spark):
    games = _games(spark, [
        (" Ann\t", "win", "BOB", "resigned"), ("ann", "stalemate", "bob", "agreed"), ("ann", "win", "bob", None),
        ("ann", "win", "bob", "win"), ("ann", "agreed", "bob", "resigned"), ("ann", "resigned", "bob", "timeout"),
        (None, "win", "bob", "resigned"), ("ann", "win", "ANN", "resigned"), ("ann", None, "bob", None),
    ])
    assert sorted(map(tuple, decided_games(games).collect())) == [
        ("ann", "bob", 0.5), ("ann", "bob", 1.0), ("ann", "bob", 1.0), ("bob", "ann", 0.0), ("bob", "ann", 0.0), ("bob", "ann", 0.5)
    ]


def test_a_game_in_several_archives_counts_once(spark):
    rows = [(1, 5, "2024-01-02", "a", *WON), (1, 3, "2024-01-02", "b", *WON), (1, 2, "2024-01-01", "c", *WON)]
    named = [(g, k, t, name, white, "z", black) for g, k, t, name, white, black in rows]
    games = spark.createDataFrame(named, COLUMNS.replace("timestamp_ntz", "string"))
    games = games.withColumn("fetched_at", F.col("fetched_at").cast("timestamp_ntz"))
    assert {r["username"] for r in decided_games(games).collect()} == {"b", "z"}


def test_without_games(spark, scratch):
    assert player_strength(_games(spark, []), scratch).count() == 0


def test_landed_games_balance(spark, data_dir, scratch):
    source = os.path.join(data_dir, "sf0.01")
    found = {r["username"]: r for r in jobs.opponent_strength(spark, source).collect()}
    sides = decided_games(jobs.ingest_archive_games(spark, source)).collect()
    missing = {name: r["score"] + 1 - 2 * _expected(r["strength"] - 1500) for name, r in found.items()}
    for username, opponent, _ in sides:
        missing[username] -= _expected(found[username]["strength"] - found[opponent]["strength"])
    assert sum(r["games"] for r in found.values()) == len(sides) and max(map(abs, missing.values())) < 0.01
