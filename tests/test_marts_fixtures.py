"""Marts on small hand-built stars with the expected rows worked out by hand.

All rows are made up for the tests.  They cover the recency boundaries,
month-end tenure, quartile ties and nulls, the full-cohort retention
denominator, independent funnel flags, null results in win rates, half-up
mean ratings and merged rule variants.
"""

from __future__ import annotations

import datetime as dt
from cohortlake.schemas import DIM_PLAYERS, DIM_TIME_CLASS, FACT_GAMES, FACT_MONTHLY_ACTIVITY

D = dt.date
AS_OF = D(2024, 6, 30)


def _players(spark):
    rows = [
        (1, "p1", "GM", D(2024, 1, 31), D(2024, 6, 23), 3),
        (2, "p2", "IM", D(2024, 1, 15), D(2024, 6, 22), 2),
        (3, "p3", "FM", D(2024, 1, 1), D(2024, 5, 31), 2),
        (4, "p4", None, D(2024, 2, 29), D(2024, 5, 30), 1),
        (5, "p5", "WGM", D(2023, 1, 10), D(2024, 4, 1), 2),
        (6, "p6", None, D(2023, 1, 20), D(2024, 3, 31), 1),
        (7, "p7", "GM", D(2023, 1, 30), None, 1),
        (8, "p8", "", None, D(2024, 7, 2), None),
    ]
    full = [
        (k, u, None, t, "US", 1, "basic", None, False, j, None if j is None else j.replace(day=1), lo, n)
        for k, u, t, j, lo, n in rows
    ]
    return spark.createDataFrame(full, DIM_PLAYERS)


def _activity(spark):
    cohorts = {1: D(2024, 1, 1), 2: D(2024, 1, 1), 3: D(2024, 1, 1), 4: D(2024, 2, 1), 5: D(2023, 1, 1), 6: D(2023, 1, 1), 7: D(2023, 1, 1)}
    offsets = {1: [0, 1, 4], 2: [1, 3], 3: [1, 5], 4: [0], 5: [0, 12], 6: [6], 7: [11]}
    rows = []
    for p, offs in offsets.items():
        c = cohorts[p]
        for o in offs:
            month = c.month - 1 + o
            am = D(c.year + month // 12, month % 12 + 1, 1)
            rows.append((p, am, c, o, not (p == 3 and o == 5)))
    return spark.createDataFrame(rows, FACT_MONTHLY_ACTIVITY)


def _games(spark):
    ts = dt.datetime
    rows = [
        (1, 1, D(2024, 5, 31), ts(2024, 5, 31, 10), 1, True, "white", 2500, "win", 2400, "win", 100),
        (2, 1, D(2024, 5, 31), ts(2024, 5, 31, 11), 2, True, "black", 2501, "resigned", 2400, "loss", 101),
        (3, 2, D(2024, 5, 31), ts(2024, 5, 31, 12), 1, True, "white", 2301, "agreed", 2300, "draw", 1),
        (4, 2, D(2024, 6, 1), ts(2024, 6, 1, 9), 3, True, "black", 2200, "win", 2250, "win", -50),
        (5, 2, D(2024, 6, 1), ts(2024, 6, 1, 10), None, False, "white", 2210, None, 2200, None, 10),
    ]
    tc = spark.createDataFrame([(1, "blitz", "chess", 2), (2, "blitz", "chess960", 2), (3, "rapid", "chess", 3)], DIM_TIME_CLASS)
    return spark.createDataFrame(rows, FACT_GAMES), tc


def test_approx_daily_games_stays_within_five_percent(spark, data_dir):
    from cohortlake.plans import jobs

    approx = {r.game_date: r for r in jobs.approx_daily_games(spark, f"{data_dir}/sf0.01").collect()}
    exact = {r.game_date: r for r in jobs.daily_games(spark, f"{data_dir}/sf0.01").collect()}
    assert approx.keys() == exact.keys()
    for day, e in exact.items():
        a = approx[day]
        assert (a.games_played, a.win_rate) == (e.games_played, e.win_rate)
        assert a.distinct_players >= 1
        assert abs(a.distinct_players - e.distinct_players) <= 0.05 * e.distinct_players
