"""Each check on clean and damaged made-up data, and the fused suite runner."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cohortlake.operators import checks as C
from cohortlake.operators.checks import Check

D = dt.date


def _fact(spark):
    rows = [
        (1, 10, D(2024, 1, 1), 1500, 1400, "win", 100),
        (2, 10, D(2024, 1, 2), None, 1400, "loss", None),
        (3, 11, D(2024, 1, 2), 99, 100, "draw", -1),
        (4, 11, D(2024, 1, 3), 100, None, "void", None),
        (5, 12, D(2025, 2, 1), 3600, 3000, None, 601),
        (6, None, None, 3601, 3600, "Win", 1),
        (6, 13, D(2024, 1, 3), 2000, 2000, "win", 0),
    ]
    return spark.createDataFrame(
        rows, "game_key long, player_key long, game_date date, player_rating int, opponent_rating int, result_bucket string, rating_diff int"
    )


def test_column_checks_fire_on_damage(spark):
    fact = _fact(spark)
    assert [r.game_key for r in C.check_not_null(fact, "player_rating", ["game_key"]).collect()] == [2]
    assert [tuple(r) for r in C.check_unique(fact, "game_key").collect()] == [(6, 2)]
    assert sorted(tuple(r) for r in C.check_accepted_values(fact, "result_bucket", ["win", "loss", "draw"]).collect()) == [
        ("Win", 1),
        ("void", 1),
    ]
    out = C.check_accepted_range(fact, "player_rating", 100, 3600, ["game_key"]).collect()
    assert sorted(r.game_key for r in out) == [3, 6]
    assert C.check_accepted_range(fact, "player_rating", min_value=3600).count() == 4
    future = C.check_not_in_future(fact, "game_date", D(2025, 1, 15), ["game_key"]).collect()
    assert [r.game_key for r in future] == [5]
    assert [r.game_key for r in C.check_rating_diff(fact).collect()] == [5]
    bad = C.check_expression(fact, "rating_diff >= 0", ["game_key"]).collect()
    assert [r.game_key for r in bad] == [3]


def test_not_in_future_compares_timestamps_with_midnight(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2025, 1, 15, 0, 0),), (dt.datetime(2025, 1, 15, 0, 0, 1),), (None,)], "t timestamp_ntz"
    )
    assert C.check_not_in_future(df, "t", D(2025, 1, 15)).count() == 1


def test_unique_combination_groups_nulls(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, D(2024, 1, 1)), (2, D(2024, 1, 1)), (2, D(2024, 1, 1))], "k long, m date")
    assert sorted(tuple(r) for r in C.check_unique_combination(df, ["k", "m"]).collect()) == [(1, None, 2), (2, D(2024, 1, 1), 2)]


def test_relationships_and_proportion(spark):
    # Key 7 is hot; key 9 is an orphan twice; a null key passes.
    child = spark.createDataFrame([(i, 7) for i in range(50)] + [(100, 9), (101, 9), (102, None)], "id long, k long")
    parent = spark.createDataFrame([(7,), (8,)], "k long")
    assert sorted(r.id for r in C.check_relationships(child, "k", parent, "k", ["id"]).collect()) == [100, 101]
    players = spark.createDataFrame([(i, None if i < 2 else D(2024, 1, 1)) for i in range(100)], "k long, d date")
    assert [r.non_null_proportion for r in C.check_not_null_proportion(players, "d", 0.99).collect()] == [0.98]
    assert C.check_not_null_proportion(players, "d", 0.98).count() == 0
    assert C.check_not_null_proportion(players.limit(0), "d", 0.99).count() == 0


def test_reconciliations(spark):
    fact = _fact(spark).filter(F.col("game_key") != 6)
    daily = spark.createDataFrame(
        [(D(2024, 1, 1), 1), (D(2024, 1, 2), 3), (D(2024, 1, 9), 1), (None, 1)], "game_date date, games_played long"
    )
    fact = fact.unionByName(fact.limit(0)).union(
        spark.createDataFrame([(7, 14, None, 1, 1, "win", 0)], fact.schema)
    )
    got = sorted((tuple(r) for r in C.reconcile_group_counts(daily, fact, "game_date", "games_played").collect()), key=str)
    assert got == sorted(
        [(D(2024, 1, 2), 3, 2), (D(2024, 1, 3), None, 1), (D(2024, 1, 9), 1, None), (D(2025, 2, 1), None, 1), (None, 1, None), (None, None, 1)],
        key=str,
    )
    mart = spark.createDataFrame([("blitz", 3), ("rapid", 2)], "time_class string, games long")
    assert [tuple(r) for r in C.reconcile_total(mart, fact, "games").collect()] == [(5, 6)]
    assert C.reconcile_total(mart.limit(0), fact, "games").count() == 0
    left = spark.createDataFrame([(1,), (2,), (3,)], "player_key long")
    right = spark.createDataFrame([(2,), (3,), (4,)], "player_key long")
    assert sorted(r.player_key for r in C.reconcile_key_coverage(left, right, "player_key").collect()) == [1, 4]
    retention = spark.createDataFrame([(D(2024, 1, 1), 1, 4, 3), (D(2024, 1, 1), 2, 3, 3)], "cohort_month date, months_since_join int, active_players long, cohort_size long")
    assert C.check_retention_bound(retention).count() == 1


def test_fused_suite_counts_equal_standalone_checks(spark):
    fact = _fact(spark)
    parent = spark.createDataFrame([(10,), (11,)], "player_key long")
    tables = {"fct": fact, "players": parent}
    suite = [
        Check("fct", "not_null", ("player_rating",)),
        Check("fct", "unique", ("game_key",)),
        Check("fct", "accepted_values", ("result_bucket",), values=("win", "loss", "draw")),
        Check("fct", "accepted_range", ("player_rating",), min_value=100, max_value=3600),
        Check("fct", "not_in_future", ("game_date",)),
        Check("fct", "relationships", ("player_key",), parent=("players", "player_key")),
        Check("fct", "expression", ("rating_diff",), expression="rating_diff >= 0"),
        Check("players", "not_null_proportion", ("player_key",), at_least=0.99),
        Check("fct", "check_rating_diff", violation="opponent_rating is not null and rating_diff is not null and rating_diff <> player_rating - opponent_rating"),
    ]
    report = [tuple(r) for r in C.run_checks(tables, suite, D(2025, 1, 15)).collect()]
    standalone = [
        C.check_not_null(fact, "player_rating").count(),
        C.check_unique(fact, "game_key").count(),
        C.check_accepted_values(fact, "result_bucket", ["win", "loss", "draw"]).count(),
        C.check_accepted_range(fact, "player_rating", 100, 3600).count(),
        C.check_not_in_future(fact, "game_date", D(2025, 1, 15)).count(),
        C.check_relationships(fact, "player_key", parent, "player_key").count(),
        C.check_expression(fact, "rating_diff >= 0").count(),
        C.check_not_null_proportion(parent, "player_key", 0.99).count(),
        C.check_rating_diff(fact).count(),
    ]
    assert [r[2] for r in report] == standalone
    assert [r[1] for r in report][:2] == ["not_null:player_rating", "unique:game_key"]
    assert [r[3] for r in report] == ["pass" if n == 0 else "fail" for n in standalone]


def test_landed_validation_rules(spark):
    # Made-up landed rows, each breaking known rules.
    side = "struct<username:string,rating:int,result:string>"
    games = spark.createDataFrame(
        [
            (1, 1, D(2024, 1, 1), 1704103200, "blitz", {"username": "a", "rating": 1500, "result": "win"}, {"username": "b", "rating": 1500, "result": "resigned"}, dt.datetime(2024, 2, 1)),
            (2, 1, D(2024, 1, 1), None, None, {"username": "a", "rating": 99, "result": "win"}, {"username": "b", "rating": None, "result": "weird"}, dt.datetime(2024, 2, 1)),
            (3, 1, D(2024, 1, 1), 1767225600, "blitz", {"username": "a", "rating": 1500, "result": "win"}, {"username": "b", "rating": 1500, "result": "lose"}, dt.datetime(2024, 2, 1)),
        ],
        f"game_id long, player_key long, archive_month date, end_time long, time_class string, white {side}, black {side}, fetched_at timestamp_ntz",
    )
    got = sorted((r.game_id, r.rule) for r in C.validate_landed_archives(games, D(2025, 1, 15)).collect())
    assert got == [
        (2, "null_end_time"),
        (2, "null_time_class"),
        (2, "rating_out_of_range"),
        (2, "unknown_result"),
        (3, "end_in_future"),
        (3, "month_mismatch"),
    ]


def test_run_date_bounds_ignore_the_session_time_zone(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2025, 1, 15, 0, 0), D(2025, 1, 15)), (dt.datetime(2025, 1, 15, 0, 0, 1), D(2025, 1, 16))],
        "t timestamp_ntz, d date",
    )
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        by_ts = C.check_not_in_future(df, "t", D(2025, 1, 15)).count()
        by_date = C.check_not_in_future(df, "d", D(2025, 1, 15)).count()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (by_ts, by_date) == (1, 1)
