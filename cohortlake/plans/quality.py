"""The default suite of fifty checks over the star copies and the marts.

Forty-five declared column and table checks plus five cross-table checks
(daily mart against the fact, time-class total against the fact, segment
coverage of the player dimension, rating differences, retention bound).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from cohortlake.operators import checks as C
from cohortlake.operators.checks import Check

# The eleven tables of the curated layer the suite reads.
SUITE_TABLES = (
    "dim_players",
    "dim_time_class",
    "dim_date",
    "fct_games",
    "fct_player_monthly_activity",
    "mart_retention",
    "mart_growth_funnel",
    "mart_player_segments",
    "mart_daily_games",
    "mart_time_class_performance",
    "mart_rating_trend",
)


def default_suite() -> list[Check]:
    """The fifty checks, in their declared order."""
    return [
        Check("dim_players", "unique", ("player_key",)),
        Check("dim_players", "not_null", ("player_key",)),
        Check("dim_players", "not_null", ("username",)),
        Check("dim_players", "not_null_proportion", ("joined_date",), at_least=0.99),
        Check("dim_time_class", "unique", ("time_class_key",)),
        Check("dim_time_class", "not_null", ("time_class_key",)),
        Check("dim_date", "unique", ("date",)),
        Check("dim_date", "not_null", ("date",)),
        Check("fct_games", "unique", ("game_key",)),
        Check("fct_games", "not_null", ("game_key",)),
        Check("fct_games", "not_null", ("player_key",)),
        Check("fct_games", "relationships", ("player_key",), parent=("dim_players", "player_key")),
        Check("fct_games", "relationships", ("time_class_key",), parent=("dim_time_class", "time_class_key")),
        Check("fct_games", "accepted_values", ("result_bucket",), values=("win", "loss", "draw")),
        Check("fct_games", "not_null", ("player_rating",)),
        Check("fct_games", "accepted_range", ("player_rating",), min_value=100, max_value=3600),
        Check("fct_games", "not_in_future", ("game_date",)),
        Check("fct_player_monthly_activity", "not_null", ("player_key",)),
        Check("fct_player_monthly_activity", "relationships", ("player_key",), parent=("dim_players", "player_key")),
        Check("fct_player_monthly_activity", "accepted_range", ("months_since_join",), min_value=0),
        Check("mart_retention", "unique_combination", ("cohort_month", "months_since_join")),
        Check("mart_retention", "not_null", ("retention_rate",)),
        Check("mart_retention", "accepted_range", ("retention_rate",), min_value=0, max_value=1),
        Check("mart_retention", "accepted_range", ("cohort_size",), min_value=3),
        Check("mart_retention", "accepted_range", ("months_since_join",), min_value=0, max_value=11),
        Check(
            "mart_growth_funnel",
            "expression",
            ("active_by_month6", "active_by_month3"),
            expression="active_by_month6 >= active_by_month3",
        ),
        Check(
            "mart_growth_funnel",
            "expression",
            ("pct_retained_month6", "pct_active_by_month3"),
            expression="pct_retained_month6 >= pct_active_by_month3",
        ),
        Check(
            "mart_growth_funnel",
            "expression",
            ("activated_month0", "players_joined"),
            expression="activated_month0 <= players_joined",
        ),
        Check("mart_growth_funnel", "unique", ("cohort_month",)),
        Check("mart_growth_funnel", "not_null", ("cohort_month",)),
        Check("mart_growth_funnel", "accepted_range", ("players_joined",), min_value=1),
        Check("mart_growth_funnel", "accepted_range", ("pct_retained_month6",), min_value=0, max_value=1),
        Check("mart_time_class_performance", "accepted_range", ("win_rate",), min_value=0, max_value=1),
        Check("mart_time_class_performance", "accepted_range", ("games",), min_value=1),
        Check("mart_time_class_performance", "accepted_range", ("avg_player_rating",), min_value=100, max_value=3600),
        Check("mart_daily_games", "not_null", ("game_date",)),
        Check("mart_daily_games", "not_in_future", ("game_date",)),
        Check("mart_daily_games", "accepted_range", ("games_played",), min_value=1),
        Check("mart_daily_games", "accepted_range", ("win_rate",), min_value=0, max_value=1),
        Check("mart_player_segments", "unique", ("player_key",)),
        Check("mart_player_segments", "not_null", ("player_key",)),
        Check(
            "mart_player_segments",
            "accepted_values",
            ("recency_segment",),
            values=("active", "lapsing", "at_risk", "churned"),
        ),
        Check("mart_player_segments", "accepted_values", ("title_tier",), values=("top_title", "other_titled", "untitled")),
        Check("mart_player_segments", "accepted_values", ("engagement_quartile",), values=(1, 2, 3, 4)),
        Check("mart_player_segments", "accepted_range", ("tenure_months",), min_value=0),
        Check(
            "mart_daily_games",
            "reconcile_daily_games",
            custom=lambda t, games: C.compare_group_counts(t["mart_daily_games"], games, "game_date", "games_played"),
            counted=("fct_games", "game_date"),
        ),
        Check(
            "mart_time_class_performance",
            "reconcile_time_class_total",
            custom=lambda t, games: C.compare_total(t["mart_time_class_performance"], games, "games"),
            counted=("fct_games", "time_class_key"),
        ),
        Check(
            "mart_player_segments",
            "reconcile_segment_coverage",
            custom=lambda t, _: C.reconcile_key_coverage(t["mart_player_segments"], t["dim_players"], "player_key"),
        ),
        Check(
            "fct_games",
            "check_rating_diff",
            violation="opponent_rating is not null and rating_diff is not null"
            " and rating_diff <> player_rating - opponent_rating",
        ),
        Check("mart_retention", "check_retention_bound", violation="active_players > cohort_size"),
    ]


def quality_report(tables: dict[str, DataFrame], as_of: dt.date, checks: list[Check] | None = None) -> DataFrame:
    """Run ``checks`` (by default the fifty-check suite) over the curated tables."""
    return C.run_checks(tables, default_suite() if checks is None else checks, as_of)
