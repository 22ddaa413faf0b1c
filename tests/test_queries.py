"""Query jobs against their reference SQL, on the small table copy with
nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from cohortlake.operators import archive_documents, openings, player_flow, star
from cohortlake.plans import jobs
from compare import assert_same_rows

CASES = {
    "ingest_profiles": star.PROCESSED_PROFILES_SQL,
    "ingest_archive_games": star.PROCESSED_GAMES_SQL,
    "ingest_json": archive_documents.DOCUMENT_GAMES_SQL,
    "opening_performance": openings.OPENING_PERFORMANCE_SQL,
    "monthly_player_flow": player_flow.MONTHLY_PLAYER_FLOW_SQL,
    "build_dim_time_class": star.DIM_TIME_CLASS_SQL,
    "build_fact_games": star.FACT_GAMES_SQL,
    "quarantine_unmatched_games": star.QUARANTINED_GAMES_SQL,
    "build_monthly_activity": star.MONTHLY_ACTIVITY_SQL,
    "build_dim_players": star.DIM_PLAYERS_SQL,
    "build_dim_date": star.DIM_DATE_SQL,
    **{name[:-4].lower(): getattr(jobs, name) for name in dir(jobs) if name.endswith("_SQL") and not name.startswith("_")},
}
CASES.pop("star", None)

@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_dir, name):
    source = os.path.join(data_dir, "odd")
    assert_same_rows(getattr(jobs, name)(spark, source), source, CASES[name])
