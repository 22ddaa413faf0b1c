"""The join path used beyond the broadcast limit, run on the real tables.

With the broadcast limit at zero every lookup join shuffles, and with a low
hot-key limit the very active account and other busy keys are salted; the
results must equal those of the usual path.
"""

from __future__ import annotations

import os

import pytest

from cohortlake.operators import joins, star
from cohortlake.plans import jobs
from compare import normalise


@pytest.mark.parametrize("name", ["quarantine_unmatched_games", "player_segments", "rating_trend"])
def test_shuffle_and_salt_paths_match(spark, data_dir, monkeypatch, name):
    source = os.path.join(data_dir, "odd")
    usual = normalise(map(tuple, getattr(jobs, name)(spark, source).collect()))
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 40)
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert normalise(map(tuple, getattr(jobs, name)(spark, source).collect())) == usual
    finally:
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_fact_plan_salts_the_hot_owner(spark, data_dir, monkeypatch, scratch):
    from cohortlake.plans.workspace import Workspace

    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 40)
    ws = Workspace(spark, os.path.join(data_dir, "odd"), scratch, durable=False)
    fact = star.build_fact_games(ws.table("processed_games"), ws.table("processed_profiles"), ws.table("dim_time_class"))
    plan = fact._jdf.queryExecution().optimizedPlan().toString()
    assert "_salt" in plan
