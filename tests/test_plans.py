"""Physical plans: no Python in the hot path, pruned scans, no single-task windows over rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrameWriter

from cohortlake.operators import star
from cohortlake.plans.quality import quality_report
from cohortlake.plans.workspace import Workspace


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def ws(spark, data_dir):
    from cohortlake.session import new_run_folder

    return Workspace(spark, os.path.join(data_dir, "sf0.001"), new_run_folder(spark, "plans"), durable=False)


def test_landed_scan_never_reads_the_move_record(ws):
    plan = _plan(star.process_archive_games(ws.landed("archive_games")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scan and all("pgn" not in line for line in scan)


def test_fact_lookups_are_broadcast(ws):
    plan = _plan(star.build_fact_games(ws.table("processed_games"), ws.table("processed_profiles"), ws.table("dim_time_class")))
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan


def test_quality_report_scans_the_games_once_for_uniqueness_and_once_for_all_else(ws, monkeypatch):
    games_scans = lambda df: df._jdf.queryExecution().optimizedPlan().toString().count("Relation [game_key#")
    tables, reductions, writer = ws.curated(), [], DataFrameWriter.parquet

    def counted(self, path, *args, **options):
        reductions.append(games_scans(self._df))
        return writer(self, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", counted)
    report = quality_report(tables, ws.as_of)
    assert sum(reductions) == 1 and games_scans(report) == 1
