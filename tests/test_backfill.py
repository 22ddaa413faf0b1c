"""Merging a backfill: which copy of a game wins, and what reaches the marts."""

from __future__ import annotations

import datetime as dt
import os

from cohortlake.plans import backfill, jobs, pipeline
from cohortlake.schemas import PROCESSED_GAMES
from cohortlake.sources.landing import read_landed


def _games(spark, rows):
    blank = dict.fromkeys(PROCESSED_GAMES.fieldNames())
    return spark.createDataFrame([blank | {"game_id": g, "player_key": p, "fetched_at": dt.datetime(2024, 1, d), "rules": r} for g, p, d, r in rows], PROCESSED_GAMES)


def test_the_later_fetch_wins_and_a_rerun_changes_nothing(spark):
    games = _games(spark, [(1, 1, 5, "own"), (2, 1, 5, "own"), (3, 1, 5, "own")])
    older = _games(spark, [(1, 1, 4, "old"), (2, 1, 5, "old"), (3, 1, 6, "old"), (3, 2, 1, "old")])
    merged = backfill.merge_games(games, older)
    rows = lambda df: sorted((r["game_id"], r["player_key"], r["rules"]) for r in df.collect())
    assert rows(merged) == rows(backfill.merge_games(merged, older)) == [(1, 1, "own"), (2, 1, "own"), (3, 1, "old"), (3, 2, "old")]


def test_backfill_reaches_the_marts(spark, data_dir, scratch):
    source = os.path.join(data_dir, "sf0.001")
    processed = pipeline.ingest(spark, source, f"{scratch}/processed", durable=False)
    documents = read_landed(spark, source, "archive_documents")
    counts = backfill.backfill_history(spark, processed, documents, f"{scratch}/all")
    merged = spark.read.parquet(f"{scratch}/all/processed_games")
    assert merged.count() == merged.select("game_id", "player_key").distinct().count() > processed["processed_games"].count()
    assert len(counts) == 11 and counts["fct_games"][1] > counts["fct_games"][0] and counts["mart_daily_games"][1] > counts["mart_daily_games"][0]
    assert counts["fct_games"][0] == jobs.build_fact_games(spark, source).count()
    none = backfill.backfill_history(spark, processed, documents.limit(0), f"{scratch}/none")
    assert all(before == after for before, after in none.values())
