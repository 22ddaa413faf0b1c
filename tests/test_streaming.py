"""Streaming ingest over landed files, stopped and restarted, equals the batch ingest."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql.types import StructType

from cohortlake.operators import star
from cohortlake.schemas import LANDED_ARCHIVE_GAMES, LANDED_PROFILES
from cohortlake.streaming import jobs as streaming
from cohortlake.streaming.keyed_table import KeyedTable

T = dt.datetime


def _games(spark):
    # Made-up archive rows: a re-fetch with a newer result, an exact repeat,
    # an older copy landing last, a renamed owner and an owner without a profile.
    def row(game, owner, month, end, white, black, result, fetched):
        return (game, owner, month, f"u{game}", end, "180+2", "blitz", "chess", True,
                {"username": white, "rating": 1500, "result": result},
                {"username": black, "rating": 1490, "result": "resigned" if result == "win" else "win"},
                None, fetched)
    d = dt.date
    return [
        [row(1, 10, d(2024, 1, 1), 1704103200, "Ann", "bob", "win", T(2024, 2, 1)),
         row(2, 10, d(2024, 1, 1), 1704189600, "bob", "ann ", "win", T(2024, 2, 1))],
        [row(1, 10, d(2024, 1, 1), 1704103200, "Ann", "bob", "agreed", T(2024, 3, 1)),
         row(3, 11, d(2024, 2, 1), 1706868000, "cy", "dee", "win", T(2024, 3, 1)),
         row(3, 11, d(2024, 2, 1), 1706868000, "cy", "dee", "win", T(2024, 3, 1))],
        [row(2, 10, d(2024, 1, 1), 1704189600, "bob", "ann ", "timeout", T(2024, 1, 31)),
         row(4, 12, d(2024, 2, 1), 1706954400, "eve", "fay", "win", T(2024, 3, 2)),
         row(5, 99, d(2024, 2, 1), 1706954400, "x", "y", "win", T(2024, 3, 2))],
    ]


def _profiles(spark):
    rows = [
        (10, "ANN", None, "GM", "US", 1, "basic", None, False, 1600000000, 1704189600, T(2024, 1, 5)),
        (11, "cy", None, None, "DE", 1, "basic", None, False, 1600000000, 1704189600, T(2024, 1, 5)),
        (12, "gone", None, None, "DE", 1, "basic", None, False, 1600000000, 1704189600, T(2024, 1, 5)),
    ]
    return spark.createDataFrame(rows, LANDED_PROFILES)


def _land(spark, chunks, landing):
    for chunk in chunks:
        spark.createDataFrame(chunk, LANDED_ARCHIVE_GAMES).coalesce(1).write.mode("append").parquet(landing)


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_archive_ingest_resumes_and_matches_batch(spark, scratch):
    chunks = _games(spark)
    landing = os.path.join(scratch, "landing")
    _land(spark, chunks[:2], landing)
    streaming.archive_ingest(spark, landing, scratch, max_files=1)
    _land(spark, chunks[2:], landing)
    streaming.archive_ingest(spark, landing, scratch, max_files=1)
    streaming.archive_ingest(spark, landing, scratch, max_files=1)
    got = streaming.processed_games_table(spark, scratch).read()
    everything = spark.createDataFrame([r for c in chunks for r in c], LANDED_ARCHIVE_GAMES)
    assert _sorted(got) == _sorted(star.process_archive_games(everything))
    by_game = {r.game_id: r for r in got.collect()}
    assert by_game[1].white_result == "agreed" and by_game[2].white_result == "win"


def test_profile_upsert_latest_fetch_wins(spark, scratch):
    landing = os.path.join(scratch, "profiles")
    newer = [(10, " Ann ", "A", "GM", "US", 2, "premium", None, True, 1600000000, 1704289600, T(2024, 2, 5))]
    older = [(10, "ann", "A", "IM", "US", 1, "basic", None, False, 1600000000, 1704189600, T(2024, 1, 5))]
    for rows in (newer, older, older):
        spark.createDataFrame(rows, LANDED_PROFILES).write.mode("append").parquet(landing)
    streaming.profile_upsert(spark, landing, scratch, max_files=1)
    got = streaming.processed_profiles_table(spark, scratch).read().collect()
    assert [(r.player_key, r.username, r.title, r.followers) for r in got] == [(10, "ann", "GM", 2)]


def test_a_keyed_table_stays_in_few_folders(spark, scratch):
    schema = StructType.fromDDL("k long, v string, at long")
    table, latest = KeyedTable(spark, scratch, schema, ["k"], "at"), {}
    for batch_id in range(7):
        # Keys far apart, a key that every batch has, and an older copy that lands late.
        rows = [(batch_id * 10**9, "new", batch_id), (-1, f"v{batch_id}", batch_id), (0, "late", -batch_id)]
        batch = spark.createDataFrame(rows, schema)
        before = {r["k"]: tuple(r) for r in table.rows_for_keys(batch, batch_id).collect()}
        assert before == {k: latest[k] for k, _, _ in rows if k in latest}
        table.merge(batch, batch_id)
        if batch_id in (2, 3):
            table.merge(batch, batch_id)  # replayed after a stop
        for row in rows:
            latest[row[0]] = max(latest.get(row[0], row), row, key=lambda r: r[2])
        assert sorted(map(tuple, table.read().collect())) == sorted(latest.values())
        folders = {os.path.dirname(f) for f in table.read().inputFiles()}
        assert len(folders) == (batch_id + 1).bit_count()


def test_activity_stream_with_more_profiles_than_a_batch_may_broadcast(spark, scratch, monkeypatch):
    monkeypatch.setattr(streaming, "BATCH_BROADCAST_ROWS", 1)
    chunks, landing = _games(spark), os.path.join(scratch, "landing")
    profiles = star.process_profiles(_profiles(spark))
    _land(spark, chunks, landing)
    streaming.monthly_activity(spark, landing, profiles, scratch)
    everything = star.process_archive_games(spark.createDataFrame([r for c in chunks for r in c], LANDED_ARCHIVE_GAMES))
    expected = star.build_monthly_activity(star.place_games(everything, profiles), profiles)
    assert _sorted(streaming.current_monthly_activity(spark, scratch)) == _sorted(expected)
