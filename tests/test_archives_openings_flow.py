"""JSON archives, openings, player flow and clean publishing on hand-worked rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cohortlake.operators.archive_documents import document_games, parse_archive_documents, unreadable_documents
from cohortlake.operators.openings import opening_moves
from cohortlake.operators.player_flow import monthly_player_flow
from cohortlake.operators.metrics import total_games
from cohortlake.plans import clean_publish, jobs, pipeline
from cohortlake.sources import publish as pub

JAN, FEB = dt.date(2024, 1, 1), dt.date(2024, 2, 1)


# Made-up responses, some deliberately broken.
@pytest.mark.parametrize(
    "body, game_ids",
    [
        ('{"games": []}', []),
        ('{"total": 1, "games": [{"url": "https:\\/\\/x\\/live\\/7", "end_time": null}]}', [7]),
        ('{"a": 1, "a": 2, "games": [{"url": "x/7"}, {"url": "x/none"}, {}, 3, {"url": null}]}', [7]),
        ('{"games": [{"url": "x/7"}, {"url": "x/7"}, {"url": "x/8"}]}', [7, 8]),
        ('{"games": []} <html>', None),
        ('{"games": []}, {}', None),
        ('{"games": [{"url": "x/7"}]}, {"a": 1}]', None),
        ('{"games": [{"url": "x/7"}]}, "b": 1', None),
        ('{"games": [{"url": "x/7"}]}}', None),
        ("{'games': []}", None),
        ('{"games": [{"url": "x/7"}', None),
        ('{"games": {"url": "x/7"}}', None),
        ('[{"url": "x/7"}]', None),
        ("", None),
        (None, None),
    ],
)
def test_archive_bodies(spark, body, game_ids):
    documents = spark.createDataFrame([(1, JAN, dt.datetime(2024, 3, 1), body)], "player_key long, archive_month date, fetched_at timestamp_ntz, body string")
    parsed = parse_archive_documents(documents)
    assert sorted(r.game_id for r in document_games(parsed).collect()) == (game_ids or [])
    assert unreadable_documents(parsed).count() == (game_ids is None)


def test_a_valid_document_of_any_length_is_read(spark):
    # Made up: 130 MB, more than one variant value can hold.
    game = F.lit('{"url": "x/7", "pgn": "' + "m" * 10_000 + '"}')
    body = F.concat(F.lit('{"games": ['), F.array_join(F.array_repeat(game, 13_000), ","), F.lit("]}"))
    documents = spark.range(1).select(F.col("id").alias("player_key"), F.lit(JAN).alias("archive_month"), F.lit(dt.datetime(2024, 3, 1)).cast("timestamp_ntz").alias("fetched_at"), body.alias("body"))
    parsed = parse_archive_documents(documents)
    assert parsed.agg(F.count(F.lit(1)), F.min("game_id"), F.every("readable")).first()[:] == (13_000, 7, True)


def test_latest_copy_of_a_listed_game_wins(spark):
    first, second = dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 2)
    rows = [
        (1, JAN, second, '{"games": [{"url": "x/7", "rules": "a"}, {"url": "x/7", "rules": "b"}]}'),
        (1, FEB, first, '{"games": [{"url": "x/7", "rules": "c"}, {"url": "x/8", "rules": "d"}]}'),
        (1, JAN, first, '{"games": [{"url": "x/8", "rules": "e"}]}'),
    ]
    documents = spark.createDataFrame(rows, "player_key long, archive_month date, fetched_at timestamp_ntz, body string")
    games = document_games(parse_archive_documents(documents)).collect()
    assert {(r.game_id, r.rules) for r in games} == {(7, "b"), (8, "d")}


@pytest.mark.parametrize(
    "pgn, opening",
    [
        ('[Event "1. a4 a5"]\n[Site "x"]\n\n1. e4 e5 2. Nf3 Nc6 3. Bb5 1-0', "e4 e5 Nf3 Nc6"),
        ("1.e4 {[%clk 0:03:00] 9. Kb1} 1...e5 2.Nf3\nNc6 *", "e4 e5 Nf3 Nc6"),
        ("1. e4 e5 2. Nf3 1/2-1/2", None),
        ('[Event "x"]', None),
        ("", None),
        (None, None),
    ],
)
def test_opening_moves(spark, pgn, opening):
    row = spark.createDataFrame([(pgn,)], "pgn string").select(opening_moves(F.col("pgn")).alias("opening")).first()
    assert row.opening == opening


def test_player_flow_counts_months_without_activity(spark):
    rows = [(1, JAN), (2, JAN), (1, FEB), (1, dt.date(2024, 4, 1)), (3, dt.date(2024, 4, 1))]
    flow = monthly_player_flow(spark.createDataFrame(rows, "player_key long, activity_month date")).orderBy("activity_month")
    assert [tuple(r)[1:] for r in flow.collect()] == [(2, 2, 0, 0, 0), (1, 0, 1, 0, 1), (0, 0, 0, 0, 1), (2, 1, 0, 1, 0)]
    assert monthly_player_flow(spark.createDataFrame([], "player_key long, activity_month date")).count() == 0


def test_dirty_pull_is_published_without_its_faulty_rows(spark, data_dir, scratch):
    with pytest.raises(LookupError):
        pipeline.published_marts(spark, scratch)
    ws = jobs.workspace(spark, os.path.join(data_dir, "sf0.001"), "test")
    tables, failed, published = clean_publish.publish_clean_marts(spark, ws, scratch)
    assert (failed, published) == (0, True)
    version = pub.published_version(spark, scratch)
    aside = spark.read.parquet(os.path.join(pub.version_path(scratch, version), "set_aside", "games"))
    assert aside.count() > 0 and aside.filter("size(reasons) = 0").count() == 0
    assert aside.count() + tables["fct_games"].count() == ws.table("fact_games").count()

    # A gate that fails, here for a run date before the last games, leaves this version published.
    checked = clean_publish.publish_if_clean(spark, tables, scratch, pub.new_version(), dt.date(2022, 1, 1))
    assert not checked[0] and pub.published_version(spark, scratch) == version
    served = pipeline.published_marts(spark, scratch)
    assert total_games(served["mart_daily_games"]).first().games == tables["fct_games"].count()
