"""CSV round trip, guarded warehouse load, row counts, commit log and the publish gate."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException

from cohortlake.operators.checks import Check
from cohortlake.plans import pipeline
from cohortlake.schemas import DIM_PLAYERS, STAR
from cohortlake.sources import publish as pub
from cohortlake.sources import warehouse as wh
from cohortlake.sources.commits import CommitLog
from cohortlake.sources.landing import scan_parquet

D = dt.date


def _odd_players(spark):
    # Made-up names with Unicode, commas, quotes, new lines, padding, "\N"-like text and nulls.
    rows = [
        (1, "p1", "Ívar Αρκάς", "", "XX", 10, "basic", None, False, D(2024, 1, 31), D(2024, 1, 1), D(2024, 6, 1), 3),
        (2, "p2", '  O"Neil, Jr.  ', None, None, None, "premium", "legend", True, None, None, None, 0),
        (3, "p3", "line\nbreak", "GM", "de", 0, "mod", "", None, D(2020, 2, 29), D(2020, 2, 1), None, None),
        (4, "p4", "", "IM", "us", 1, "closed", "x", False, D(1999, 12, 31), D(1999, 12, 1), D(2025, 1, 1), 7),
    ]
    return spark.createDataFrame(rows, DIM_PLAYERS)


def test_csv_round_trip_is_lossless(spark, scratch):
    players = _odd_players(spark)
    path = os.path.join(scratch, "dim_players")
    wh.export_csv(players, path)
    back = wh.read_csv(spark, path, DIM_PLAYERS)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, players.collect()), key=str)


def test_guarded_load_and_row_counts(spark, scratch, data_dir):
    from cohortlake.plans.jobs import star_tables

    star = star_tables(spark, f"{data_dir}/sf0.001", scratch)
    csv_root, warehouse = os.path.join(scratch, "export"), os.path.join(scratch, "warehouse")
    written = wh.export_star_csv(star, csv_root)
    for name, df in star.items():
        back = wh.read_csv(spark, os.path.join(csv_root, name), STAR[name])
        assert back.count() == written[name]
        assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    assert wh.table_row_counts(spark, warehouse, ["fact_games"]).first().row_count == -1
    first = pipeline.load_star(spark, csv_root, warehouse)
    assert first == (True, written["fact_games"])
    assert pipeline.load_star(spark, csv_root, warehouse) == (False, written["fact_games"])
    assert pipeline.load_star(spark, csv_root, warehouse, force=True) == (True, written["fact_games"])
    counts = [tuple(r) for r in wh.table_row_counts(spark, warehouse, ["dim_date", "nope", "dim_date"]).collect()]
    assert counts == [("dim_date", written["dim_date"]), ("nope", -1), ("dim_date", written["dim_date"])]


def test_missing_landed_path_fails(spark, scratch):
    with pytest.raises(AnalysisException):
        scan_parquet(spark, os.path.join(scratch, "missing.parquet"), DIM_PLAYERS).count()


def test_commit_log_keeps_latest_value(spark, scratch):
    log = CommitLog(spark, scratch)
    assert log.done() == {}
    log.record("a", "1")
    log.record("b")
    log.record("a", "2")
    assert log.done() == {"a": "2", "b": ""}
    assert log.values("a") == ["1", "2"]


def test_gate_publishes_only_checked_versions(spark, scratch):
    root = os.path.join(scratch, "published")
    good = {"t": spark.createDataFrame([(1,), (2,)], "k long")}
    bad = {"t": spark.createDataFrame([(1,), (1,), (None,)], "k long")}
    suite = [Check("t", "unique", ("k",)), Check("t", "not_null", ("k",))]
    assert pub.published_tables(spark, root, ["t"]) is None

    published, failed, _ = pipeline.gated_publish(spark, bad, root, checks=suite)
    assert (published, failed) == (False, 2)
    assert pub.published_tables(spark, root, ["t"]) is None

    published, failed, version = pipeline.gated_publish(spark, good, root, checks=suite)
    assert (published, failed) == (True, 0)
    assert pub.published_version(spark, root) == version

    published, _, _ = pipeline.gated_publish(spark, bad, root, checks=suite)
    assert not published
    seen = pub.published_tables(spark, root, ["t"])["t"]
    assert sorted(r.k for r in seen.collect()) == [1, 2]


def test_full_refresh_resumes_to_the_same_result(spark, scratch, data_dir):
    source = f"{data_dir}/sf0.001"
    first = pipeline.full_refresh(spark, source, scratch)
    again = pipeline.full_refresh(spark, source, scratch)
    assert first == again
    assert first["fact_games"] > 0 and first["failed_checks"] >= 0
    assert first["published"] == (first["failed_checks"] == 0)


def test_json_archives_reshape_into_game_rows(spark, scratch):
    from cohortlake.operators import star
    from cohortlake.sources.landing import ingest_json_archives

    # Made-up monthly archive documents, one per line: two games, then an empty month.
    path = os.path.join(scratch, "archives")
    docs = [
        '{"player_key": 10, "archive_month": "2024-01-01", "fetched_at": "2024-02-01T00:00:00", "games": ['
        '{"game_id": 1, "end_time": 1704103200, "time_class": "blitz", "rules": "chess", "rated": true,'
        ' "url": "u1", "time_control": "180+2", "pgn": "[Event \\"Live\\"]",'
        ' "white": {"username": "Ann", "rating": 1500, "result": "win"},'
        ' "black": {"username": "bob", "rating": 1490, "result": "resigned"}},'
        '{"game_id": 2, "end_time": null, "time_class": null, "rules": "chess960", "rated": false,'
        ' "url": "u2", "time_control": "1/86400",'
        ' "white": {"username": "bob", "rating": null, "result": "agreed"},'
        ' "black": {"username": "Ann", "rating": 1510, "result": "agreed"}}]}',
        '{"player_key": 10, "archive_month": "2024-02-01", "fetched_at": "2024-03-01T00:00:00", "games": []}',
    ]
    spark.createDataFrame([(d,) for d in docs], "value string").coalesce(1).write.text(path)
    rows = ingest_json_archives(spark, path, os.path.join(scratch, "archive_games"))
    got = sorted((r.game_id, r.player_key, r.white.username, r.black.result, r.pgn) for r in rows.collect())
    assert got == [(1, 10, "Ann", "resigned", '[Event "Live"]'), (2, 10, "bob", "agreed", None)]
    processed = {r.game_id: r for r in star.process_archive_games(rows).collect()}
    assert processed[1].end_time == dt.datetime(2024, 1, 1, 10, 0) and processed[2].end_time is None


def test_scan_warehouse_over_jdbc_reads_in_ranges(spark):
    # An in-process, in-memory Derby database: no server and no port.
    url = "jdbc:derby:memory:cohortlake_test;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    rows = spark.createDataFrame([(i, f"name{i}") for i in range(100)], "player_key long, username string")
    rows.write.jdbc(url, "DIM_PLAYERS", mode="overwrite", properties=props)
    jdbc = {"url": url, "properties": props, "column": "player_key", "lowerBound": 0, "upperBound": 100, "numPartitions": 4}
    back = wh.scan_warehouse(spark, "DIM_PLAYERS", jdbc=jdbc)
    assert back.rdd.getNumPartitions() == 4
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))


def test_materialize_as_view_and_table(spark, scratch):
    from cohortlake.sources.tables import materialize

    df = spark.createDataFrame([(1, "a"), (2, None)], "k long, v string")
    view = materialize(df, "stg_example")
    assert sorted(map(tuple, spark.table("stg_example").collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    assert view.count() == 2
    stored = materialize(df.filter("k = 1"), "example_table", "table", scratch)
    assert [tuple(r) for r in stored.collect()] == [(1, "a")]
    assert [tuple(r) for r in spark.table("example_table").collect()] == [(1, "a")]
    with pytest.raises(ValueError):
        materialize(df, "x", "table")


def test_row_counts_raise_on_an_unreadable_table(spark, scratch):
    # A made-up table folder holding text instead of Parquet.
    bad = os.path.join(scratch, "versions", "v1", "fact_games")
    CommitLog(spark, scratch).record("load", "v1")
    spark.createDataFrame([("not parquet",)], "value string").write.text(bad)
    with pytest.raises(Exception) as caught:
        wh.table_row_counts(spark, scratch, ["fact_games"]).collect()
    assert "PATH_NOT_FOUND" not in str(caught.value)


def test_forced_ingest_reads_the_landed_tables_again(spark, scratch, data_dir):
    from cohortlake.plans import pipeline as pl

    processed = os.path.join(scratch, "processed")
    first = pl.ingest(spark, os.path.join(data_dir, "sf0.001"), processed)
    n_small = first["processed_games"].count()
    reused = pl.ingest(spark, os.path.join(data_dir, "sf0.01"), processed)
    assert reused["processed_games"].count() == n_small
    forced = pl.ingest(spark, os.path.join(data_dir, "sf0.01"), processed, resume=False)
    assert forced["processed_games"].count() > n_small
