"""Composite serving jobs against the single queries they are made of."""

from __future__ import annotations

import os

import pytest

from cohortlake.operators import metrics
from cohortlake.operators.checks import Check
from cohortlake.plans import jobs, pipeline
from cohortlake.plans.workspace import Workspace


@pytest.fixture(scope="module")
def curated(spark, data_dir):
    from cohortlake.session import new_run_folder

    ws = Workspace(spark, os.path.join(data_dir, "sf0.01"), new_run_folder(spark, "serving"), durable=False)
    return ws.curated()


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_dashboard_datasets_equal_the_chart_queries(spark, curated, scratch):
    counts = pipeline.refresh_dashboard(spark, curated, scratch)
    singles = {
        "total_games": metrics.total_games(curated["mart_daily_games"]),
        "avg_retention_curve": metrics.avg_retention_curve(curated["mart_retention"]),
        "games_per_day": metrics.games_per_day(curated["mart_daily_games"]),
        "players_by_recency": metrics.players_by_recency(curated["mart_player_segments"]),
        "month6_retention_by_cohort": metrics.month6_retention_by_cohort(curated["mart_growth_funnel"]),
        "time_control_table": metrics.time_control_table(curated["mart_time_class_performance"]),
    }
    assert set(counts) == set(singles)
    for name, df in singles.items():
        written = spark.read.parquet(os.path.join(scratch, name))
        assert _rows(written) == _rows(df)
        assert counts[name] == df.count()
    assert spark.read.parquet(os.path.join(scratch, "total_games")).first().games == curated["fct_games"].count()


def test_notebook_views_equal_the_single_views(curated):
    long = metrics.notebook_mart_analytics(curated)
    curve = [tuple(r) for r in metrics.avg_retention_curve(curated["mart_retention"]).limit(12).collect()]
    got_curve = [
        (int(r.item), r.value)
        for r in long.filter("analysis = 'retention_curve'").orderBy("position").collect()
    ]
    assert got_curve == curve
    sizes = {r.recency_segment: r.players for r in metrics.segment_sizes(curated["mart_player_segments"]).collect()}
    got_sizes = {r.item: int(r.value) for r in long.filter("analysis = 'segment_sizes'").collect()}
    assert got_sizes == sizes
    positions = [r.position for r in long.filter("analysis = 'segment_sizes'").orderBy("position").collect()]
    values = [r.value for r in long.filter("analysis = 'segment_sizes'").orderBy("position").collect()]
    assert positions == list(range(1, len(sizes) + 1)) and values == sorted(values, reverse=True)
    perf = metrics.time_controls_by_volume(curated["mart_time_class_performance"]).collect()
    games = {f"{r.time_class}/{r.rules}": r.games for r in perf}
    got_games = {r.item: int(r.value) for r in long.filter("analysis = 'time_controls_by_volume' and metric = 'games'").collect()}
    assert got_games == games


def test_chatbot_answers_name_the_query_results(curated):
    answers = [r.answer for r in metrics.chatbot_demo_answers(curated).orderBy("question").collect()]
    assert len(answers) == 3
    text = " ".join(answers)
    for r in metrics.largest_segment(curated["mart_player_segments"]).collect():
        assert r.recency_segment in text and str(r.players) in text
    for r in metrics.best_time_control(curated["mart_time_class_performance"]).collect():
        assert f"{r.time_class} ({r.rules})" in text and f"{r.win_rate:.3f}" in text
    change = metrics.retention_change(curated["mart_retention"]).collect()
    if change:
        assert f"{change[0].avg_retention:.3f}" in text and f"{change[-1].avg_retention:.3f}" in text


def test_a_failed_gate_leaves_the_published_answers(spark, data_dir, scratch, monkeypatch):
    answers = lambda source: _rows(metrics.chatbot_demo_answers(jobs.published_marts(spark, os.path.join(data_dir, source), scratch)))
    first = answers("sf0.001")
    report, never = pipeline.quality_report, Check("dim_players", "accepted_range", ("followers",), max_value=-1)
    monkeypatch.setattr(pipeline, "quality_report", lambda tables, as_of, checks: report(tables, as_of, [never]))
    assert answers("sf0.01") == first
    monkeypatch.undo()
    assert answers("sf0.01") != first
