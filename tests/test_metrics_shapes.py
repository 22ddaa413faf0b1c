"""The chart builder's query shapes, on made-up rows, and the command line."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from cohortlake.operators.metrics import Metric, metric_query, raw_query

D = dt.date


@pytest.fixture()
def daily(spark):
    rows = [
        (D(2024, 1, 2), "blitz", 3, 0.5),
        (D(2024, 1, 1), "blitz", 2, None),
        (D(2024, 1, 1), "rapid", 1, 1.0),
        (None, "rapid", 4, 0.25),
        (D(2024, 1, 2), None, 5, 0.0),
    ]
    return spark.createDataFrame(rows, "game_date date, time_class string, games long, win_rate double")


def test_grand_total(daily):
    row = metric_query(daily, [Metric("games", "SUM", "games"), Metric("rows", "COUNT", "*"), Metric("rated", "COUNT", "win_rate")]).collect()
    assert [tuple(r) for r in row] == [(15, 5, 4)]


def test_by_dimensions_orders_nulls_last_and_limits(daily):
    out = metric_query(daily, [Metric("games", "SUM", "games")], group_by=["time_class"]).collect()
    assert [tuple(r) for r in out] == [("blitz", 5), ("rapid", 5), (None, 5)]
    assert metric_query(daily, [Metric("games", "SUM", "games")], group_by=["time_class"], row_limit=2).count() == 2


def test_x_axis_with_series(daily):
    out = metric_query(daily, [Metric("avg_rate", "AVG", "win_rate")], x="game_date", group_by=["time_class"]).collect()
    assert [tuple(r) for r in out] == [
        (D(2024, 1, 1), "blitz", None),
        (D(2024, 1, 1), "rapid", 1.0),
        (D(2024, 1, 2), "blitz", 0.5),
        (D(2024, 1, 2), None, 0.0),
        (None, "rapid", 0.25),
    ]


def test_raw_query_and_bad_metric(daily):
    out = raw_query(daily, ["game_date", "games"], row_limit=3).collect()
    assert [tuple(r) for r in out] == [(D(2024, 1, 1), 1), (D(2024, 1, 1), 2), (D(2024, 1, 2), 3)]
    with pytest.raises(ValueError):
        Metric("x", "MEDIAN", "games").to_column()


def test_command_line_runs_a_job(spark, data_dir, scratch):
    from cohortlake.__main__ import main

    out = os.path.join(scratch, "perf")
    main(["time_class_performance", "--source", os.path.join(data_dir, "sf0.001"), "--output", out])
    assert spark.read.parquet(out).count() > 0
    with pytest.raises(SystemExit):
        main(["no_such_job", "--source", data_dir])
