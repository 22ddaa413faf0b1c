"""Stopped loads, uneven keys, sketches and superseded fetches, on made-up rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortlake.operators import joins, metrics, star
from cohortlake.operators.ntile import distributed_ntile
from cohortlake.plans import pipeline
from cohortlake.schemas import STAR
from cohortlake.sources import warehouse as wh


@pytest.mark.parametrize("stop_at", [1, len(STAR) - 1])
def test_full_refresh_resumes_after_a_stop_in_the_load(spark, data_dir, scratch, monkeypatch, stop_at):
    source, read, seen = os.path.join(data_dir, "odd"), wh.read_csv, []

    def stopping(*args, **options):
        seen.append(args)
        if len(seen) == stop_at + 1:
            raise KeyboardInterrupt
        return read(*args, **options)

    monkeypatch.setattr(wh, "read_csv", stopping)
    # Only the load is under test: the later steps are replaced by its row count.
    monkeypatch.setattr(pipeline, "build_and_publish", lambda spark, warehouse, *_: (True, wh.scan_warehouse(spark, "fact_player_monthly_activity", warehouse).count(), "v"))
    with pytest.raises(KeyboardInterrupt):
        pipeline.full_refresh(spark, source, scratch)
    result = pipeline.full_refresh(spark, source, scratch)
    star_root = os.path.join(scratch, "star")
    assert result["fact_games"] == spark.read.parquet(os.path.join(star_root, "fact_games")).count()
    assert result["failed_checks"] == spark.read.parquet(os.path.join(star_root, "fact_player_monthly_activity")).count()


@pytest.mark.parametrize("low, high", [(-(2**63), 2**63 - 1), (31, 10**8)])
def test_ntile_is_exact_with_outlying_keys(spark, low, high):
    keys = spark.range(high - 4_000, high).unionByName(spark.createDataFrame([(low,)], "id long"))
    df = keys.select("id", F.lit(1).alias("v"))
    tiles = distributed_ntile(df, 4, "v", "id", "q", rows_per_bucket=100)
    expected = df.withColumn("q", F.ntile(4).over(Window.orderBy("v", "id")))
    assert tiles.select("id", "q").exceptAll(expected.select("id", "q")).count() == 0


def test_every_hot_key_is_salted_in_proportion(spark):
    big = spark.range(3_000).select((F.col("id") % 100).alias("k"))
    hot = {r["k"]: r["_salts"] for r in joins.hot_keys(big.unionByName(big.filter("k = 5")), ["k"], 7).collect()}
    assert len(hot) == 100 and hot[5] == 9 and hot[6] == 5


def test_time_class_of_a_superseded_fetch_has_a_row(spark):
    landed = spark.createDataFrame([("rapid", "chess"), ("blitz", "chess"), ("blitz", "old"), (None, "chess")], "time_class string, rules string")
    rows = [(r.time_class_key, r.time_class, r.rules) for r in star.build_dim_time_class(landed).orderBy("time_class_key").collect()]
    assert rows == [(1, "blitz", "chess"), (2, "blitz", "old"), (3, "rapid", "chess")]


def test_serving_queries_on_hand_worked_marts(spark):
    retention = spark.createDataFrame([(1, 0.5), (1, 0.25), (2, 0.5), (6, 0.125)], "months_since_join int, retention_rate double")
    curve = [tuple(r) for r in metrics.avg_retention_curve(retention).collect()]
    assert curve == [(1, 0.375), (2, 0.5), (6, 0.125)]
    change = [tuple(r) for r in metrics.retention_change(retention).collect()]
    assert change == [(1, 0.375, None, 0.0), (2, 0.5, 0.125, 0.125), (6, 0.125, -0.375, -0.25)]
    columns = "time_class string, rules string, games long, win_rate double, avg_player_rating long"
    speeds = spark.createDataFrame([("blitz", "chess", 60, 0.5, 1_500), ("daily", "chess", 49, 0.9, 1_400), ("rapid", "chess", 50, 0.5, 1_300)], columns)
    assert {r["time_class"] for r in metrics.best_time_control(speeds).collect()} == {"blitz", "rapid"}
    segments = spark.createDataFrame([(1, "active"), (2, "active"), (3, "churned"), (4, "churned"), (5, "at_risk")], "player_key long, recency_segment string")
    assert {tuple(r) for r in metrics.largest_segment(segments).collect()} == {("active", 2), ("churned", 2)}
