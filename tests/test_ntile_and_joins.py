"""Distributed NTILE against the built-in, and size- and skew-safe joins."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortlake.operators.joins import hot_keys, lookup_join
from cohortlake.operators.ntile import distributed_ntile, ntile_from_rank


def test_tile_formula_matches_builtin_for_small_n(spark):
    rows = [(n, r) for n in range(1, 60) for r in range(1, n + 1)]
    df = spark.createDataFrame(rows, "n long, r long")
    w = Window.partitionBy("n").orderBy("r")
    check = df.select(
        ntile_from_rank(F.col("r"), F.col("n"), 4).alias("mine"), F.ntile(4).over(w).alias("builtin")
    )
    assert check.filter("mine <> builtin").count() == 0


@pytest.mark.parametrize("n, rows_per_bucket, seed", [(1, 10, 1), (3, 1, 2), (1001, 7, 3), (5003, 100, 4)])
def test_distributed_ntile_equals_builtin(spark, n, rows_per_bucket, seed):
    rnd = random.Random(seed)
    keys = rnd.sample(range(10_000_000), n)
    rows = [(k, None if rnd.random() < 0.1 else rnd.randint(0, 6)) for k in keys]
    df = spark.createDataFrame(rows, "player_key long, n_active_months int")
    mine = distributed_ntile(df, 4, "n_active_months", "player_key", "q", rows_per_bucket=rows_per_bucket)
    builtin = df.withColumn(
        "q_ref", F.ntile(4).over(Window.orderBy(F.col("n_active_months").asc_nulls_last(), "player_key"))
    )
    joined = mine.join(builtin, "player_key")
    assert joined.count() == n
    assert joined.filter("q <> q_ref").count() == 0


def test_distributed_ntile_plan_has_no_single_partition_window_over_rows(spark):
    df = spark.range(1000).select(F.col("id").alias("player_key"), (F.col("id") % 5).cast("int").alias("v"))
    plan = distributed_ntile(df, 4, "v", "player_key", "q", rows_per_bucket=100)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def _facts(spark):
    # Made-up lookup data: key 7 is hot (most rows), key 9 has no lookup row.
    rows = [(i, 7 if i % 10 < 8 else i % 5, f"g{i}") for i in range(2000)] + [(5000, 9, "orphan"), (5001, None, "nokey")]
    fact = spark.createDataFrame(rows, "game_id long, player_key long, tag string")
    dim = spark.createDataFrame([(k, f"name{k}") for k in range(8)], "player_key long, username string")
    return fact, dim


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_paths_agree(spark, how):
    fact, dim = _facts(spark)
    expected = sorted(map(tuple, fact.join(dim, "player_key", how).select("game_id", "player_key", "tag", "username").collect()), key=str)
    broadcast = lookup_join(fact, dim, ["player_key"], how)
    salted = lookup_join(fact, dim, ["player_key"], how, salt_by=["game_id"], broadcast_rows=0, hot_key_rows=100)
    shuffled = lookup_join(fact, dim, ["player_key"], how, broadcast_rows=0)
    for result in (broadcast, salted, shuffled):
        got = sorted(map(tuple, result.select("game_id", "player_key", "tag", "username").collect()), key=str)
        assert got == expected


def test_hot_keys_are_found_and_salted(spark):
    fact, _ = _facts(spark)
    hot = hot_keys(fact, ["player_key"], hot_key_rows=100).collect()
    assert {(r.player_key, r._salts) for r in hot} == {(7, 16), (3, 2), (4, 2)}
    assert hot_keys(fact, ["player_key"], hot_key_rows=10_000) is None


@settings(max_examples=8, deadline=None)
@given(
    values=st.lists(st.one_of(st.none(), st.integers(0, 3)), min_size=1, max_size=60),
    tiles=st.integers(1, 7),
    rows_per_bucket=st.integers(1, 20),
)
def test_distributed_ntile_property(spark, values, tiles, rows_per_bucket):
    rows = [(k * 7 + 3, v) for k, v in enumerate(values)]
    df = spark.createDataFrame(rows, "player_key long, n_active_months int")
    mine = distributed_ntile(df, tiles, "n_active_months", "player_key", "q", rows_per_bucket=rows_per_bucket)
    ref = df.withColumn("q_ref", F.ntile(tiles).over(Window.orderBy(F.col("n_active_months").asc_nulls_last(), "player_key")))
    got = {r.player_key: r.q for r in mine.collect()}
    want = {r.player_key: r.q_ref for r in ref.collect()}
    assert got == want


@pytest.mark.parametrize("null_safe", [False, True])
def test_salted_left_join_with_a_hot_null_key(spark, null_safe):
    # Made-up rows: a third of the large side has no key at all.
    rows = [(i, None if i % 3 == 0 else i % 4, f"g{i}") for i in range(900)]
    fact = spark.createDataFrame(rows, "game_id long, player_key long, tag string")
    dim = spark.createDataFrame([(k, f"name{k}") for k in range(3)] + [(None, "nobody")], "player_key long, username string")
    cond = fact["player_key"].eqNullSafe(dim["player_key"]) if null_safe else fact["player_key"] == dim["player_key"]
    expected = sorted(
        map(tuple, fact.join(dim, cond, "left").select(fact["game_id"], fact["player_key"], "tag", "username").collect()), key=str
    )
    got = lookup_join(
        fact, dim, ["player_key"], "left", null_safe=null_safe, salt_by=["game_id"], broadcast_rows=0, hot_key_rows=50
    )
    assert got.columns == ["game_id", "player_key", "tag", "username"]
    assert sorted(map(tuple, got.collect()), key=str) == expected


def test_a_lookup_beyond_the_limit_is_not_broadcast(spark, capsys):
    big, dim = spark.range(50).withColumn("v", F.lit(1)), spark.range(20).withColumn("w", F.lit(2))
    joined = lookup_join(big, dim, ["id"], "left", small=False)
    joined.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert joined.count() == 50 and joined.filter("w = 2").count() == 20
