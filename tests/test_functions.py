"""Column helpers: exact rounding, epoch times, months, usernames, results."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

from pyspark.sql import functions as F

from cohortlake.functions import (
    epoch_to_utc,
    month_offset,
    month_start,
    normalize_username,
    result_bucket,
    rounded_mean,
    rounded_ratio,
    speed_rank,
)


def _half_up(n: int, d: int, places: int) -> float:
    k = 10**places
    q = Fraction(n, d) * k
    return float(int(q + Fraction(1, 2))) / k


def test_rounded_ratio_matches_exact_half_up(spark):
    pairs = [(n, d) for d in (1, 2, 3, 7, 8, 2000, 1999) for n in range(0, d + 1, max(1, d // 50))]
    pairs += [(1001, 2000), (1, 2000), (5, 8), (0, 0), (3, None)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = {(r.n, r.d): r.rate for r in df.select("n", "d", rounded_ratio(F.col("n"), F.col("d")).alias("rate")).collect()}
    assert got[(1001, 2000)] == 0.501
    assert got[(0, 0)] is None and got[(3, None)] is None
    for (n, d), rate in got.items():
        if d:
            assert rate == _half_up(n, d, 3), (n, d, rate)


def test_rounded_mean_halves_away_from_zero(spark):
    rows = [(4801, 2), (-4801, 2), (4799, 2), (7, 3), (-7, 3), (0, 5), (5, 0), (None, 1)]
    df = spark.createDataFrame(rows, "s long, c long")
    got = [r.m for r in df.select(rounded_mean(F.col("s"), F.col("c")).alias("m")).collect()]
    assert got == [2401, -2401, 2400, 2, -2, 0, None, None]


def test_epoch_to_utc_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(1609465625,), (None,)], "s long")
        got = [r.t for r in df.select(epoch_to_utc(F.col("s")).alias("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.datetime(2021, 1, 1, 1, 47, 5), None]


def test_months_usernames_results(spark):
    df = spark.createDataFrame(
        [(dt.date(2024, 3, 15), dt.date(2023, 11, 30), " \tMagnus_C \n", "agreed", "blitz")],
        "a date, b date, u string, r string, tc string",
    )
    row = df.select(
        month_offset(F.col("a"), F.col("b")).alias("off"),
        month_start(F.col("b")).alias("ms"),
        normalize_username(F.col("u")).alias("u"),
        result_bucket(F.col("r")).alias("rb"),
        result_bucket(F.lit(None).cast("string")).alias("rb_null"),
        result_bucket(F.lit("threecheck")).alias("rb_variant"),
        speed_rank(F.col("tc")).alias("rank"),
        speed_rank(F.lit("blitz-ish")).alias("rank_other"),
    ).first()
    assert row.off == 4 and row.ms == dt.date(2023, 11, 1)
    assert row.u == "magnus_c"
    assert (row.rb, row.rb_null, row.rb_variant) == ("draw", None, "loss")
    assert (row.rank, row.rank_other) == (2, None)
