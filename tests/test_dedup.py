"""Latest row per key, whatever the arrival order."""

from __future__ import annotations

import datetime as dt

from cohortlake.operators.dedup import latest_per_key

T = dt.datetime


def test_repeats_and_refetches(spark):
    # Made-up fetches: exact repeats, a later re-fetch, an older copy, a hot key.
    rows = [(1, 1, "a", T(2024, 1, 1)), (1, 1, "a", T(2024, 1, 1)), (1, 1, "b", T(2024, 2, 1)), (1, 1, "z", T(2023, 1, 1))]
    rows += [(2, 7, f"v{i}", T(2024, 1, 1) + dt.timedelta(minutes=i)) for i in range(300)]
    rows += [(3, None, None, T(2024, 1, 1))]
    df = spark.createDataFrame(rows, "game_id long, player_key long, value string, fetched_at timestamp_ntz")
    rows = sorted(map(tuple, latest_per_key(df, ["game_id", "player_key"], "fetched_at").collect()), key=str)
    assert [r for r in rows if r[0] == 1] == [(1, 1, "b", T(2024, 2, 1))]
    assert [r for r in rows if r[0] == 2] == [(2, 7, "v299", T(2024, 1, 1, 4, 59))]
    assert len(rows) == 3
