"""Column expressions shared by the operators."""

from cohortlake.functions.columns import (
    DRAW_RESULTS,
    LOSS_RESULTS,
    SPEED_RANKS,
    epoch_to_utc,
    month_offset,
    month_start,
    normalize_username,
    result_bucket,
    rounded_mean,
    rounded_ratio,
    speed_rank,
)

__all__ = [
    "DRAW_RESULTS",
    "LOSS_RESULTS",
    "SPEED_RANKS",
    "epoch_to_utc",
    "month_offset",
    "month_start",
    "normalize_username",
    "result_bucket",
    "rounded_mean",
    "rounded_ratio",
    "speed_rank",
]
