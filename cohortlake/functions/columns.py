"""Column expressions: exact rounding, epoch times, months, game results.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Result codes that end a game in a draw for the side that carries them.
DRAW_RESULTS = ("agreed", "repetition", "stalemate", "insufficient", "50move", "timevsinsufficient")

# Result codes that the source uses for a lost game, variant losses included.
LOSS_RESULTS = (
    "checkmated",
    "resigned",
    "timeout",
    "abandoned",
    "kingofthehill",
    "threecheck",
    "bughousepartnerlose",
    "lose",
)

# Speed rank of each time class, fastest first; other classes have no rank.
SPEED_RANKS = {"bullet": 1, "blitz": 2, "rapid": 3, "daily": 4}

# Characters stripped from both ends of a username before comparing it.
_WHITE_SPACE = " \t\n\r\f\u000b"

_EPOCH = "1970-01-01 00:00:00"


def _div(a: Column, b: Column) -> Column:
    """Integer division, truncating toward zero (SQL ``div``)."""
    return F.call_function("div", a, b)


def rounded_ratio(numerator: Column, denominator: Column, places: int = 3) -> Column:
    """``numerator / denominator`` rounded to ``places`` decimals, halves up.

    Computed on integers from the exact ratio, so 1001/2000 gives 0.501 where
    a floating-point ``round`` gives 0.5.  Both arguments are non-negative
    counts; the result is null when the denominator is zero or null.
    """
    k = 10**places
    n = numerator.cast("long")
    d = denominator.cast("long")
    scaled = _div(n * (2 * k) + d, d * 2)
    return F.when(d > 0, scaled.cast("double") / F.lit(float(k)))


def rounded_mean(total: Column, count: Column) -> Column:
    """``total / count`` rounded to a whole number, halves away from zero.

    Exact for any long sum: 2400.5 gives 2401 and -2400.5 gives -2401.  Null
    when the count is zero or null.
    """
    s = total.cast("long")
    c = count.cast("long")
    magnitude = _div(F.abs(s) * 2 + c, c * 2)
    return F.when(c > 0, F.when(s < 0, -magnitude).otherwise(magnitude))


def epoch_to_utc(seconds: Column) -> Column:
    """Epoch seconds as a zone-less UTC timestamp, whatever the session zone."""
    return F.timestamp_add("SECOND", seconds, F.lit(_EPOCH).cast("timestamp_ntz"))


def month_start(day: Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(day), "month")


def month_offset(later: Column, earlier: Column) -> Column:
    """Calendar months from ``earlier`` to ``later``: 12 * dYear + dMonth."""
    return (F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))


def normalize_username(username: Column) -> Column:
    """Usernames are case-insensitive: lower-case and strip surrounding white space."""
    return F.lower(F.trim(username, F.lit(_WHITE_SPACE)))


def result_bucket(result: Column) -> Column:
    """Win, draw or loss for a side's result code; null stays null."""
    return (
        F.when(result.isNull(), F.lit(None).cast("string"))
        .when(result == "win", "win")
        .when(result.isin(*DRAW_RESULTS), "draw")
        .otherwise("loss")
    )


def speed_rank(time_class: Column, ranks: dict[str, int] | None = None) -> Column:
    """Rank of a time class by speed (by default 1 bullet, 2 blitz, 3 rapid,
    4 daily), otherwise null."""
    expr = F.lit(None).cast("int")
    for name, rank in reversed(list((SPEED_RANKS if ranks is None else ranks).items())):
        expr = F.when(time_class == name, F.lit(rank)).otherwise(expr)
    return expr
