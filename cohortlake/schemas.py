"""Declared schemas of the landed, processed and star tables.

Landed files are always read with these schemas, never inferred.  Every field
is nullable: keys and domains are checked by ``cohortlake.operators.checks``
after the build rather than enforced on write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

_SIDE = T.StructType(
    [
        T.StructField("username", T.StringType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("result", T.StringType()),
    ]
)

LANDED_PROFILES = T.StructType(
    [
        T.StructField("player_key", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("followers", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("league", T.StringType()),
        T.StructField("is_streamer", T.BooleanType()),
        T.StructField("joined", T.LongType()),
        T.StructField("last_online", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)

LANDED_ARCHIVE_GAMES = T.StructType(
    [
        T.StructField("game_id", T.LongType()),
        T.StructField("player_key", T.LongType()),
        T.StructField("archive_month", T.DateType()),
        T.StructField("url", T.StringType()),
        T.StructField("end_time", T.LongType()),
        T.StructField("time_control", T.StringType()),
        T.StructField("time_class", T.StringType()),
        T.StructField("rules", T.StringType()),
        T.StructField("rated", T.BooleanType()),
        T.StructField("white", _SIDE),
        T.StructField("black", _SIDE),
        T.StructField("pgn", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)

# One landed monthly archive document as JSON: the owner, the month, when it
# was fetched, and the month's games.
ARCHIVE_DOCUMENT = T.StructType(
    [
        T.StructField("player_key", T.LongType()),
        T.StructField("archive_month", T.DateType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField(
            "games",
            T.ArrayType(
                T.StructType(
                    [
                        f
                        for f in LANDED_ARCHIVE_GAMES.fields
                        if f.name not in ("player_key", "archive_month", "fetched_at")
                    ]
                )
            ),
        ),
    ]
)

# A monthly archive as the source sent it, one row per fetch.
LANDED_ARCHIVE_DOCUMENTS = T.StructType(
    [
        T.StructField("player_key", T.LongType()),
        T.StructField("archive_month", T.DateType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

LANDED_ARCHIVE_INDEX = T.StructType(
    [
        T.StructField("player_key", T.LongType()),
        T.StructField("archive_month", T.DateType()),
        T.StructField("archive_url", T.StringType()),
        T.StructField("listed_at", T.TimestampNTZType()),
    ]
)

PROCESSED_PROFILES = T.StructType(
    [
        T.StructField("player_key", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("followers", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("league", T.StringType()),
        T.StructField("is_streamer", T.BooleanType()),
        T.StructField("joined", T.TimestampNTZType()),
        T.StructField("last_online", T.TimestampNTZType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)

PROCESSED_GAMES = T.StructType(
    [
        T.StructField("game_id", T.LongType()),
        T.StructField("player_key", T.LongType()),
        T.StructField("archive_month", T.DateType()),
        T.StructField("url", T.StringType()),
        T.StructField("end_time", T.TimestampNTZType()),
        T.StructField("time_control", T.StringType()),
        T.StructField("time_class", T.StringType()),
        T.StructField("rules", T.StringType()),
        T.StructField("rated", T.BooleanType()),
        T.StructField("white_username", T.StringType()),
        T.StructField("white_rating", T.IntegerType()),
        T.StructField("white_result", T.StringType()),
        T.StructField("black_username", T.StringType()),
        T.StructField("black_rating", T.IntegerType()),
        T.StructField("black_result", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)

DIM_PLAYERS = T.StructType(
    [
        T.StructField("player_key", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("followers", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("league", T.StringType()),
        T.StructField("is_streamer", T.BooleanType()),
        T.StructField("joined_date", T.DateType()),
        T.StructField("joined_month", T.DateType()),
        T.StructField("last_online_date", T.DateType()),
        T.StructField("n_active_months", T.IntegerType()),
    ]
)

DIM_TIME_CLASS = T.StructType(
    [
        T.StructField("time_class_key", T.LongType()),
        T.StructField("time_class", T.StringType()),
        T.StructField("rules", T.StringType()),
        T.StructField("speed_rank", T.IntegerType()),
    ]
)

DIM_DATE = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("quarter", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("month_name", T.StringType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("day_name", T.StringType()),
        T.StructField("is_weekend", T.BooleanType()),
        T.StructField("month_start_date", T.DateType()),
    ]
)

FACT_GAMES = T.StructType(
    [
        T.StructField("game_key", T.LongType()),
        T.StructField("player_key", T.LongType()),
        T.StructField("game_date", T.DateType()),
        T.StructField("game_end_time", T.TimestampNTZType()),
        T.StructField("time_class_key", T.LongType()),
        T.StructField("rated", T.BooleanType()),
        T.StructField("player_color", T.StringType()),
        T.StructField("player_rating", T.IntegerType()),
        T.StructField("player_result", T.StringType()),
        T.StructField("opponent_rating", T.IntegerType()),
        T.StructField("result_bucket", T.StringType()),
        T.StructField("rating_diff", T.IntegerType()),
    ]
)

FACT_MONTHLY_ACTIVITY = T.StructType(
    [
        T.StructField("player_key", T.LongType()),
        T.StructField("activity_month", T.DateType()),
        T.StructField("cohort_month", T.DateType()),
        T.StructField("months_since_join", T.IntegerType()),
        T.StructField("is_active", T.BooleanType()),
    ]
)

# The five star tables, by the names they are written under.
STAR = {
    "dim_date": DIM_DATE,
    "dim_players": DIM_PLAYERS,
    "dim_time_class": DIM_TIME_CLASS,
    "fact_games": FACT_GAMES,
    "fact_player_monthly_activity": FACT_MONTHLY_ACTIVITY,
}

# Stored copies in the marts layer and the star table each one conforms.
CONFORMED = {
    "dim_players": "dim_players",
    "dim_time_class": "dim_time_class",
    "dim_date": "dim_date",
    "fct_games": "fact_games",
    "fct_player_monthly_activity": "fact_player_monthly_activity",
}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select exactly the schema's columns, in its order, cast to its types."""
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
