"""Star-schema builders: processed pull to dates, players, time classes,
games and monthly activity.

The games fact looks at each archive row from the side of the archive's
owner (the tracked player).  Rows that cannot be placed on the owner's side
are set aside by ``quarantine_unmatched_games`` with the reason, so the fact
and the quarantine together cover every ingested (game, player) pair once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlake.functions import (
    epoch_to_utc,
    month_offset,
    month_start,
    normalize_username,
    result_bucket,
    speed_rank,
)
from cohortlake.operators.dedup import latest_per_key
from cohortlake.operators.joins import lookup_join
from cohortlake.schemas import (
    DIM_DATE,
    DIM_PLAYERS,
    DIM_TIME_CLASS,
    FACT_GAMES,
    FACT_MONTHLY_ACTIVITY,
    PROCESSED_GAMES,
    PROCESSED_PROFILES,
    conform,
)


def process_profiles(landed: DataFrame) -> DataFrame:
    """Latest fetch of each player, username normalised, epoch times as UTC.

    Other text is kept as landed: an empty-string title stays distinct from
    null, and names keep their Unicode and white space.
    """
    latest = latest_per_key(landed, ["player_key"], "fetched_at")
    out = latest.select(
        "player_key",
        normalize_username(F.col("username")).alias("username"),
        "name",
        "title",
        "country_code",
        "followers",
        "status",
        "league",
        "is_streamer",
        epoch_to_utc(F.col("joined")).alias("joined"),
        epoch_to_utc(F.col("last_online")).alias("last_online"),
        "fetched_at",
    )
    return conform(out, PROCESSED_PROFILES)


def flatten_archive_games(landed: DataFrame) -> DataFrame:
    """Flatten the two sides of landed archive rows; the move record is not carried."""
    out = landed.select(
        "game_id",
        "player_key",
        "archive_month",
        "url",
        epoch_to_utc(F.col("end_time")).alias("end_time"),
        "time_control",
        "time_class",
        "rules",
        "rated",
        F.col("white.username").alias("white_username"),
        F.col("white.rating").alias("white_rating"),
        F.col("white.result").alias("white_result"),
        F.col("black.username").alias("black_username"),
        F.col("black.rating").alias("black_rating"),
        F.col("black.result").alias("black_result"),
        "fetched_at",
    )
    return conform(out, PROCESSED_GAMES)


def process_archive_games(landed: DataFrame) -> DataFrame:
    """One row per (game_id, player_key), values from its latest fetch.

    Exact repeats and later re-fetches of an archive collapse; nothing is
    dropped for nulls or odd values.  Flattening happens before the shuffle so
    the long move record never crosses it.
    """
    return latest_per_key(flatten_archive_games(landed), ["game_id", "player_key"], "fetched_at")


def build_dim_time_class(games: DataFrame, speed_ranks: dict[str, int] | None = None) -> DataFrame:
    """Distinct (time_class, rules) pairs with a speed rank and a repeatable key.

    ``games`` are the landed rows or their pairs: a pair that occurs only in a
    superseded fetch has a row too.

    The key is the pair's 1-based position ordered by speed rank (nulls last),
    time class and rules.  The distinct pairs are few (a handful of speeds
    times a handful of rule sets), so the numbering window runs on that small
    set after a map-side-combined distinct.
    """
    pairs = games.filter(F.col("time_class").isNotNull()).select("time_class", "rules").distinct()
    ranked = pairs.withColumn("speed_rank", speed_rank(F.col("time_class"), speed_ranks))
    order = Window.orderBy(
        F.col("speed_rank").asc_nulls_last(), F.col("time_class").asc_nulls_first(), F.col("rules").asc_nulls_first()
    )
    return conform(ranked.withColumn("time_class_key", F.row_number().over(order)), DIM_TIME_CLASS)


def owner_lookup(profiles: DataFrame) -> DataFrame:
    """Owner key, normalised username and a presence flag, as placing games needs."""
    return profiles.select(
        "player_key",
        normalize_username(F.col("username")).alias("_owner_username"),
        F.lit(True).alias("_has_profile"),
    )


def _place_on_owner_side(games: DataFrame, profiles: DataFrame, small: bool | None = None) -> DataFrame:
    """Archive rows left-joined to their owner's profile with the owner's side.

    ``_side`` is 'white' or 'black' (white when both match), or null; ``_has_profile``
    is null when the owner has no profile.  The owner key is the hot key of this
    data (one account can own a large share of rows), so the join is salted by
    game id beyond the broadcast limit.
    """
    joined = lookup_join(games, owner_lookup(profiles), ["player_key"], "left", salt_by=["game_id"], small=small)
    owner = F.col("_owner_username")
    white = normalize_username(F.col("white_username")) == owner
    black = normalize_username(F.col("black_username")) == owner
    side = F.when(white, F.lit("white")).when(black, F.lit("black"))
    return joined.withColumn("_side", side)


def place_games(games: DataFrame, profiles: DataFrame, small_profiles: bool | None = None) -> DataFrame:
    """Archive rows placed on their owner's side: the games fact without its
    time-class key, plus the time_class and rules to look the key up by.

    game_key = 2 * game_id, plus 1 for black.  The result bucket is win, draw
    (agreed, repetition, stalemate, insufficient, 50move, timevsinsufficient)
    or loss; null when the side's result is null.  rating_diff is the owner's
    rating minus the opponent's.  ``small_profiles`` passes a broadcast size
    check already made on ``owner_lookup(profiles)``.
    """
    placed = _place_on_owner_side(games, profiles, small_profiles).filter(F.col("_side").isNotNull())
    is_white = F.col("_side") == "white"
    player_rating = F.when(is_white, F.col("white_rating")).otherwise(F.col("black_rating"))
    opponent_rating = F.when(is_white, F.col("black_rating")).otherwise(F.col("white_rating"))
    player_result = F.when(is_white, F.col("white_result")).otherwise(F.col("black_result"))
    return placed.select(
        (F.col("game_id") * 2 + F.when(is_white, F.lit(0)).otherwise(F.lit(1))).alias("game_key"),
        "player_key",
        F.to_date("end_time").alias("game_date"),
        F.col("end_time").alias("game_end_time"),
        "time_class",
        "rules",
        "rated",
        F.col("_side").alias("player_color"),
        player_rating.alias("player_rating"),
        player_result.alias("player_result"),
        opponent_rating.alias("opponent_rating"),
        result_bucket(player_result).alias("result_bucket"),
        (player_rating - opponent_rating).alias("rating_diff"),
    )


def build_fact_games(games: DataFrame, profiles: DataFrame, dim_time_class: DataFrame) -> DataFrame:
    """One row per archive row placed on its owner's side (see ``place_games``),
    with the time-class key looked up by (time_class, rules)."""
    keys = dim_time_class.select("time_class", "rules", "time_class_key")
    with_key = lookup_join(place_games(games, profiles), keys, ["time_class", "rules"], "left", null_safe=True)
    return conform(with_key, FACT_GAMES)


def quarantine_unmatched_games(games: DataFrame, profiles: DataFrame) -> DataFrame:
    """Archive rows the games fact leaves out, with the reason.

    'no_profile' when the owner has no profile, otherwise 'no_matching_side'
    when neither side's username is the owner's (a renamed account).
    """
    placed = _place_on_owner_side(games, profiles)
    reason = F.when(F.col("_has_profile").isNull(), F.lit("no_profile")).when(
        F.col("_side").isNull(), F.lit("no_matching_side")
    )
    return placed.select("game_id", "player_key", reason.alias("reason")).filter(F.col("reason").isNotNull())


def build_monthly_activity(fact: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row per player and month with a game, with the join cohort.

    The distinct (player, month) pairs are collapsed map-side first, so a very
    active player contributes at most one row per month and task to the
    shuffle.  months_since_join is the calendar-month difference and may be
    negative; it is null when the join date is.
    """
    months = (
        fact.filter(F.col("game_date").isNotNull())
        .select("player_key", month_start(F.col("game_date")).alias("activity_month"))
        .distinct()
    )
    cohorts = profiles.select("player_key", month_start(F.col("joined")).alias("cohort_month"))
    joined = lookup_join(months, cohorts, ["player_key"], "left")
    out = joined.select(
        "player_key",
        "activity_month",
        "cohort_month",
        month_offset(F.col("activity_month"), F.col("cohort_month")).alias("months_since_join"),
        F.lit(True).alias("is_active"),
    )
    return conform(out, FACT_MONTHLY_ACTIVITY)


def build_dim_players(profiles: DataFrame, activity: DataFrame) -> DataFrame:
    """One row per profiled player with join month and number of active months."""
    active = activity.groupBy("player_key").agg(F.count(F.lit(1)).alias("n_active_months"))
    joined = lookup_join(profiles, active, ["player_key"], "left")
    out = joined.select(
        "player_key",
        normalize_username(F.col("username")).alias("username"),
        "name",
        "title",
        "country_code",
        "followers",
        "status",
        "league",
        "is_streamer",
        F.to_date("joined").alias("joined_date"),
        month_start(F.col("joined")).alias("joined_month"),
        F.to_date("last_online").alias("last_online_date"),
        F.coalesce(F.col("n_active_months"), F.lit(0)).alias("n_active_months"),
    )
    return conform(out, DIM_PLAYERS)


def build_dim_date(fact: DataFrame, date_col: str = "game_date") -> DataFrame:
    """One row per day from the first to the last non-null date, with calendar
    attributes (Monday is day 0; Saturday and Sunday are the weekend).

    The size follows the time span, not the data volume.
    """
    bounds = fact.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi"))
    days = bounds.filter(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("date"))
    d = F.col("date")
    out = days.select(
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.dayofmonth(d).alias("day"),
        F.weekday(d).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        (F.weekday(d) >= 5).alias("is_weekend"),
        F.trunc(d, "month").alias("month_start_date"),
    )
    return conform(out, DIM_DATE)


# Reference SQL (DuckDB) over the landed tables profiles, archive_games and
# archive_index, used by the tests to check the builders above.  Each star
# table is a CTE; the query texts below select from them.
STAR_SQL = r"""
with processed_profiles as (
    select player_key,
           lower(trim(username, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) as username,
           name, title, country_code, followers, status, league, is_streamer,
           make_timestamp(joined * 1000000) as joined,
           make_timestamp(last_online * 1000000) as last_online,
           fetched_at
    from profiles
    qualify row_number() over (partition by player_key order by fetched_at desc) = 1
),
processed_games as (
    select game_id, player_key, archive_month, url,
           make_timestamp(end_time * 1000000) as end_time,
           time_control, time_class, rules, rated,
           white.username as white_username, white.rating as white_rating, white.result as white_result,
           black.username as black_username, black.rating as black_rating, black.result as black_result,
           fetched_at
    from archive_games
    qualify row_number() over (partition by game_id, player_key order by fetched_at desc) = 1
),
dim_time_class as (
    select row_number() over (order by speed_rank nulls last, time_class, rules)::bigint as time_class_key,
           time_class, rules, speed_rank
    from (
        select distinct time_class, rules,
               case time_class when 'bullet' then 1 when 'blitz' then 2 when 'rapid' then 3
                               when 'daily' then 4 end::int as speed_rank
        from archive_games where time_class is not null
    )
),
placed as (
    select g.*, p.player_key is not null as has_profile,
           case when lower(trim(g.white_username, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = p.username then 'white'
                when lower(trim(g.black_username, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = p.username then 'black'
           end as side
    from processed_games g left join processed_profiles p on p.player_key = g.player_key
),
sided as (
    select game_id * 2 + case when side = 'white' then 0 else 1 end as game_key,
           player_key, cast(end_time as date) as game_date, end_time as game_end_time,
           time_class, rules, rated, side as player_color,
           case when side = 'white' then white_rating else black_rating end as player_rating,
           case when side = 'white' then white_result else black_result end as player_result,
           case when side = 'white' then black_rating else white_rating end as opponent_rating
    from placed where side is not null
),
fact_games as (
    select s.game_key, s.player_key, s.game_date, s.game_end_time, t.time_class_key, s.rated,
           s.player_color, s.player_rating, s.player_result, s.opponent_rating,
           case when s.player_result is null then null
                when s.player_result = 'win' then 'win'
                when s.player_result in ('agreed', 'repetition', 'stalemate', 'insufficient', '50move',
                                         'timevsinsufficient') then 'draw'
                else 'loss' end as result_bucket,
           s.player_rating - s.opponent_rating as rating_diff
    from sided s
    left join dim_time_class t on t.time_class = s.time_class and t.rules is not distinct from s.rules
),
quarantined_games as (
    select game_id, player_key,
           case when not has_profile then 'no_profile' else 'no_matching_side' end as reason
    from placed where side is null
),
fact_player_monthly_activity as (
    select a.player_key, a.activity_month,
           date_trunc('month', p.joined)::date as cohort_month,
           (12 * (year(a.activity_month) - year(p.joined)) + (month(a.activity_month) - month(p.joined)))::int
               as months_since_join,
           true as is_active
    from (select distinct player_key, date_trunc('month', game_date)::date as activity_month
          from fact_games where game_date is not null) a
    left join processed_profiles p on p.player_key = a.player_key
),
dim_players as (
    select p.player_key, p.username, p.name, p.title, p.country_code, p.followers, p.status, p.league,
           p.is_streamer, cast(p.joined as date) as joined_date,
           date_trunc('month', p.joined)::date as joined_month,
           cast(p.last_online as date) as last_online_date,
           coalesce(a.n, 0)::int as n_active_months
    from processed_profiles p
    left join (select player_key, count(*) as n from fact_player_monthly_activity group by 1) a
      on a.player_key = p.player_key
),
dim_date as (
    select d::date as date, year(d)::int as year, quarter(d)::int as quarter, month(d)::int as month,
           monthname(d) as month_name, day(d)::int as day, (isodow(d) - 1)::int as day_of_week,
           dayname(d) as day_name, isodow(d) >= 6 as is_weekend,
           date_trunc('month', d)::date as month_start_date
    from (select unnest(generate_series(min(game_date)::timestamp, max(game_date)::timestamp,
                                        interval 1 day)) as d
          from fact_games having min(game_date) is not null)
)
"""

PROCESSED_PROFILES_SQL = STAR_SQL + "select * from processed_profiles"
PROCESSED_GAMES_SQL = STAR_SQL + "select * from processed_games"
DIM_TIME_CLASS_SQL = STAR_SQL + "select * from dim_time_class"
FACT_GAMES_SQL = STAR_SQL + "select * from fact_games"
QUARANTINED_GAMES_SQL = STAR_SQL + "select * from quarantined_games"
MONTHLY_ACTIVITY_SQL = STAR_SQL + "select * from fact_player_monthly_activity"
DIM_PLAYERS_SQL = STAR_SQL + "select * from dim_players"
DIM_DATE_SQL = STAR_SQL + "select * from dim_date"
