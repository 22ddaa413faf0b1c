"""One job per query, each taking ``(spark, source_dir)``.

``source_dir`` holds the landed tables (``profiles.parquet``,
``archive_games.parquet``, ``archive_index.parquet``,
``archive_documents.parquet``).  Each job opens a new
run folder under the session's shared folder, writes the tables the query
needs there, and returns a DataFrame over the written result (or a small
summary of what it wrote).
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlake.operators import archive_documents, checks, churn, marts, metrics, openings, player_flow, unique_players
from cohortlake.operators import player_strength as strength
from cohortlake.operators import player_survival as survival
from cohortlake.operators import profile_history as player_history
from cohortlake.operators.star import STAR_SQL
from cohortlake.plans import backfill, clean_publish, pipeline, quality
from cohortlake.plans.workspace import MART_NAMES, Workspace
from cohortlake.session import apply_job_conf, new_run_folder
from cohortlake.schemas import PROCESSED_GAMES, STAR
from cohortlake.sources import publish as pub
from cohortlake.sources import warehouse as wh
from cohortlake.sources.landing import read_landed
from cohortlake.sources.tables import read_table, write_table


# The day at which the churn forecast is made; the games of the next 90 days tell how good it was.
FORECAST_CUT = dt.date(2024, 10, 1)


def workspace(spark: SparkSession, source_dir: str, job: str) -> Workspace:
    """A workspace in a fresh run folder for one run of ``job``; a fresh folder
    has nothing to resume, so no step log is kept."""
    apply_job_conf(spark)
    return Workspace(spark, source_dir, new_run_folder(spark, job), durable=False)


def ingest_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest fetch of each player's profile, written as the processed profile table."""
    return workspace(spark, source_dir, "ingest_profiles").table("processed_profiles")


def ingest_archive_games(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive games with repeats and re-fetches collapsed, written as the processed game table."""
    return workspace(spark, source_dir, "ingest_archive_games").table("processed_games")


def ingest_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Games of the landed JSON archives, written as a processed game table beside
    the list of documents that could not be read."""
    root = _root(spark, "ingest_json")
    documents = read_landed(spark, source_dir, "archive_documents")
    write_table(archive_documents.parse_archive_documents(documents), root, "parsed_documents")
    parsed = read_table(spark, root, "parsed_documents")
    write_table(archive_documents.unreadable_documents(parsed), root, "unreadable_documents")
    write_table(archive_documents.document_games(parsed), root, "processed_games")
    return read_table(spark, root, "processed_games", PROCESSED_GAMES)


def build_dim_time_class(spark: SparkSession, source_dir: str) -> DataFrame:
    """Time-class dimension: distinct (time class, rule set) pairs with a speed rank and a repeatable key."""
    return workspace(spark, source_dir, "build_dim_time_class").table("dim_time_class")


def build_fact_games(spark: SparkSession, source_dir: str) -> DataFrame:
    """Games fact: one row per archive row placed on its owner's side, with result bucket, rating difference and time-class key."""
    return workspace(spark, source_dir, "build_fact_games").table("fact_games")


def quarantine_unmatched_games(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive rows the games fact leaves out, written beside the fact."""
    ws = workspace(spark, source_dir, "quarantine_unmatched_games")
    ws.table("fact_games")
    return ws.table("quarantined_games")


def build_monthly_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly activity fact: one row per player and month with a game, with the join cohort and months since joining."""
    return workspace(spark, source_dir, "build_monthly_activity").table("fact_player_monthly_activity")


def build_dim_players(spark: SparkSession, source_dir: str) -> DataFrame:
    """Player dimension: one row per profiled player, with join month and number of active months."""
    return workspace(spark, source_dir, "build_dim_players").table("dim_players")


def build_dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar dimension: one row per day from the first to the last game date."""
    return workspace(spark, source_dir, "build_dim_date").table("dim_date")


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each monthly join cohort active at offsets 0-11 (cohorts of three or more)."""
    return workspace(spark, source_dir, "cohort_retention").table("mart_retention")


def growth_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per join cohort: players active in the join month, in months 1-3 and in months 1-6, with shares."""
    return workspace(spark, source_dir, "growth_funnel").table("mart_growth_funnel")


def player_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per player: tenure, days since last online, recency segment, title tier and engagement quartile."""
    return workspace(spark, source_dir, "player_segments").table("mart_player_segments")


def daily_games(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per game date: games, distinct players and win rate."""
    return workspace(spark, source_dir, "daily_games").table("mart_daily_games")


def time_class_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per time class and rule set: games, win rate and mean player rating."""
    return workspace(spark, source_dir, "time_class_performance").table("mart_time_class_performance")


def rating_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly mean rating and games per (username, title) and time class."""
    return workspace(spark, source_dir, "rating_trend").table("mart_rating_trend")


def approx_daily_games(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily games with approximate distinct players, for fast dashboard refreshes."""
    ws = workspace(spark, source_dir, "approx_daily_games")
    write_table(marts.approx_daily_games(ws.table("fact_games")), ws.root, "mart_daily_games_approx")
    return read_table(spark, ws.root, "mart_daily_games_approx")


def opening_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Games and win rate per rule set, opening (first four plies) and colour played."""
    ws = workspace(spark, source_dir, "opening_performance")
    write_table(openings.opening_performance(ws.table("fact_games"), ws.landed("archive_games")), ws.root, "openings")
    return read_table(spark, ws.root, "openings")


def monthly_player_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """New, retained, returning and lost players per calendar month."""
    ws = workspace(spark, source_dir, "monthly_player_flow")
    return player_flow.monthly_player_flow(ws.table("fact_player_monthly_activity"))


def profile_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each player's profile said, and from when to when, written as the profile history."""
    ws = workspace(spark, source_dir, "profile_history")
    write_table(player_history.profile_history(ws.landed("profiles")), ws.root, "profile_history")
    return read_table(spark, ws.root, "profile_history")


def player_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of players still playing by months since joining, fair to those not seen in full."""
    ws = workspace(spark, source_dir, "player_survival")
    return survival.player_survival(ws.table("fact_player_monthly_activity"), ws.as_of)


def churn_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chance that each active player stops playing, with what happened; how good
    the forecast was is written beside it."""
    ws = workspace(spark, source_dir, "churn_forecast")
    write_table(churn.churn_forecast(ws.table("fact_games"), FORECAST_CUT), ws.root, "churn_forecast")
    forecast = read_table(spark, ws.root, "churn_forecast")
    write_table(churn.forecast_quality(forecast), ws.root, "forecast_quality")
    return forecast


def opponent_strength(spark: SparkSession, source_dir: str) -> DataFrame:
    """All players, opponents included, on one scale by whom they beat."""
    ws = workspace(spark, source_dir, "opponent_strength")
    return strength.player_strength(ws.table("processed_games"), ws.root)


def unique_players_any_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct players for every span of months, from daily sketches written once."""
    ws = workspace(spark, source_dir, "unique_players_any_range")
    write_table(unique_players.daily_player_sketches(ws.table("fact_games")), ws.root, "daily_player_sketches")
    return unique_players.players_by_month_span(read_table(spark, ws.root, "daily_player_sketches"))


# ---------------------------------------------------------------------------
# Checks.  Each returns its violations; no rows means the check passes.


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Games fact rows with a missing player rating."""
    fact = workspace(spark, source_dir, "check_not_null").table("fact_games")
    return checks.check_not_null(fact, "player_rating", ["game_key", "player_key", "player_rating"])


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Player keys landed more than once in the profiles (re-fetches and repeats)."""
    return checks.check_unique(read_landed(spark, source_dir, "profiles"), "player_key")


def check_unique_combination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive listings repeated for the same player and month."""
    return checks.check_unique_combination(read_landed(spark, source_dir, "archive_index"), ["player_key", "archive_month"])


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Result buckets outside win, loss and draw."""
    fact = workspace(spark, source_dir, "check_accepted_values").table("fact_games")
    return checks.check_accepted_values(fact, "result_bucket", ["win", "loss", "draw"])


def check_accepted_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Games whose player rating lies outside 100 to 3600."""
    fact = workspace(spark, source_dir, "check_accepted_range").table("fact_games")
    return checks.check_accepted_range(fact, "player_rating", 100, 3600, ["game_key", "player_rating"])


def check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed archive rows whose owner has no landed profile."""
    games = read_landed(spark, source_dir, "archive_games")
    profiles = read_landed(spark, source_dir, "profiles")
    return checks.check_relationships(games, "player_key", profiles, "player_key", ["game_id", "player_key", "fetched_at"])


def check_not_null_proportion(spark: SparkSession, source_dir: str) -> DataFrame:
    """A row when fewer than 99% of players have a join date."""
    players = workspace(spark, source_dir, "check_not_null_proportion").table("dim_players")
    return checks.check_not_null_proportion(players, "joined_date", 0.99)


def check_expression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Funnel cohorts where month-6 activity is below month-3 activity."""
    funnel = workspace(spark, source_dir, "check_expression").table("mart_growth_funnel")
    return checks.check_expression(
        funnel, "active_by_month6 >= active_by_month3", ["cohort_month", "active_by_month3", "active_by_month6"]
    )


def check_not_in_future(spark: SparkSession, source_dir: str) -> DataFrame:
    """Games dated after the pinned run date."""
    ws = workspace(spark, source_dir, "check_not_in_future")
    return checks.check_not_in_future(ws.table("fact_games"), "game_date", ws.as_of, ["game_key", "game_date"])


def reconcile_daily_games(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dates where the daily mart disagrees with the fact, or only one side has."""
    ws = workspace(spark, source_dir, "reconcile_daily_games")
    return checks.reconcile_group_counts(ws.table("mart_daily_games"), ws.table("fact_games"), "game_date", "games_played")


def reconcile_time_class_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """A row when the time-class mart's total differs from the fact's row count."""
    ws = workspace(spark, source_dir, "reconcile_time_class_total")
    return checks.reconcile_total(ws.table("mart_time_class_performance"), ws.table("fact_games"), "games")


def reconcile_segment_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Players in only one of the segments mart and the player dimension."""
    ws = workspace(spark, source_dir, "reconcile_segment_coverage")
    return checks.reconcile_key_coverage(ws.table("mart_player_segments"), ws.table("dim_players"), "player_key")


def check_rating_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Games whose stored rating difference is wrong."""
    return checks.check_rating_diff(workspace(spark, source_dir, "check_rating_diff").table("fact_games"))


def check_retention_bound(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retention cells with more active players than the cohort."""
    return checks.check_retention_bound(workspace(spark, source_dir, "check_retention_bound").table("mart_retention"))


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fifty-check report over the curated tables."""
    ws = workspace(spark, source_dir, "quality_report")
    return quality.quality_report(ws.curated(), ws.as_of)


def validate_landed_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rules broken by landed profile rows, written beside the processed profiles."""
    ws = workspace(spark, source_dir, "validate_landed_profiles")
    ws.table("processed_profiles")
    bad = checks.validate_landed_profiles(ws.landed("profiles"), ws.as_of)
    write_table(bad, ws.root, "profile_violations")
    return read_table(spark, ws.root, "profile_violations")


def validate_landed_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rules broken by landed archive rows, written as the quarantine of invalid rows."""
    ws = workspace(spark, source_dir, "validate_landed_archives")
    bad = checks.validate_landed_archives(ws.landed("archive_games"), ws.as_of)
    write_table(bad, ws.root, "archive_violations")
    return read_table(spark, ws.root, "archive_violations")


def archive_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive months listed but never landed, and landed months the listing lacks."""
    return checks.archive_completeness(
        read_landed(spark, source_dir, "archive_index"), read_landed(spark, source_dir, "archive_games")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the checks above, over the landed tables and the
# star CTEs; the tests compare each job with its text.

_AS_OF_SQL = "DATE '2025-01-15'"
_MIDNIGHT_SQL = "TIMESTAMP '2025-01-15 00:00:00'"

CHECK_NOT_NULL_SQL = STAR_SQL + "select game_key, player_key, player_rating from fact_games where player_rating is null"
CHECK_UNIQUE_SQL = """
select player_key, count(*) as n_records from profiles
where player_key is not null group by player_key having count(*) > 1
"""
CHECK_UNIQUE_COMBINATION_SQL = """
select player_key, archive_month, count(*) as n_records from archive_index
group by player_key, archive_month having count(*) > 1
"""
CHECK_ACCEPTED_VALUES_SQL = STAR_SQL + """
select result_bucket, count(*) as n_records from fact_games
where result_bucket is not null and result_bucket not in ('win', 'loss', 'draw') group by result_bucket
"""
CHECK_ACCEPTED_RANGE_SQL = STAR_SQL + """
select game_key, player_rating from fact_games where player_rating < 100 or player_rating > 3600
"""
CHECK_RELATIONSHIPS_SQL = """
select game_id, player_key, fetched_at from archive_games g
where player_key is not null and not exists (select 1 from profiles p where p.player_key = g.player_key)
"""
CHECK_NOT_NULL_PROPORTION_SQL = STAR_SQL + """
select cast(count(joined_date) as double) / count(*) as non_null_proportion from dim_players
having count(*) > 0 and cast(count(joined_date) as double) / count(*) < 0.99
"""
CHECK_NOT_IN_FUTURE_SQL = STAR_SQL + f"select game_key, game_date from fact_games where game_date > {_AS_OF_SQL}"
_TRIM = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"
VALIDATE_LANDED_PROFILES_SQL = f"""
select player_key, fetched_at, rule from (
    select player_key, fetched_at, 'null_joined' as rule, 1 as k from profiles where joined is null
    union all select player_key, fetched_at, 'joined_in_future', 2 from profiles
        where make_timestamp(joined * 1000000) > {_MIDNIGHT_SQL}
    union all select player_key, fetched_at, 'last_online_before_joined', 3 from profiles where last_online < joined
    union all select player_key, fetched_at, 'username_not_normal', 4 from profiles
        where username <> lower(trim(username, {_TRIM}))
    union all select player_key, fetched_at, 'empty_title', 5 from profiles where title = ''
    union all select player_key, fetched_at, 'unknown_status', 6 from profiles
        where status is null or status not in ('premium', 'basic', 'staff', 'mod', 'closed',
                                               'closed:fair_play_violations')
)
"""
_RESULTS_SQL = (
    "('win', 'checkmated', 'resigned', 'timeout', 'abandoned', 'agreed', 'repetition', 'stalemate', "
    "'insufficient', '50move', 'timevsinsufficient', 'kingofthehill', 'threecheck', 'bughousepartnerlose', 'lose')"
)
VALIDATE_LANDED_ARCHIVES_SQL = f"""
select game_id, player_key, fetched_at, rule from (
    select game_id, player_key, fetched_at, 'null_end_time' as rule from archive_games where end_time is null
    union all select game_id, player_key, fetched_at, 'end_in_future' from archive_games
        where make_timestamp(end_time * 1000000) > {_MIDNIGHT_SQL}
    union all select game_id, player_key, fetched_at, 'month_mismatch' from archive_games
        where archive_month <> date_trunc('month', make_timestamp(end_time * 1000000))::date
    union all select game_id, player_key, fetched_at, 'null_time_class' from archive_games where time_class is null
    union all select game_id, player_key, fetched_at, 'rating_out_of_range' from archive_games
        where white.rating is null or white.rating < 100 or white.rating > 3600
           or black.rating is null or black.rating < 100 or black.rating > 3600
    union all select game_id, player_key, fetched_at, 'unknown_result' from archive_games
        where white.result is null or white.result not in {_RESULTS_SQL}
           or black.result is null or black.result not in {_RESULTS_SQL}
)
"""
ARCHIVE_COMPLETENESS_SQL = """
select coalesce(l.player_key, g.player_key) as player_key,
       coalesce(l.archive_month, g.archive_month) as archive_month,
       case when g.player_key is null then 'listed_only' else 'landed_only' end as side
from (select distinct player_key, archive_month from archive_index) l
full outer join (select distinct player_key, archive_month from archive_games) g
  on l.player_key = g.player_key and l.archive_month = g.archive_month
where l.player_key is null or g.player_key is null
"""


# ---------------------------------------------------------------------------
# Metric and serving queries over the marts.


def _marts(spark: SparkSession, source_dir: str, job: str, *names: str) -> list[DataFrame]:
    ws = workspace(spark, source_dir, job)
    return [ws.table(n) for n in names]


def metric_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Games and mean player rating by colour and rated flag, as the chart builder asks."""
    (fact,) = _marts(spark, source_dir, "metric_query", "fact_games")
    return metrics.metric_query(
        fact,
        [metrics.Metric("games", "COUNT", "*"), metrics.Metric("avg_player_rating", "AVG", "player_rating")],
        group_by=["player_color", "rated"],
    ).select("player_color", "rated", F.col("games").cast("long"), F.col("avg_player_rating").cast("double"))


def raw_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date, games and win rate of the daily mart, unaggregated and limited."""
    (daily,) = _marts(spark, source_dir, "raw_query", "mart_daily_games")
    return metrics.raw_query(daily, ["game_date", "games_played", "win_rate"])


def total_games(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard headline: total games in the daily mart."""
    (daily,) = _marts(spark, source_dir, "total_games", "mart_daily_games")
    return metrics.total_games(daily)


def avg_retention_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard retention line: mean rounded retention rate per month offset."""
    (retention,) = _marts(spark, source_dir, "avg_retention_curve", "mart_retention")
    return metrics.avg_retention_curve(retention)


def games_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard volume chart: games per date, ascending, first 5000 dates."""
    (daily,) = _marts(spark, source_dir, "games_per_day", "mart_daily_games")
    return metrics.games_per_day(daily)


def players_by_recency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard pie chart: players per recency segment."""
    (segments,) = _marts(spark, source_dir, "players_by_recency", "mart_player_segments")
    return metrics.players_by_recency(segments)


def month6_retention_by_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard cohort bars: share of each cohort active in months 1-6."""
    (funnel,) = _marts(spark, source_dir, "month6_retention_by_cohort", "mart_growth_funnel")
    return metrics.month6_retention_by_cohort(funnel)


def time_control_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard table: the time-class mart's five columns, ordered and limited."""
    (perf,) = _marts(spark, source_dir, "time_control_table", "mart_time_class_performance")
    return metrics.time_control_table(perf)


def segment_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Notebook view: players per recency segment, largest first."""
    (segments,) = _marts(spark, source_dir, "segment_sizes", "mart_player_segments")
    return metrics.segment_sizes(segments)


def time_controls_by_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Notebook view: time-class mart rows by games, largest first."""
    (perf,) = _marts(spark, source_dir, "time_controls_by_volume", "mart_time_class_performance")
    return metrics.time_controls_by_volume(perf)


def largest_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chatbot question: the recency segment(s) with the most players."""
    (segments,) = _marts(spark, source_dir, "largest_segment", "mart_player_segments")
    return metrics.largest_segment(segments)


def retention_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chatbot question: how average retention moves from month 1 to month 6."""
    (retention,) = _marts(spark, source_dir, "retention_change", "mart_retention")
    return metrics.retention_change(retention)


def best_time_control(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chatbot question: highest win rate among time controls with at least 50 games."""
    (perf,) = _marts(spark, source_dir, "best_time_control", "mart_time_class_performance")
    return metrics.best_time_control(perf)


def published_marts(spark: SparkSession, source_dir: str, root: str) -> dict[str, DataFrame]:
    """Publish the marts under ``root``, without the rows that would fail the
    quality gate, and read the version that readers see: the new one, or the
    last that passed.  As long as none has passed, readers see empty marts."""
    ws = Workspace(spark, source_dir, os.path.join(root, "built"), durable=False)
    tables, _, _ = clean_publish.publish_clean_marts(spark, ws, os.path.join(root, "published"), ws.as_of)
    published = pub.published_tables(spark, os.path.join(root, "published"), MART_NAMES)
    return published or {name: tables[name].limit(0) for name in MART_NAMES}


def notebook_mart_analytics(spark: SparkSession, source_dir: str) -> DataFrame:
    """The notebook's retention curve, segment sizes and time controls by volume, off the published marts."""
    return metrics.notebook_mart_analytics(published_marts(spark, source_dir, _root(spark, "notebook_mart_analytics")))


def chatbot_demo_answers(spark: SparkSession, source_dir: str) -> DataFrame:
    """English answers to the three demo questions over the published marts."""
    return metrics.chatbot_demo_answers(published_marts(spark, source_dir, _root(spark, "chatbot_demo_answers")))


METRIC_QUERY_SQL = STAR_SQL + """
select player_color, rated, count(*) as games, avg(player_rating)::double as avg_player_rating
from fact_games group by player_color, rated
"""


# ---------------------------------------------------------------------------
# The chain's steps as jobs.  Each starts from the landed tables in a new run
# folder and returns a small summary of what it wrote.


def _root(spark: SparkSession, job: str) -> str:
    apply_job_conf(spark)
    return new_run_folder(spark, job)


def star_tables(spark: SparkSession, source_dir: str, root: str) -> dict[str, DataFrame]:
    """Ingest the landed tables and build the five star tables under ``root``."""
    processed = pipeline.ingest(spark, source_dir, os.path.join(root, "processed"), durable=False)
    star, _ = pipeline.build_star_schema(spark, processed, os.path.join(root, "star"))
    return star


def build_star_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and write the five star tables; one row per table with its row count."""
    root = _root(spark, "build_star_schema")
    processed = pipeline.ingest(spark, source_dir, os.path.join(root, "processed"), durable=False)
    _, counts = pipeline.build_star_schema(spark, processed, os.path.join(root, "star"))
    return pipeline._counts(spark, counts)


def export_star_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the star as CSV folders; one row per table with the rows written."""
    root = _root(spark, "export_star_csv")
    written = wh.export_star_csv(star_tables(spark, source_dir, root), os.path.join(root, "export"))
    return pipeline._counts(spark, written, EXPORT_COUNTS)


def guarded_warehouse_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the exported star into an empty warehouse: (loaded, fact_games)."""
    root = _root(spark, "guarded_warehouse_load")
    wh.export_star_csv(star_tables(spark, source_dir, root), os.path.join(root, "export"))
    loaded, rows = pipeline.load_star(spark, os.path.join(root, "export"), os.path.join(root, "warehouse"))
    return spark.createDataFrame([(loaded, rows)], "loaded boolean, fact_games bigint")


def _loaded_warehouse(spark: SparkSession, source_dir: str, root: str) -> str:
    wh.export_star_csv(star_tables(spark, source_dir, root), os.path.join(root, "export"))
    warehouse = os.path.join(root, "warehouse")
    pipeline.load_star(spark, os.path.join(root, "export"), warehouse)
    return warehouse


def warehouse_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the five star tables in the loaded warehouse."""
    root = _root(spark, "warehouse_row_counts")
    warehouse = _loaded_warehouse(spark, source_dir, root)
    return wh.table_row_counts(spark, warehouse, list(STAR))


def conformed_star_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging views and stored copies of the loaded star; one row per copy."""
    root = _root(spark, "conformed_star_copies")
    warehouse = _loaded_warehouse(spark, source_dir, root)
    _, counts = pipeline.conformed_star_copies(spark, warehouse, os.path.join(root, "marts"))
    return pipeline._counts(spark, counts)


def build_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the eleven curated tables from the loaded star; one row per table."""
    root = _root(spark, "build_marts")
    warehouse = _loaded_warehouse(spark, source_dir, root)
    _, counts = pipeline.build_marts(spark, warehouse, os.path.join(root, "marts"))
    return pipeline._counts(spark, counts)


def gated_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the rebuilt curated layer only if all fifty checks pass."""
    root = _root(spark, "gated_publish")
    warehouse = _loaded_warehouse(spark, source_dir, root)
    published, failed, version = pipeline.build_and_publish(spark, warehouse, os.path.join(root, "published"))
    return spark.createDataFrame([(published, failed, version)], "published boolean, failed_checks bigint, version string")


def publish_clean_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Set aside rows that would fail the quality gate, then rebuild, check and
    publish; one row per curated table."""
    ws = workspace(spark, source_dir, "publish_clean_marts")
    tables, failed, published = clean_publish.publish_clean_marts(spark, ws, os.path.join(ws.root, "published"), ws.as_of)
    return spark.createDataFrame(
        [(name, df.count(), failed, published) for name, df in tables.items()],
        "table_name string, row_count bigint, failed_checks bigint, published boolean",
    )


def backfill_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the landed raw archives into the processed games and rebuild everything;
    rows of each curated table before and after."""
    root = _root(spark, "backfill_history")
    processed = pipeline.ingest(spark, source_dir, os.path.join(root, "processed"), durable=False)
    counts = backfill.backfill_history(spark, processed, read_landed(spark, source_dir, "archive_documents"), root)
    return spark.createDataFrame([(name, *rows) for name, rows in counts.items()], "table_name string, rows_before bigint, rows_after bigint")


def full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole chain as one restartable job: (published, failed_checks, fact_games)."""
    root = _root(spark, "full_refresh")
    result = pipeline.full_refresh(spark, source_dir, root)
    return spark.createDataFrame(
        [(result["published"], result["failed_checks"], result["fact_games"])],
        "published boolean, failed_checks bigint, fact_games bigint",
    )


def dashboard_datasets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the six dashboard datasets from the published marts; one row per dataset."""
    root = _root(spark, "dashboard_datasets")
    counts = pipeline.refresh_dashboard(spark, published_marts(spark, source_dir, root), os.path.join(root, "dashboard"))
    return pipeline._counts(spark, counts, DATASET_COUNTS)


EXPORT_COUNTS = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("rows_written", T.LongType())]
)
DATASET_COUNTS = T.StructType([T.StructField("dataset", T.StringType()), T.StructField("row_count", T.LongType())])


BUILD_STAR_SCHEMA_SQL = STAR_SQL + """
select 'dim_date' as table_name, count(*) as row_count from dim_date
union all select 'dim_players', count(*) from dim_players
union all select 'dim_time_class', count(*) from dim_time_class
union all select 'fact_games', count(*) from fact_games
union all select 'fact_player_monthly_activity', count(*) from fact_player_monthly_activity
"""
EXPORT_STAR_CSV_SQL = STAR_SQL + """
select 'dim_date' as table_name, count(*) as rows_written from dim_date
union all select 'dim_players', count(*) from dim_players
union all select 'dim_time_class', count(*) from dim_time_class
union all select 'fact_games', count(*) from fact_games
union all select 'fact_player_monthly_activity', count(*) from fact_player_monthly_activity
"""
WAREHOUSE_ROW_COUNTS_SQL = BUILD_STAR_SCHEMA_SQL
GUARDED_WAREHOUSE_LOAD_SQL = STAR_SQL + "select true as loaded, count(*) as fact_games from fact_games"
CONFORMED_STAR_COPIES_SQL = STAR_SQL + """
select 'dim_players' as table_name, count(*) as row_count from dim_players
union all select 'dim_time_class', count(*) from dim_time_class
union all select 'dim_date', count(*) from dim_date
union all select 'fct_games', count(*) from fact_games
union all select 'fct_player_monthly_activity', count(*) from fact_player_monthly_activity
"""
