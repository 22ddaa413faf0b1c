"""Streaming ingest and incremental marts over landed files.

Landed files arrive in a folder in fetch order.  Each job reads them with
Structured Streaming's file source and a declared schema, and handles each
micro-batch in ``foreachBatch``.  The checkpoint folder records which files
each batch read and which batches finished, so a stopped job restarts where
it left off; every batch handler is safe to replay.  No watermark is set:
archives re-fetched months later still count.

``trigger`` is a dict for ``DataStreamWriter.trigger``: ``{"availableNow":
True}`` processes what has landed and stops (a resumable batch ingest), and
``{"processingTime": "1 minute"}`` keeps running.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortlake.functions import month_offset, month_start, rounded_ratio
from cohortlake.operators import star
from cohortlake.operators.dedup import latest_per_key
from cohortlake.operators.joins import fits_broadcast, lookup_join
from cohortlake.schemas import (
    FACT_MONTHLY_ACTIVITY,
    LANDED_ARCHIVE_GAMES,
    LANDED_PROFILES,
    PROCESSED_GAMES,
    PROCESSED_PROFILES,
    conform,
)
from cohortlake.sources.commits import CommitLog, Markers, is_missing_path
from cohortlake.sources.tables import read_table, write_table
from cohortlake.streaming.keyed_table import KeyedTable

AVAILABLE_NOW = {"availableNow": True}
# Profiles up to this many rows are broadcast.  Every batch sends them anew, so
# the limit is far below that of a single join.
BATCH_BROADCAST_ROWS = 10_000


def _job_root(root: str, job: str) -> str:
    """A job's own folder, so that several jobs can share ``root``."""
    return os.path.join(root, "jobs", job)


def processed_games_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, os.path.join(root, "processed_games"), PROCESSED_GAMES, ["game_id", "player_key"], "fetched_at")


def processed_profiles_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, os.path.join(root, "processed_profiles"), PROCESSED_PROFILES, ["player_key"], "fetched_at")


def _stream(spark: SparkSession, landing_dir: str, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing_dir)


def _run(stream: DataFrame, handler, checkpoint: str, trigger: dict, wait: bool) -> StreamingQuery:
    query = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(**trigger).start()
    if wait:
        query.awaitTermination()
    return query


def archive_ingest(
    spark: SparkSession,
    landing_dir: str,
    root: str,
    trigger: dict = AVAILABLE_NOW,
    max_files: int | None = None,
    wait: bool = True,
) -> StreamingQuery:
    """Keep ``<root>/processed_games`` equal to the batch ingest of every landed
    archive file: one row per (game_id, player_key), latest fetch winning."""
    table = processed_games_table(spark, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.merge(star.process_archive_games(batch), batch_id)

    stream = _stream(spark, landing_dir, LANDED_ARCHIVE_GAMES, max_files)
    return _run(stream, handle, os.path.join(root, "checkpoints", "archive_ingest"), trigger, wait)


def profile_upsert(
    spark: SparkSession,
    landing_dir: str,
    root: str,
    trigger: dict = AVAILABLE_NOW,
    max_files: int | None = None,
    wait: bool = True,
) -> StreamingQuery:
    """Keep ``<root>/processed_profiles`` current: latest fetch per player wins,
    whatever order the fetches arrive in."""
    table = processed_profiles_table(spark, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.merge(star.process_profiles(batch), batch_id)

    stream = _stream(spark, landing_dir, LANDED_PROFILES, max_files)
    return _run(stream, handle, os.path.join(root, "checkpoints", "profile_upsert"), trigger, wait)


def _signed_daily_counts(placed: DataFrame, sign: int) -> DataFrame:
    return placed.groupBy("game_date", "player_key").agg(
        (F.count(F.lit(1)) * sign).alias("games"),
        (F.count_if(F.col("result_bucket") == "win") * sign).alias("wins"),
        (F.count("result_bucket") * sign).alias("results"),
    )


_STATE_COLS = ["game_date", "player_key", "games", "wins", "results"]


def _state_month(col: str = "game_date"):
    return F.trunc(F.col(col), "month").alias("state_month")


def _state_month_of_end():
    return F.trunc(F.to_date("end_time"), "month").alias("state_month")


def daily_games(
    spark: SparkSession,
    landing_dir: str,
    profiles: DataFrame,
    root: str,
    trigger: dict = AVAILABLE_NOW,
    max_files: int | None = None,
    wait: bool = True,
) -> StreamingQuery:
    """Keep ``<root>/mart_daily_games`` equal to the daily games mart over all
    landed archive rows, with ``profiles`` the processed profiles.

    The job keeps an additive state: games, wins and results per (game date,
    player), partitioned by month.  A batch changes it by a signed delta: +1
    for each key's new latest row, -1 for the row it replaces (a re-fetch
    that changes nothing cancels out).  Only the months the delta touches are
    read and rewritten, and the mart rows of the touched dates are
    recomputed from the state, so a batch costs in proportion to the batch,
    not to the table.  The new state of a batch is staged and recorded before
    anything is replaced, so a replayed batch reuses it instead of applying
    the delta twice.
    """
    root = _job_root(root, "daily_games")
    games = processed_games_table(spark, root)
    # The profiles are static for the run: check their size once, not per batch.
    small = fits_broadcast(profiles, BATCH_BROADCAST_ROWS)
    base = os.path.join(root, "daily_state")
    data, markers = os.path.join(base, "data"), Markers(spark, base)
    versions = os.path.join(root, "mart_daily_games", "versions")
    mart_log = CommitLog(spark, os.path.join(root, "mart_daily_games"))
    state_schema = "game_date date, player_key bigint, games bigint, wins bigint, results bigint, state_month date"

    def stored_state() -> DataFrame | None:
        try:
            return spark.read.schema(state_schema).parquet(data)
        except AnalysisException as error:
            if is_missing_path(error):
                return None
            raise

    def handle(batch: DataFrame, batch_id: int) -> None:
        staged = os.path.join(base, "staging", str(batch_id))
        # The batch is read several times below; keep it (bounded by the batch size).
        rows = star.process_archive_games(batch).persist()
        if not markers.is_set(f"staged-{batch_id}"):
            replaced = games.rows_for_keys(rows, batch_id).persist()
            latest = latest_per_key(rows.unionByName(replaced), ["game_id", "player_key"], "fetched_at")
            delta = (
                _signed_daily_counts(star.place_games(latest, profiles, small), 1)
                .unionByName(_signed_daily_counts(star.place_games(replaced, profiles, small), -1))
                .groupBy("game_date", "player_key")
                .agg(F.sum("games").alias("games"), F.sum("wins").alias("wins"), F.sum("results").alias("results"))
                .select(*_STATE_COLS, _state_month())
            )
            # Months touched by one batch: at most the months of the time span.
            months = [
                r[0]
                for r in rows.select(_state_month_of_end())
                .unionByName(replaced.select(_state_month_of_end()))
                .distinct()
                .collect()
            ]
            current = stored_state()
            if current is not None and months:
                present = [m for m in months if m is not None]
                touched = F.col("state_month").isin(present)
                if len(present) < len(months):
                    touched = touched | F.col("state_month").isNull()
                delta = delta.unionByName(current.filter(touched))
            state = delta.groupBy("game_date", "player_key", "state_month").agg(
                F.sum("games").alias("games"), F.sum("wins").alias("wins"), F.sum("results").alias("results")
            )
            # Zero rows stay, so a month whose games all moved keeps a partition to overwrite.
            state.select(*_STATE_COLS, "state_month").hint("rebalance", "state_month").write.mode(
                "overwrite"
            ).partitionBy("state_month").parquet(staged)
            markers.set(f"staged-{batch_id}")
            replaced.unpersist()
        games.merge(rows, batch_id)
        rows.unpersist()
        new_state = spark.read.schema(state_schema).parquet(staged)
        new_state.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "state_month"
        ).parquet(data)

        live = new_state.filter(F.col("games") > 0)
        fresh = live.groupBy("game_date").agg(
            F.sum("games").alias("games_played"),
            F.count(F.lit(1)).alias("distinct_players"),
            F.sum("wins").alias("wins"),
            F.sum("results").alias("results"),
        ).select(
            "game_date",
            F.col("games_played").cast("long"),
            F.col("distinct_players").cast("long"),
            rounded_ratio(F.col("wins"), F.col("results")).alias("win_rate"),
        )
        # Batch ids are consecutive and batch N runs only after N - 1 finished,
        # so the previous mart version is N - 1's.
        if batch_id > 0:
            old = read_table(spark, versions, str(batch_id - 1))
            months = {r[0] for r in new_state.select("state_month").distinct().collect()}
            present = [m for m in months if m is not None]
            kept = ~F.coalesce(F.trunc("game_date", "month").isin(present), F.lit(False))
            if None in months:
                kept = kept & F.col("game_date").isNotNull()
            fresh = old.filter(kept).unionByName(fresh)
        write_table(fresh, versions, str(batch_id))
        mart_log.record("current", str(batch_id))

    stream = _stream(spark, landing_dir, LANDED_ARCHIVE_GAMES, max_files)
    return _run(stream, handle, os.path.join(root, "checkpoints", "daily_games"), trigger, wait)


def current_daily_games(spark: SparkSession, root: str) -> DataFrame:
    """The daily games mart kept by ``daily_games``."""
    root = _job_root(root, "daily_games")
    version = CommitLog(spark, os.path.join(root, "mart_daily_games")).done()["current"]
    return read_table(spark, os.path.join(root, "mart_daily_games", "versions"), version)


def monthly_activity(
    spark: SparkSession,
    landing_dir: str,
    profiles: DataFrame,
    root: str,
    trigger: dict = AVAILABLE_NOW,
    max_files: int | None = None,
    wait: bool = True,
) -> StreamingQuery:
    """Keep the monthly activity fact over all landed archive rows.

    Each batch appends signed game counts per player and month: +1 for every
    key's new latest row and -1 for the row it replaces.  A month whose games a
    later fetch moves away sums to zero and leaves the fact.  Counts go to the
    batch's own folder and are recorded before the games table changes, so a
    replayed batch does not count twice.
    """
    root = _job_root(root, "monthly_activity")
    games, markers = processed_games_table(spark, root), Markers(spark, root)
    cohorts = profiles.select("player_key", month_start(F.col("joined")).alias("cohort_month"))
    small = fits_broadcast(profiles, BATCH_BROADCAST_ROWS)

    def signed(rows: DataFrame, sign: int) -> DataFrame:
        placed = star.place_games(rows, profiles, small).filter(F.col("game_date").isNotNull())
        return placed.select("player_key", month_start(F.col("game_date")).alias("activity_month"), F.lit(sign).alias("games"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = star.process_archive_games(batch).persist()
        if not markers.is_set(f"counted-{batch_id}"):
            replaced = games.rows_for_keys(rows, batch_id).persist()
            latest = latest_per_key(rows.unionByName(replaced), ["game_id", "player_key"], "fetched_at")
            counts = signed(latest, 1).unionByName(signed(replaced, -1)).groupBy("player_key", "activity_month").agg(F.sum("games").alias("games"))
            dated = lookup_join(counts.filter("games != 0"), cohorts, ["player_key"], "left", small=small)
            dated.write.mode("overwrite").parquet(os.path.join(root, "activity", f"batch={batch_id}"))
            markers.set(f"counted-{batch_id}")
            replaced.unpersist()
        games.merge(rows, batch_id)
        rows.unpersist()

    stream = _stream(spark, landing_dir, LANDED_ARCHIVE_GAMES, max_files)
    return _run(stream, handle, os.path.join(root, "checkpoints"), trigger, wait)


def current_monthly_activity(spark: SparkSession, root: str) -> DataFrame:
    """The activity fact kept by ``monthly_activity``."""
    counts = spark.read.parquet(os.path.join(_job_root(root, "monthly_activity"), "activity"))
    active = counts.groupBy("player_key", "activity_month").agg(F.sum("games").alias("games"), F.max("cohort_month").alias("cohort_month"))
    fact = active.filter("games > 0").select(
        "player_key",
        "activity_month",
        "cohort_month",
        month_offset(F.col("activity_month"), F.col("cohort_month")).alias("months_since_join"),
        F.lit(True).alias("is_active"),
    )
    return conform(fact, FACT_MONTHLY_ACTIVITY)
