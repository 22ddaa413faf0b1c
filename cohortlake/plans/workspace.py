"""Build the processed pull, the star and the marts once, on demand.

A ``Workspace`` owns a run folder.  Asking it for a table builds the table's
inputs first, writes the table as Parquet under the run folder and returns a
DataFrame over the written files, so every later step reads a short plan
instead of recomputing the whole lineage.  Each finished table is recorded
in the folder's commit log; a workspace opened again on the same folder
reuses recorded tables, which is how a stopped job resumes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cohortlake import schemas
from cohortlake.operators import marts, star
from cohortlake.sources.commits import CommitLog
from cohortlake.sources.landing import read_landed
from cohortlake.sources.tables import read_table, write_table

# The run date pinned for recency, tenure and not-in-the-future checks.
DEFAULT_AS_OF = dt.date(2025, 1, 15)

# The six marts, in build order.
MART_NAMES = (
    "mart_retention",
    "mart_growth_funnel",
    "mart_player_segments",
    "mart_daily_games",
    "mart_time_class_performance",
    "mart_rating_trend",
)

# Declared schemas of written tables, by table name.
_SCHEMAS = {
    "processed_profiles": schemas.PROCESSED_PROFILES,
    "processed_games": schemas.PROCESSED_GAMES,
    **schemas.STAR,
}


class Workspace:
    """Tables of one run: landed inputs in ``source_dir``, outputs under ``root``."""

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str | None,
        root: str,
        as_of: dt.date = DEFAULT_AS_OF,
        inputs: dict[str, DataFrame] | None = None,
        resume: bool = True,
        durable: bool = True,
    ):
        """``inputs`` supplies tables by name instead of building them (for
        example processed tables from an earlier ingest).  With ``resume``
        false, tables recorded by an earlier run in ``root`` are rebuilt.  With
        ``durable`` false (a throw-away run folder) nothing is recorded at all."""
        self.spark = spark
        self.source_dir = source_dir
        self.root = root
        self.as_of = as_of
        self.log = CommitLog(spark, root) if durable else None
        self._done = set(self.log.done()) if (durable and resume) else set()
        self._tables: dict[str, DataFrame] = dict(inputs or {})
        self._recipes: dict[str, Callable[[], DataFrame]] = {
            "processed_profiles": lambda: star.process_profiles(self.landed("profiles")),
            "processed_games": lambda: star.process_archive_games(self.landed("archive_games")),
            "landed_time_classes": lambda: self.landed("archive_games").select("time_class", "rules").distinct(),
            "dim_time_class": lambda: star.build_dim_time_class(self.table("landed_time_classes")),
            "fact_games": lambda: star.build_fact_games(
                self.table("processed_games"), self.table("processed_profiles"), self.table("dim_time_class")
            ),
            "quarantined_games": lambda: star.quarantine_unmatched_games(
                self.table("processed_games"), self.table("processed_profiles")
            ),
            "fact_player_monthly_activity": lambda: star.build_monthly_activity(
                self.table("fact_games"), self.table("processed_profiles")
            ),
            "dim_players": lambda: star.build_dim_players(
                self.table("processed_profiles"), self.table("fact_player_monthly_activity")
            ),
            "dim_date": lambda: star.build_dim_date(self.table("fact_games")),
            "mart_retention": lambda: marts.cohort_retention(self.table("fact_player_monthly_activity")),
            "mart_growth_funnel": lambda: marts.growth_funnel(self.table("fact_player_monthly_activity")),
            "mart_player_segments": lambda: marts.player_segments(self.table("dim_players"), self.as_of),
            "mart_daily_games": lambda: marts.daily_games(self.table("fact_games")),
            "mart_time_class_performance": lambda: marts.time_class_performance(
                self.table("fact_games"), self.table("dim_time_class")
            ),
            "mart_rating_trend": lambda: marts.rating_trend(
                self.table("fact_games"), self.table("dim_players"), self.table("dim_time_class")
            ),
        }

    def landed(self, name: str) -> DataFrame:
        return read_landed(self.spark, self.source_dir, name)

    def table(self, name: str) -> DataFrame:
        """The written table ``name``, building and writing it first if needed."""
        if name in self._tables:
            return self._tables[name]
        if name not in self._done:
            write_table(self._recipes[name](), self.root, name)
            if self.log is not None:
                self.log.record(name)
            self._done.add(name)
        df = read_table(self.spark, self.root, name, _SCHEMAS.get(name))
        self._tables[name] = df
        return df

    def has(self, name: str) -> bool:
        """True when table ``name`` is already written and recorded."""
        return name in self._done

    def curated(self) -> dict[str, DataFrame]:
        """The eleven curated tables by their marts-layer names (star copies and marts)."""
        out = {copy: self.table(source) for copy, source in schemas.CONFORMED.items()}
        for name in MART_NAMES:
            out[name] = self.table(name)
        return out

    def star(self) -> dict[str, DataFrame]:
        """The five star tables, built and written."""
        return {name: self.table(name) for name in schemas.STAR}
