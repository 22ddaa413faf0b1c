"""Published marts from dirty landed data.

A few bad clocks, missing ratings or unknown join dates in the landed rows are
enough to fail the quality gate.  Here such rows are set aside with the reason
and everything that follows is built from the rest.  Landed rows and the
processed tables stay as they are.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.operators.star import build_monthly_activity
from cohortlake.plans.pipeline import publish_if_clean
from cohortlake.plans.workspace import DEFAULT_AS_OF, Workspace
from cohortlake.sources import publish as pub
from cohortlake.sources.tables import read_table, write_table

# Player ratings that the quality gate accepts.
RATING_RANGE = (100, 3600)


def _reasons(rules: dict[str, Column]) -> Column:
    """Names of the rules that a row breaks."""
    return F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules.items()]))


def game_faults(as_of: dt.date) -> Column:
    """Why a row of the games fact would fail the gate; empty if it would not."""
    rating = F.col("player_rating")
    return _reasons(
        {
            "no_date": F.col("game_date").isNull(),
            "future_date": F.col("game_date") > F.lit(as_of.isoformat()).cast("date"),
            "no_time_class": F.col("time_class_key").isNull(),
            "no_rating": rating.isNull(),
            "rating_out_of_range": ~rating.between(*RATING_RANGE),
        }
    )


def activity_faults() -> Column:
    """Why a row of the monthly activity would fail the gate; empty if it would not."""
    offset = F.col("months_since_join")
    return _reasons({"no_join_date": offset.isNull(), "before_joining": offset < 0})


def split_faulty(df: DataFrame, faults: Column, kept_to: tuple[str, str], aside_to: tuple[str, str]) -> DataFrame:
    """Write the rows without faults and, with their ``reasons``, the others;
    each target is (folder, table name).  Returns the written rows without faults."""
    judged = df.withColumn("reasons", faults)
    write_table(judged.filter(F.size("reasons") > 0), *aside_to)
    write_table(judged.filter(F.size("reasons") == 0).drop("reasons"), *kept_to)
    return read_table(df.sparkSession, *kept_to, df.schema)


def publish_clean_marts(
    spark: SparkSession, built: Workspace, publish_root: str, as_of: dt.date = DEFAULT_AS_OF
) -> tuple[dict[str, DataFrame], int, bool]:
    """Rebuild the curated layer from the rows that pass, check it and publish it if clean.

    ``built`` supplies the processed profiles, the games fact and the time
    classes.  The new version is written in place under ``publish_root``, with
    the set-aside rows in its ``set_aside`` folder; a failed gate leaves the
    version published before.  Returns (tables, failed checks, published).
    """
    version = pub.new_version()
    root = pub.version_path(publish_root, version)
    aside = os.path.join(root, "set_aside")
    profiles = built.table("processed_profiles")
    games = split_faulty(built.table("fact_games"), game_faults(as_of), (root, "fct_games"), (aside, "games"))
    write_table(build_monthly_activity(games, profiles), root, "all_monthly_activity")
    activity = split_faulty(
        read_table(spark, root, "all_monthly_activity"),
        activity_faults(),
        (root, "fct_player_monthly_activity"),
        (aside, "monthly_activity"),
    )
    write_table(built.table("dim_time_class"), root, "dim_time_class")
    inputs = {
        "processed_profiles": profiles,
        "dim_time_class": read_table(spark, root, "dim_time_class"),
        "fact_games": games,
        "fact_player_monthly_activity": activity,
    }
    tables = Workspace(spark, None, root, as_of, inputs=inputs, durable=False).curated()
    published, failed = publish_if_clean(spark, tables, publish_root, version, as_of)
    return tables, failed, published
