"""Merge a backfill of older raw JSON archives and carry it into all marts."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.operators.archive_documents import document_games, parse_archive_documents, unreadable_documents
from cohortlake.operators.dedup import latest_per_key
from cohortlake.plans import pipeline
from cohortlake.plans.workspace import DEFAULT_AS_OF
from cohortlake.schemas import PROCESSED_GAMES
from cohortlake.sources import warehouse as wh
from cohortlake.sources.tables import read_table, write_table


def merge_games(games: DataFrame, backfill: DataFrame) -> DataFrame:
    """One row per (game_id, player_key) of two processed game tables, taken whole
    from the later fetch; at equal times from ``games``.  Merging the same backfill
    again changes nothing."""
    both = games.withColumn("_own", F.lit(1)).unionByName(backfill.withColumn("_own", F.lit(0)))
    return latest_per_key(both, ["game_id", "player_key"], "fetched_at", "_own").drop("_own")


def rebuild(spark: SparkSession, processed: dict[str, DataFrame], root: str, warehouse: str, as_of: dt.date) -> dict[str, int]:
    """Star, load and marts from processed tables; replaces what the warehouse holds.
    Returns the rows of each curated table."""
    star, _ = pipeline.build_star_schema(spark, processed, os.path.join(root, "star"))
    wh.export_star_csv(star, os.path.join(root, "export"))
    pipeline.load_star(spark, os.path.join(root, "export"), warehouse, force=True)
    return pipeline.build_marts(spark, warehouse, os.path.join(root, "marts"), as_of)[1]


def backfill_history(
    spark: SparkSession, processed: dict[str, DataFrame], documents: DataFrame, root: str, as_of: dt.date = DEFAULT_AS_OF
) -> dict[str, tuple[int, int]]:
    """Rows of each curated table without and with the games of ``documents``.

    ``processed`` holds the tables of an ingest.  Writes the documents that could
    not be read and the merged processed games; the warehouse under ``root`` ends
    with the merged games.
    """
    write_table(parse_archive_documents(documents), root, "parsed_documents")
    parsed = read_table(spark, root, "parsed_documents")
    write_table(unreadable_documents(parsed), root, "unreadable_documents")
    write_table(document_games(parsed), root, "backfill_games")
    older = read_table(spark, root, "backfill_games", PROCESSED_GAMES)
    write_table(merge_games(processed["processed_games"], older), root, "processed_games")

    warehouse = os.path.join(root, "warehouse")
    before = rebuild(spark, processed, os.path.join(root, "before"), warehouse, as_of)
    merged = processed | {
        "processed_games": read_table(spark, root, "processed_games", PROCESSED_GAMES),
        "landed_time_classes": processed["landed_time_classes"].unionByName(older.select("time_class", "rules")).distinct(),
    }
    after = rebuild(spark, merged, os.path.join(root, "after"), warehouse, as_of)
    return {name: (before[name], after[name]) for name in before}
