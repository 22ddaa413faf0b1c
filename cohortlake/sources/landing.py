"""Landed source tables, always read with their declared schema.

A landed table is a Parquet file or folder per source: player profiles,
monthly archive games and the source's archive listing.  Reading fails at
once when the path is missing, so a job never runs on an empty pull.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pyspark.sql import functions as F

from cohortlake.schemas import (
    ARCHIVE_DOCUMENT,
    LANDED_ARCHIVE_DOCUMENTS,
    LANDED_ARCHIVE_GAMES,
    LANDED_ARCHIVE_INDEX,
    LANDED_PROFILES,
)

LANDED = {
    "profiles": LANDED_PROFILES,
    "archive_games": LANDED_ARCHIVE_GAMES,
    "archive_index": LANDED_ARCHIVE_INDEX,
    "archive_documents": LANDED_ARCHIVE_DOCUMENTS,
}


def scan_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet with a declared schema; raises if ``path`` does not exist."""
    return spark.read.schema(schema).parquet(path)


def ingest_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read landed JSON lines (profiles or monthly archives) with a declared schema."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def archive_rows(documents: DataFrame) -> DataFrame:
    """One row per game of landed monthly archive documents (``ARCHIVE_DOCUMENT``),
    in the landed archive-games shape.  An archive with no games gives no row."""
    games = documents.select("player_key", "archive_month", "fetched_at", F.explode("games").alias("g"))
    return games.select(
        *[
            (F.col(f.name) if f.name in ("player_key", "archive_month", "fetched_at") else F.col(f"g.{f.name}")).alias(f.name)
            for f in LANDED_ARCHIVE_GAMES.fields
        ]
    )


def ingest_json_archives(spark: SparkSession, path: str, out_path: str) -> DataFrame:
    """Reshape landed JSON archive documents into flat archive-game rows and
    write them as Parquet; returns the written rows."""
    rows = archive_rows(ingest_json(spark, path, ARCHIVE_DOCUMENT))
    rows.write.mode("overwrite").parquet(out_path)
    return scan_parquet(spark, out_path, LANDED_ARCHIVE_GAMES)


def landed_path(source_dir: str, name: str) -> str:
    """Path of landed table ``name`` in a folder of landed tables."""
    return os.path.join(source_dir, f"{name}.parquet")


def read_landed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Landed table ``name`` (a key of ``LANDED``) from ``source_dir``."""
    return scan_parquet(spark, landed_path(source_dir, name), LANDED[name])
