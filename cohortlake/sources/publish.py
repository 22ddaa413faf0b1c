"""Versioned tables and a publish log.

Each build of the curated layer is written as a new version folder
``<root>/versions/<version>/<table>``; nothing is overwritten in place.  A
version becomes visible to readers only when a record naming it is appended
to ``<root>/published`` (see ``CommitLog``).  Readers resolve the latest
recorded version, so a failed or half-written build never replaces the
version they see, and earlier versions stay readable.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from cohortlake.sources.commits import CommitLog


def new_version() -> str:
    """A unique, time-ordered version name."""
    now = dt.datetime.now(dt.timezone.utc)
    return f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def version_path(root: str, version: str) -> str:
    return os.path.join(root, "versions", version)


def write_version(tables: dict[str, DataFrame], root: str, version: str) -> dict[str, DataFrame]:
    """Write every table into the version folder and return DataFrames over the written files."""
    base = version_path(root, version)
    out = {}
    for name, df in tables.items():
        path = os.path.join(base, name)
        df.write.mode("overwrite").parquet(path)
        out[name] = df.sparkSession.read.schema(df.schema).parquet(path)
    return out


def _log(spark: SparkSession, root: str) -> CommitLog:
    return CommitLog(spark, os.path.join(root, "published"))


def publish(spark: SparkSession, root: str, version: str) -> None:
    """Make ``version`` the one readers see."""
    _log(spark, root).record("publish", version)


def published_version(spark: SparkSession, root: str) -> str | None:
    """The version readers see, or None when nothing was ever published."""
    return _log(spark, root).done().get("publish")


def published_tables(spark: SparkSession, root: str, names) -> dict[str, DataFrame] | None:
    """The published version's tables, or None when nothing was published."""
    version = published_version(spark, root)
    if version is None:
        return None
    base = version_path(root, version)
    return {name: spark.read.parquet(os.path.join(base, name)) for name in names}


def expose_as_views(tables: dict[str, DataFrame]) -> None:
    """Point session views named after the tables at the given DataFrames."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
