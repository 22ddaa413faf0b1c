"""An append-only log of finished steps, kept as a small JSON table.

A multi-step job records each step after its output is fully written.  On a
restart the job reads the log and skips the steps already recorded, so a
stop at any point loses no finished work and repeats nothing.  Each record
is its own appended file, committed by Spark's output committer, so a record
is either fully present or absent.  Works on any file system Spark can write.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_SCHEMA = T.StructType(
    [
        T.StructField("step", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("recorded_at", T.TimestampNTZType()),
    ]
)


def is_missing_path(error: AnalysisException) -> bool:
    """True when a read failed only because the path does not exist."""
    return error.getCondition() == "PATH_NOT_FOUND"


class CommitLog:
    """Finished steps under ``<root>/commits``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = os.path.join(root, "commits")

    def records(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_SCHEMA).json(self.path)
        except AnalysisException as error:
            if is_missing_path(error):
                return None
            raise

    def done(self) -> dict[str, str]:
        """Finished steps and the value each recorded (the latest record wins)."""
        records = self.records()
        if records is None:
            return {}
        rows = records.orderBy("recorded_at").collect()
        return {r["step"]: r["value"] for r in rows}

    def values(self, step: str) -> list[str]:
        """Every value recorded for ``step``, oldest first."""
        records = self.records()
        if records is None:
            return []
        return [r["value"] for r in records.filter(records.step == step).orderBy("recorded_at").collect()]

    def record(self, step: str, value: str = "") -> None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        row = self.spark.createDataFrame([(step, value, now)], _SCHEMA)
        row.coalesce(1).write.mode("append").json(self.path)


class Markers:
    """Named completion markers under ``<root>/markers``, one tiny folder each.

    Checking one marker reads one small path, so the cost does not grow with
    the number of markers set (unlike scanning a log); used for per-batch
    progress in long-running streams.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = os.path.join(root, "markers")

    def is_set(self, name: str) -> bool:
        try:
            return not self.spark.read.schema(_SCHEMA).json(os.path.join(self.root, name)).isEmpty()
        except AnalysisException as error:
            if is_missing_path(error):
                return False
            raise

    def set(self, name: str) -> None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        row = self.spark.createDataFrame([(name, "", now)], _SCHEMA)
        row.coalesce(1).write.mode("overwrite").json(os.path.join(self.root, name))
