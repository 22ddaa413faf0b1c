"""A Parquet table kept current by key: the latest row per key wins.

Each merge writes one new folder and changes none.  The folders are merged as
a binary counter carries: every second batch takes in the folder before it,
every fourth the two before it, and so on.  So after N batches at most
log2(N) + 1 folders make up the table, a row is rewritten at most log2(N)
times however its keys are spread, and which folders count follows from the
number of finished batches alone.  A batch replayed after a crash reads the
same folders as before and replaces only its own: no key is lost or doubled.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlake.operators.dedup import latest_per_key
from cohortlake.sources.commits import CommitLog


def current_folders(batches: int) -> list[int]:
    """Batches whose folders make up the table after the first ``batches`` ones."""
    folders = []
    while batches:
        folders.append(batches - 1)
        batches &= batches - 1
    return folders


class KeyedTable:
    """Latest row per ``keys`` by ``order_col``; batches are numbered 0, 1, 2, ..."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: Sequence[str], order_col: str):
        self.spark = spark
        self.root = root
        self.schema = schema
        self.keys = list(keys)
        self.order_col = order_col
        self.log = CommitLog(spark, root)

    def _folder(self, batch_id: int) -> str:
        return os.path.join(self.root, "data", str(batch_id))

    def _stored(self, folders: Sequence[int]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*map(self._folder, folders))

    def read(self) -> DataFrame:
        """The current table (empty when nothing was merged yet)."""
        records = self.log.records()
        last = None if records is None else records.agg(F.max(F.col("value").cast("int"))).first()[0]
        folders = [] if last is None else current_folders(last + 1)
        stored = self._stored(folders)
        return stored if len(folders) < 2 else latest_per_key(stored, self.keys, self.order_col)

    def rows_for_keys(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Rows that were current before batch ``batch_id`` and whose key occurs in ``batch``."""
        stored = self._stored(current_folders(batch_id))
        if batch_id:
            # Files are sorted by key: what lies outside the batch's span is not read.
            first = self.keys[0]
            low, high = batch.agg(F.min(first), F.max(first)).first()
            stored = stored.filter(F.col(first).between(low, high))
        known = stored.join(batch.select(*self.keys).distinct(), self.keys, "left_semi")
        return latest_per_key(known, self.keys, self.order_col)

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Merge ``batch`` (rows of the table's schema); the latest row per key wins."""
        kept = current_folders(batch_id & (batch_id + 1))
        taken_in = [b for b in current_folders(batch_id) if b not in kept]
        rows = batch.select(*self.schema.fieldNames())
        if taken_in:
            rows = rows.unionByName(self._stored(taken_in))
        latest_per_key(rows, self.keys, self.order_col).write.mode("overwrite").parquet(self._folder(batch_id))
        self.log.record("merged", str(batch_id))
