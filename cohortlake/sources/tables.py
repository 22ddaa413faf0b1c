"""Writing and reading the processed, star and mart tables as Parquet folders.

A table is a folder ``<root>/<name>``.  Writes fully replace the folder, and
a read always applies the table's declared schema when one is known.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(root: str, name: str) -> str:
    return os.path.join(root, name)


def write_table(df: DataFrame, root: str, name: str) -> str:
    """Write ``df`` as table ``name`` under ``root``, replacing any earlier copy."""
    path = table_path(root, name)
    df.write.mode("overwrite").parquet(path)
    return path


def read_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read table ``name`` under ``root``; raises when it was never written."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(root, name))


def materialize(df: DataFrame, name: str, kind: str = "view", root: str | None = None) -> DataFrame:
    """Store a result as a session view or as a fully rebuilt table under ``root``.

    ``kind`` is 'view' (a temporary view over the plan) or 'table' (written as
    Parquet, then exposed as a view over the written files).  Returns the
    DataFrame readers should use.
    """
    spark = df.sparkSession
    if kind == "view":
        df.createOrReplaceTempView(name)
        return spark.table(name)
    if kind != "table":
        raise ValueError("kind must be 'view' or 'table'")
    if root is None:
        raise ValueError("a table needs a root folder")
    write_table(df, root, name)
    stored = read_table(spark, root, name, df.schema)
    stored.createOrReplaceTempView(name)
    return stored
