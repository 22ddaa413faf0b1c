"""The warehouse: a folder of Parquet tables loaded from exported CSV.

The star is exported as one CSV folder per table with a header line.  Null
is written as ``\\N``, so an empty string stays an empty string, and white
space around values is kept, so names round-trip exactly.  Loading is
guarded: it is skipped when the warehouse's games fact already has rows,
unless forced.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cohortlake.schemas import STAR
from cohortlake.sources.commits import CommitLog, is_missing_path
from cohortlake.sources.publish import new_version, version_path

# CSV options used both ways, so that reading back gives the written rows.
CSV_OPTIONS = {
    "header": "true",
    "nullValue": "\\N",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
}


# Tables with text that people typed, which may hold line breaks.
FREE_TEXT_TABLES = frozenset({"dim_players"})


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV folder with a header, nulls as ``\\N``."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = True) -> DataFrame:
    """Read a CSV folder written by ``export_csv`` with its table's schema.

    Spark can only split the files, and so read a large table in parallel, when
    no value holds a line break and ``multi_line`` is false."""
    options = CSV_OPTIONS | {"multiLine": str(multi_line).lower(), "mode": "FAILFAST"}
    return spark.read.schema(schema).options(**options).csv(path)


def export_star_csv(tables: dict[str, DataFrame], csv_root: str) -> dict[str, int]:
    """Export the star tables, one CSV folder each; returns rows written per table."""
    written = {}
    for name, df in tables.items():
        export_csv(df, os.path.join(csv_root, name))
        written[name] = df.count()
    return written


def warehouse_table(spark: SparkSession, warehouse_root: str, name: str) -> DataFrame | None:
    """Table ``name`` of the warehouse's last finished load, or None when it does not exist.

    Any failure other than a missing table is raised.
    """
    load = CommitLog(spark, warehouse_root).done().get("load")
    if load is None:
        return None
    reader = spark.read.schema(STAR[name]) if name in STAR else spark.read
    try:
        return reader.parquet(os.path.join(version_path(warehouse_root, load), name))
    except AnalysisException as error:
        if is_missing_path(error):
            return None
        raise


def scan_warehouse(
    spark: SparkSession,
    table: str,
    warehouse_root: str | None = None,
    jdbc: dict | None = None,
) -> DataFrame:
    """Read a warehouse table from the Parquet warehouse folder or over JDBC.

    ``jdbc`` holds ``url`` and optionally ``properties``, and for a parallel
    read ``column``, ``lowerBound``, ``upperBound`` and ``numPartitions``, so
    the table is split into ranges read by separate tasks.
    """
    if jdbc is not None:
        options = dict(jdbc)
        url = options.pop("url")
        props = options.pop("properties", {})
        if "column" in options:
            return spark.read.jdbc(
                url,
                table,
                column=options["column"],
                lowerBound=options["lowerBound"],
                upperBound=options["upperBound"],
                numPartitions=options["numPartitions"],
                properties=props,
            )
        return spark.read.jdbc(url, table, properties=props)
    if warehouse_root is None:
        return spark.table(table)
    found = warehouse_table(spark, warehouse_root, table)
    if found is None:
        raise FileNotFoundError(f"no warehouse table {table}")
    return found


def guarded_load(
    spark: SparkSession,
    csv_root: str,
    warehouse_root: str,
    tables: Iterable[str] = tuple(STAR),
    force: bool = False,
    guard_table: str = "fact_games",
) -> tuple[bool, int]:
    """Replace the warehouse tables with the exported CSV unless the guard table
    already has rows; ``force`` loads anyway.  Returns (loaded, guard rows).

    All tables go to a new version folder, which becomes the warehouse only
    when the last one is written.  A load that was stopped leaves nothing that
    readers or the guard see, so it can simply be run again."""
    current = warehouse_table(spark, warehouse_root, guard_table)
    if current is not None and not current.isEmpty() and not force:
        return False, current.count()
    version = new_version()
    for name in tables:
        rows = read_csv(spark, os.path.join(csv_root, name), STAR[name], multi_line=name in FREE_TEXT_TABLES)
        rows.write.parquet(os.path.join(version_path(warehouse_root, version), name))
    CommitLog(spark, warehouse_root).record("load", version)
    loaded = warehouse_table(spark, warehouse_root, guard_table)
    return True, loaded.count()


def table_row_counts(spark: SparkSession, warehouse_root: str, names: Sequence[str]) -> DataFrame:
    """(table_name, row_count) per requested name, -1 for a table that does not exist.

    Counts come from Parquet footers.  A repeated name gives a row each time.
    """
    rows = []
    for name in names:
        df = warehouse_table(spark, warehouse_root, name)
        rows.append((name, -1 if df is None else df.count()))
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())])
    return spark.createDataFrame(rows, schema)
